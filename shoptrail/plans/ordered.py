"""Skew-tolerant ordered operations within a key: lead values and as-of joins.

A standard window puts all rows of a key into one task, and one crawler session can hold a third
of the log. So only regular keys use a standard window, which costs a single shuffle. Rows with
hot keys are materialized, sorted across the cluster and processed in ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.plans.hot_keys import (
    Transform,
    transform_with_hot_keys,
    get_shuffle_partitions,
)
from shoptrail.plans.ranges import (
    SERIAL,
    overlapping_chunks,
    range_partition_and_sort,
    with_running_max,
)
from shoptrail.plans.ranking import RANK, with_rank
from shoptrail.storage.scratch import materialize

TIME_COLUMN = "action_time"
CHUNK_COLUMN = "_stretch"

_ROWS_PER_CHUNK = 1024


def with_lead_values(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    max_offset: int = 1,
    *,
    where: Column | None = None,
    per_key: Transform = lambda df: df,
    per_hot_key: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Add the ``value`` of the next ``max_offset`` rows within each key, like ``lead``.

    The result contains ``key_cols`` and ``order_by`` (the only columns ``value`` may reference),
    the 1-based row number ``rk``, and ``next_1`` to ``next_<max_offset>``, which are null past the
    key's last row.

    ``where`` filters the input. Unlike a filter on ``df``, it is evaluated only once per row.
    ``per_key`` transforms the result within each key, for example by aggregating by key; for
    regular keys it needs no additional shuffle.

    ``per_hot_key``, if given, replaces ``per_key`` for hot keys. It receives their rows,
    partitioned by key and ``CHUNK_COLUMN``, and a partition count suited to their size.
    """

    def filter_and_select(subset: DataFrame) -> DataFrame:
        return (subset if where is None else subset.filter(where)).select(
            *key_cols, *order_by
        )

    def build_leads(window: WindowSpec) -> dict[str, Column]:
        return {
            f"next_{n}": F.lead(value, n).over(window) for n in range(1, max_offset + 1)
        }

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key_cols).orderBy(*order_by)
        rank = F.row_number().over(window).cast("bigint")
        return per_key(
            filter_and_select(regular_df).withColumns(
                {RANK: rank, **build_leads(window)}
            )
        )

    def transform_hot(hot_df: DataFrame, num_partitions: int) -> DataFrame:
        chunk_ids, primary_chunk = overlapping_chunks(
            F.col(RANK), _ROWS_PER_CHUNK, max_offset
        )
        leads_df = (
            with_rank(
                materialize(filter_and_select(hot_df)),
                key_cols,
                order_by,
                num_partitions,
            )
            .withColumn(CHUNK_COLUMN, chunk_ids)
            .repartition(
                max(num_partitions, get_shuffle_partitions(hot_df)),
                CHUNK_COLUMN,
                *key_cols,
            )
            .withColumns(
                build_leads(Window.partitionBy(CHUNK_COLUMN, *key_cols).orderBy(RANK))
            )
            .filter(F.col(CHUNK_COLUMN) == primary_chunk)
        )
        return (
            per_hot_key(leads_df, num_partitions)
            if per_hot_key
            else per_key(leads_df.drop(CHUNK_COLUMN))
        )

    return transform_with_hot_keys(df, key_cols, transform_regular, transform_hot)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Match each probe row to the nearest event with the same key, by ``action_time`` as a string.

    The match is the latest event at or before the probe or, if ``forward``, the earliest at or
    after it. ``strict`` excludes events with the same timestamp as the probe. Ties between events
    go to the one with the smallest values in its other columns.

    Adds ``match``, a struct of the event's non-key columns, or null if there is no match. Probes
    and events are unioned and sorted rather than joined, which avoids join fan-out.
    """
    value_cols = [
        name for name in events.columns if name not in (*key_cols, TIME_COLUMN)
    ]
    events = events.select(
        *key_cols, TIME_COLUMN, F.struct(TIME_COLUMN, *value_cols).alias("_event")
    )
    event = F.col("_event")
    order_by = [
        F.desc(TIME_COLUMN) if forward else F.asc(TIME_COLUMN),
        event.desc_nulls_first() if strict else event.desc_nulls_last(),
    ]

    def attach_match(timeline: DataFrame, match: Column) -> DataFrame:
        probe_rows = timeline.withColumn("match", match).filter(event.isNull())
        return probe_rows.select(*probes.columns, "match")

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*key_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return attach_match(regular_df, F.last(event, ignorenulls=True).over(window))

    def transform_hot(hot_df: DataFrame, num_partitions: int) -> DataFrame:
        indexed_event = F.when(event.isNotNull(), F.struct(SERIAL, event))
        sorted_df = range_partition_and_sort(
            materialize(hot_df), [*key_cols, *order_by], num_partitions
        )
        timeline = with_running_max(sorted_df, key_cols, SERIAL, "_last", indexed_event)
        return attach_match(timeline, F.col("_last._event"))

    return transform_with_hot_keys(
        probes.unionByName(events, allowMissingColumns=True),
        key_cols,
        transform_regular,
        transform_hot,
    )
