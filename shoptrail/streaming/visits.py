"""Sessionize each user's actions into visits by inactivity gap, regardless of session ID."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    format_time,
    is_valid_time,
)
from shoptrail.storage.scratch import materialize
from shoptrail.storage.tables import TOMBSTONE, KeyedTable, VersionedTable
from shoptrail.streaming.job import StreamJob

_COLUMNS = ["user_id", "start", "end", "action_count", "click_count"]
_SCHEMA = ", ".join(f"{name} BIGINT" for name in _COLUMNS)

# Human visits rarely last longer. This threshold affects performance only, never the result.
_LONG_VISIT_SECONDS = 6 * HOUR


class UserVisits(StreamJob):
    """Maintains every user's visits. A visit ends after more than ``gap`` seconds of inactivity.

    A late action can extend a stored visit or merge two, replacing the originals. Each task first
    pre-aggregates its actions into visit fragments, so even the most active user yields few rows.
    The state store keys fragments by user and day, and a micro-batch looks up only nearby days.
    The few visits too long to fit in that range, such as a crawler's, are carried between batches
    as one row each. As a result, neither per-key state nor batch size grows with a user's history.

    Spark's session windows are not used: without a watermark they re-emit all visits in every
    batch, and they shuffle all of a user's actions to a single task.
    """

    def __init__(self, spark: SparkSession, location: str, gap: int = 30 * MINUTE):
        super().__init__(spark, location, gap=gap, long_visit=_LONG_VISIT_SECONDS)
        self._gap = gap
        self._long_visits = VersionedTable(spark, f"{location}/long_visits", _SCHEMA)
        self.table = KeyedTable(
            spark, f"{location}/visits", _SCHEMA, key=["user_id", "start"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the batch's fragments, flagged ``is_new``, and those of nearby short visits."""
        start = F.col("start")
        end = F.col("end")
        margin = _LONG_VISIT_SECONDS + self._gap
        lookup_days = F.sequence(
            F.floor((start - margin) / DAY), F.floor((end + margin) / DAY)
        )
        # Store each fragment under its start day. The other days only trigger a state lookup.
        fragment = F.when(
            F.col("day") == F.floor(start / DAY), F.struct(*_COLUMNS[1:], "batch")
        )
        # This timestamp is constant within a micro-batch and unchanged when the batch is replayed.
        batch_ts = F.current_timestamp()
        return (
            _pieces(stream, self._gap)
            .withColumn("day", F.explode(lookup_days))
            .withColumn("batch", batch_ts)
            .groupBy("user_id", "day")
            .agg(F.collect_list(fragment).alias("pieces"))
            .select("user_id", F.inline("pieces"))
            .select(*_COLUMNS, (F.col("batch") == batch_ts).alias("is_new"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new and updated visits, and write tombstones for those they supersede."""
        visits = materialize(
            _merge_visits(
                batch_df, self._long_visits.latest(before=batch_id), self._gap
            )
        )
        is_long = F.col("end") - F.col("start") > _LONG_VISIT_SECONDS
        self._long_visits.publish(batch_id, visits.where(is_long))
        updates = (
            visits.where("is_new")
            .withColumn("key", F.explode("starts"))
            .withColumns(
                {TOMBSTONE: F.col("key") != F.col("start"), "start": F.col("key")}
            )
        )
        self.table.update(batch_id, updates)

    def result(self) -> DataFrame:
        time_cols = [
            format_time(F.col(name)).alias(f"{name}_time") for name in ("start", "end")
        ]
        return self.table.current().select(
            "user_id", *time_cols, "action_count", "click_count"
        )


def _pieces(stream: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate actions with valid timestamps into visit fragments, without a shuffle."""

    def sessionize(actions: np.ndarray) -> np.ndarray:
        """Merge each user's consecutive actions that are at most ``gap`` seconds apart."""
        user_ids, timestamps, clicks = actions[
            np.lexsort((actions[:, 1], actions[:, 0]))
        ].T
        is_boundary = (user_ids[1:] != user_ids[:-1]) | (np.diff(timestamps) > gap)
        start_idx = np.flatnonzero(np.append(True, is_boundary))
        end_idx = np.flatnonzero(np.append(is_boundary, True))
        counts = end_idx - start_idx + 1, np.add.reduceat(clicks, start_idx)
        return np.column_stack(
            [user_ids[start_idx], timestamps[start_idx], timestamps[end_idx], *counts]
        )

    def process_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in filter(len, pdfs):
            yield pd.DataFrame(
                sessionize(pdf.astype("int64").to_numpy()), columns=_COLUMNS
            )

    input_cols = (
        "user_id",
        epoch_seconds().alias("second"),
        is_click().cast("bigint").alias("click"),
    )
    return (
        stream.where(is_valid_time())
        .select(*input_cols)
        .mapInPandas(process_partition, _SCHEMA)
    )


def _merge_visits(fragments: DataFrame, long_visits: DataFrame, gap: int) -> DataFrame:
    """Merge fragments and previously stored long visits into complete visits.

    ``is_new`` flags visits that contain a new fragment. ``starts`` holds a visit's own start time
    and those of the existing visits merged into it.
    """
    start, end, is_new, is_long = map(F.col, ("start", "end", "is_new", "is_long"))
    user_window = Window.partitionBy("user_id").orderBy(start, is_long.desc())
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)

    def exceeds_gap(end_col: Column) -> Column:
        return F.coalesce(
            start - F.max(end_col).over(preceding_window) > gap, F.lit(True)
        )

    flag_cols = {
        "opens": exceeds_gap(end),
        "opened_before": ~is_new & exceeds_gap(F.when(~is_new, end)),
        # A long visit already includes all its earlier fragments, only some of which were looked up.
        "counts": is_new | exceeds_gap(F.when(is_long, end)),
    }
    return (
        fragments.withColumn("is_long", F.lit(False))
        .unionByName(
            long_visits.withColumns({"is_new": F.lit(False), "is_long": F.lit(True)})
        )
        .withColumns(flag_cols)
        .where("counts")
        .withColumn("visit", F.max(F.when(F.col("opens"), start)).over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.max(end).alias("end"),
            F.sum("action_count").alias("action_count"),
            F.sum("click_count").alias("click_count"),
            F.bool_or(is_new).alias("is_new"),
            F.collect_set(F.when(F.col("opens") | F.col("opened_before"), start)).alias(
                "starts"
            ),
        )
        .withColumnRenamed("visit", "start")
    )
