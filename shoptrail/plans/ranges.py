"""Range partitioning helpers for processing long ordered sequences in parallel.

Each task processes one range. What it needs from preceding ranges, such as their row count or
maximum value, is computed from one summary row per range and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.plans.hot_keys import get_shuffle_partitions
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize

# Columns for a row's range ID and its monotonically increasing ID within that range.
RANGE, SERIAL = "_range", "_serial"

_POSITIONS_PER_RANGE = 16_384
_NUMBERS_PER_CHUNK = 50_000


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``, then materialize it with ``RANGE`` and ``SERIAL`` columns.

    Materializing pins the range boundaries, which Spark would otherwise resample on every read.

    Ties are broken by input partition ID, so large runs of equal rows stay as distributed as they
    were in the input. If such runs are possible, set the partition count with ``tasks``: equal
    rows compress very well, and Spark, which sizes partitions by bytes, would coalesce them again.
    """
    partitioning = [*order_by, RANGE] if tasks is None else [tasks, *order_by, RANGE]
    return materialize(
        df.withColumn(RANGE, F.spark_partition_id())
        .repartitionByRange(*partitioning)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {RANGE: F.spark_partition_id(), SERIAL: F.monotonically_increasing_id()}
        )
    )


def number_rows(
    sorted_df: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Replace ``RANGE`` and a gapless ``SERIAL`` with a 1-based row number within each key."""
    running_count = F.sum("size").over(Window.partitionBy(*key_cols).orderBy(RANGE))
    offsets = (
        sorted_df.groupBy(*key_cols, RANGE)
        .agg(F.count("*").alias("size"), F.max(SERIAL).alias("last_serial"))
        .select(
            *key_cols, RANGE, (running_count - F.col("last_serial")).alias("_shift")
        )
    )
    data_cols = [
        column for column in sorted_df.columns if column not in (RANGE, SERIAL)
    ]
    return skew_join(sorted_df, materialize(offsets), [*key_cols, RANGE]).select(
        *data_cols, (F.col(SERIAL) + F.col("_shift")).alias(output_col)
    )


def with_running_max(
    df: DataFrame,
    key_cols: Sequence[str],
    position_col: str,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the inclusive running maximum of ``value`` per key, ordered by ``position_col``."""
    bucketed = df.withColumn(RANGE, F.floor(F.col(position_col) / _POSITIONS_PER_RANGE))
    preceding = (
        Window.partitionBy(*key_cols)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        bucketed.groupBy(RANGE, *key_cols)
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding))
    )
    local_window = Window.partitionBy(RANGE, *key_cols).orderBy(position_col)
    return (
        bucketed.withColumn(output_col, F.max(value).over(local_window))
        .join(preceding_max, [RANGE, *key_cols])
        .select(*df.columns, F.greatest(output_col, "_carried").alias(output_col))
    )


def overlapping_chunks(
    position: Column, chunk_size: int, overlap: int
) -> tuple[Column, Column]:
    """Assign positions to chunks of ``chunk_size`` that each extend ``overlap`` past their end.

    Returns a generator expression for the IDs of all chunks containing a position, and the ID of
    its primary chunk. A window over a chunk can then look ``overlap`` ahead from each of that
    chunk's primary positions.
    """
    primary_id = F.floor(position / chunk_size)
    return (
        F.explode(F.sequence(F.floor((position - overlap) / chunk_size), primary_id)),
        primary_id,
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin to balance the load before a step that expands each row."""
    return df.repartition(get_shuffle_partitions(df))


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit each row once per integer from ``first`` to ``last`` inclusive, dropping empty ranges.

    Long ranges are split into chunks and repartitioned evenly. Short ranges are not shuffled.
    """
    ranges = df.withColumns({"_first": first, "_last": last})
    first, last = F.col("_first"), F.col("_last")
    is_long = last - first >= _NUMBERS_PER_CHUNK
    chunks = (
        ranges.filter(is_long)
        .withColumn(
            "_first", F.explode(F.sequence(first, last, F.lit(_NUMBERS_PER_CHUNK)))
        )
        .withColumn("_last", F.least(last, first + _NUMBERS_PER_CHUNK - 1))
    )
    return (
        ranges.filter(~is_long & (first <= last))
        .unionByName(repartition_evenly(chunks))
        .select(*df.columns, F.explode(F.sequence(first, last)).alias(output_col))
    )
