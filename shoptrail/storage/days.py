"""Day partitioning and partition pruning for stored actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import truncate_to_day, starts_with_valid_date

LOG_DAY = "log_day"
UNDATED = "undated"

_MAX_INLINED_DAYS = 2000

# A day is fragmented if it averages fewer rows than this per input partition that contains it.
_MIN_ROWS_PER_FILE = 10_000


def log_day(time_col: Column | str = "action_time") -> Column:
    """Return the partition value: the timestamp's date prefix, or ``undated`` if it is invalid."""
    return (
        F.when(starts_with_valid_date(time_col), truncate_to_day(time_col))
        .otherwise(UNDATED)
        .alias(LOG_DAY)
    )


def day_partition_filter(days: DataFrame) -> Column:
    """Build a partition filter matching at least the rows whose ``log_day`` is in ``days``.

    The days are collected to the driver and inlined as literals to enable partition pruning. If
    there are too many for pruning to be worthwhile, the filter matches all rows.
    """
    day_values = [
        row[0] for row in days.distinct().limit(_MAX_INLINED_DAYS + 1).collect()
    ]
    return (
        F.col(LOG_DAY).isin(day_values)
        if len(day_values) <= _MAX_INLINED_DAYS
        else F.lit(True)
    )


def repartition_fragmented_days(actions: DataFrame) -> DataFrame:
    """Add the ``log_day`` column and rebalance only the days that would produce small files.

    Other days keep their input partitioning, so a large log is written with minimal shuffling.
    ``actions`` is evaluated more than once, so it should be a scan or a materialized result.
    """
    partition_days = actions.select(
        F.spark_partition_id().alias("task"), truncate_to_day().alias(LOG_DAY)
    )
    compact_day_counts = (
        partition_days.groupBy(LOG_DAY)
        .agg(F.count("*").alias("rows"), F.count_distinct("task").alias("tasks"))
        .filter(F.col("rows") >= _MIN_ROWS_PER_FILE * F.col("tasks"))
        .select(log_day(LOG_DAY), "rows")
        .orderBy(F.desc("rows"))
        .take(_MAX_INLINED_DAYS)
    )
    compact_days = [day for day, _ in compact_day_counts if day != UNDATED]
    is_compact = F.coalesce(truncate_to_day().isin(compact_days), F.lit(False))
    rebalanced = (
        actions.filter(~is_compact).select("*", log_day()).hint("rebalance", LOG_DAY)
    )
    return (
        actions.filter(is_compact)
        .withColumn(LOG_DAY, truncate_to_day())
        .union(rebalanced)
    )
