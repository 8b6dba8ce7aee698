"""Detect and isolate hot keys that are too large for one task, such as a crawler's session."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Spark config key for the row count above which a key is considered hot.
HOT_KEY_ROWS = "spark.shoptrail.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "50000"

# Spark config key for the target number of rows per sort or aggregation task.
TASK_ROWS = "spark.shoptrail.taskRows"
_DEFAULT_TASK_ROWS = "250000"

# Expected sample size for a key at the threshold, enough to estimate its size to within about 5%.
_TARGET_SAMPLE_ROWS = 400

# Maximum number of hot keys to inline in a filter. Above this, a join is used instead.
_MAX_INLINED_KEYS = 200


def transform_with_hot_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    regular_fn: Transform,
    hot_fn: Callable[[DataFrame, int], DataFrame],
    fanout: int = 1,
) -> DataFrame:
    """Apply ``hot_fn`` to rows with hot keys and ``regular_fn`` to all other rows.

    The two must be logically equivalent, so that the split affects only performance. ``hot_fn``
    also receives a partition count for its input. The input to ``regular_fn`` goes through
    :func:`repartition_by_size`, assuming that each row expands to ``fanout`` rows.

    Row counts per key are estimated eagerly from a sample of the key columns. ``df`` is read more
    than once, so it should be a scan or a materialized result.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS, _DEFAULT_HOT_KEY_ROWS))
    fraction = min(1.0, _TARGET_SAMPLE_ROWS / threshold)
    counts = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("_rows"))
    )
    is_oversized = F.col("_rows") > fraction * threshold
    estimates = (
        counts.groupBy(F.when(is_oversized, F.struct(*key_cols)).alias("hot"))
        .agg((F.sum("_rows") / fraction).alias("size"))
        .orderBy(F.isnotnull("hot"), F.desc("size"))
        .take(_MAX_INLINED_KEYS + 2)
    )
    hot_estimates = [row for row in estimates if row.hot is not None]
    num_regular_rows = fanout * sum(row.size for row in estimates if row.hot is None)
    num_hot_rows = sum(row.size for row in hot_estimates)

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        return regular_fn(repartition_by_size(regular_df, key_cols, num_regular_rows))

    if not hot_estimates:
        return transform_regular(df)
    max_partitions = max(
        get_shuffle_partitions(df), _num_partitions_for(df, num_hot_rows)
    )
    if len(hot_estimates) > _MAX_INLINED_KEYS:
        hot_keys = materialize(counts.filter(is_oversized).select(*key_cols))
        regular_df, hot_df = (
            skew_join(df, hot_keys, key_cols, how) for how in ("anti", "semi")
        )
        return transform_regular(regular_df).unionByName(hot_fn(hot_df, max_partitions))
    predicates = [
        _is_in(name, {row.hot[name] for row in hot_estimates}) for name in key_cols
    ]
    is_hot = reduce(operator.and_, predicates)
    num_partitions = min(math.ceil(num_hot_rows / threshold), max_partitions)
    return transform_regular(df.filter(~is_hot)).unionByName(
        hot_fn(df.filter(is_hot), num_partitions)
    )


def aggregate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_fn: Transform, fanout: int = 1
) -> DataFrame:
    """Apply ``agg_fn`` with bounded partition sizes. None of its groups may span multiple keys.

    Spark's map-side partial aggregation holds nearly all of a task's input when groups are small.
    Only hot keys take that path here; all other keys are repartitioned first.
    """
    return transform_with_hot_keys(
        df, key_cols, agg_fn, lambda hot_df, _: agg_fn(hot_df), fanout
    )


def repartition_by_size(
    df: DataFrame, key_cols: Sequence[str], num_rows: float
) -> DataFrame:
    """Repartition by key for an estimated ``num_rows`` rows, unless one partition is enough.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle
    partitions, so by default the rows per task keep increasing as the log grows.
    """
    num_partitions = _num_partitions_for(df, num_rows)
    return df.repartition(num_partitions, *key_cols) if num_partitions > 1 else df


def _num_partitions_for(df: DataFrame, num_rows: float) -> int:
    """Return the partition count for ``num_rows`` rows: one, or a multiple of the core count."""
    spark = df.sparkSession
    num_partitions = num_rows / int(spark.conf.get(TASK_ROWS, _DEFAULT_TASK_ROWS))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores * math.ceil(num_partitions / num_cores) if num_partitions > 1 else 1
    )


def _is_in(col_name: str, values: set) -> Column:
    """Build a null-safe IN predicate that can be pushed down to a Parquet scan."""
    column = F.col(col_name)
    in_values = column.isin(sorted(values - {None}))
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
