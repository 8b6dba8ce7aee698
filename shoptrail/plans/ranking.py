"""Top-N and ranking helpers that avoid sorting an entire group in one task.

Every ``order_by`` must define a total order, so that ranks do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.plans.ranges import number_rows, range_partition_and_sort

RANK = "rk"

_NUM_SALTS = 256


def top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``rk``. Each task emits at most ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(rank.alias(RANK), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based rank in ``rk``.

    Spark limits each group to ``n`` rows per task before the shuffle, as long as ``n`` is within
    its window group limit threshold. For larger ``n``, groups are salted and pruned per salt first.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = Window.partitionBy(
            *group_cols, F.pmod(F.xxhash64("*"), F.lit(_NUM_SALTS))
        ).orderBy(*order_by)
        df = (
            df.withColumn(RANK, F.row_number().over(salted))
            .filter(F.col(RANK) <= n)
            .drop(RANK)
        )
    other_cols = [name for name in df.columns if name not in group_cols]
    return (
        df.withColumn(
            RANK,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        .filter(F.col(RANK) <= n)
        .select(*group_cols, F.col(RANK).cast("bigint"), *other_cols)
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    tasks: int | None = None,
) -> DataFrame:
    """Add ``rk``, each row's 1-based rank within its group.

    Rows are range-partitioned and sorted across the cluster. A row's rank is its position in its
    range plus the group's row count in all preceding ranges.
    """
    return number_rows(
        range_partition_and_sort(df, [*group_cols, *order_by], tasks), group_cols, RANK
    )


def argmax(col_name: str, score: Column) -> Column:
    """Aggregate to the ``col_name`` value with the highest score, taking the smallest on a tie."""
    return F.min(F.struct(-score, col_name))[col_name]
