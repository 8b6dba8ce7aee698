"""Joins that tolerate key skew on the left side."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key sets four bits in one 64-bit Bloom filter word, for a false positive rate of about 3%.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4

# The filter is broadcast, so its size is capped. Past the cap, the false positive rate rises.
_MAX_BLOOM_WORDS = 2**22


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` with a ``lookup`` that has few rows per key.

    Spark broadcasts ``lookup`` if its measured size is under the broadcast threshold. Otherwise,
    adaptive query execution splits skewed partitions, but only when the join does not share a
    shuffle with an adjacent aggregate or window. Adding a hash of the key to the join condition
    forces dedicated shuffles. It also stops downstream steps from inheriting a partitioning that
    puts each key in a single task.

    Pass a materialized ``lookup`` when ``df`` is large: its size is then known at planning time,
    and ``df`` is not shuffled at all if ``lookup`` is small enough to broadcast.
    """
    key_types = df.select(*on).dtypes
    if key_types != lookup.select(*on).dtypes:
        raise TypeError(
            f"the join keys {list(on)} must have the same types on both sides"
        )
    if [dtype for _, dtype in key_types] == ["bigint"] and how in (
        "inner",
        "left",
        "semi",
        "anti",
    ):
        return _join_on_numeric_key(df, lookup, on[0], how)
    key_hash = F.xxhash64(*on)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and non-matches, without shuffling it.

    A Bloom filter has no false negatives, so an exact join only needs to shuffle the first
    DataFrame. The filter can be broadcast even when the keys themselves are far too large.
    ``keys`` is read twice, or once if ``key_count`` is given.
    """
    if df.select(*on).dtypes != keys.select(*on).dtypes:
        raise TypeError(f"the keys {list(on)} must have the same types on both sides")
    if key_count is None:
        key_count = keys.count()
    num_words = min(max(1, math.ceil(key_count / _KEYS_PER_WORD)), _MAX_BLOOM_WORDS)
    word_index = F.pmod(
        F.shiftrightunsigned("_hash", 6 * _BITS_PER_KEY), F.lit(num_words)
    )
    bits = [
        F.expr(f"shiftleft(1L, int((_hash >> {6 * n}) & 63))")
        for n in range(_BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    left, right = (side.withColumn("_hash", F.xxhash64(*on)) for side in (df, keys))
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = left.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)


def _join_on_numeric_key(
    df: DataFrame, lookup: DataFrame, key_col: str, how: str
) -> DataFrame:
    """Join on only the key's bitwise complement, which forces dedicated shuffles as a hash does.

    A broadcast table with a single numeric key is compact. With any wider key it takes a whole
    memory page on every executor, up to 64 MB, regardless of its row count.
    """
    left, right = (
        side.withColumn("_key", F.bitwise_not(key_col)) for side in (df, lookup)
    )
    joined = left.join(right.drop(key_col), "_key", how)
    return (
        joined.withColumn("_key", F.col(key_col))
        .drop(key_col)
        .withColumnRenamed("_key", key_col)
    )
