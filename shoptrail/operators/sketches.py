"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_product_click
from shoptrail.functions.times import (
    day_number,
    truncate_to_day,
    format_day,
    is_valid_time,
)
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.plans.hot_keys import get_shuffle_partitions
from shoptrail.plans.ranking import RANK, with_rank
from shoptrail.storage.scratch import materialize, materialize_with_aggregate

# HyperLogLog with 2^14 registers: 16 KB at most, with a standard error of 0.8%.
_REGISTER_BITS = 14

ACTIVITY_WINDOWS = (1, 7, 28)
DAILY_SKETCH_SCHEMA = "day STRING, action_count BIGINT, users BINARY"

# Per-task sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256

_BLOCK_SKETCHES = 64


def top_k_sketch(phase: str, column: str, size: int) -> Column:
    """Apply one phase of Spark's frequent-items sketch: ``accumulate``, ``combine`` or ``estimate``."""
    return F.call_function(f"approx_top_k_{phase}", F.col(column), F.lit(size))


def _distinct_sketch(column: str, register_bits: int = _REGISTER_BITS) -> Column:
    # Hash the values first: the sketch ignores empty strings, but an empty session id must be counted.
    return F.hll_sketch_agg(F.xxhash64(column), register_bits)


def category_reach(actions: DataFrame) -> DataFrame:
    """Compute the click count and approximate distinct user and session counts per category."""
    return (
        actions.filter(is_click())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(
            F.count("*").alias("click_count"),
            F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_users"),
            F.hll_sketch_estimate(_distinct_sketch("session_id")).alias(
                "approx_sessions"
            ),
        )
    )


def audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of clicked categories.

    To avoid a user-level self-join, the log is reduced to one sketch per category, and each output
    row merges two sketches. The intersection is derived from three estimates by inclusion-exclusion,
    so these sketches use twice the default number of registers. Sketches are shuffled in blocks,
    and category pairs are expanded only after the blocks are joined.
    """
    sketches = (
        actions.filter(is_click())
        .groupBy("click_category_id")
        .agg(_distinct_sketch("user_id", _REGISTER_BITS + 1).alias("sketch"))
        .withColumn("users", F.hll_sketch_estimate("sketch"))
    )
    block = F.floor((F.col(RANK) - 1) / _BLOCK_SKETCHES).alias("block")
    category_sketch = F.struct(
        F.col("click_category_id").alias("id"), "sketch", "users"
    )
    blocks, max_block = materialize_with_aggregate(
        with_rank(materialize(sketches), [], ["click_category_id"])
        .groupBy(block)
        .agg(F.collect_list(category_sketch).alias("members")),
        F.coalesce(F.max("block"), F.lit(0)),
    )
    upper_blocks = F.sequence("block", F.lit(max_block))
    lower_blocks = F.sequence(F.lit(0), "block")
    join_key = ["block_a", "block_b"]
    num_partitions = get_shuffle_partitions(actions)
    left = blocks.select("block", F.explode(upper_blocks), "members").toDF(
        *join_key, "a"
    )
    right = blocks.select(F.explode(lower_blocks), "block", "members").toDF(
        *join_key, "b"
    )
    block_pairs = left.repartition(num_partitions, *join_key).join(
        right.repartition(num_partitions, *join_key).hint("shuffle_hash"), join_key
    )

    def estimate_overlaps(a: Column) -> Column:
        def estimate_pair(b: Column) -> Column:
            raw_estimate = F.hll_sketch_estimate(F.hll_union(a["sketch"], b["sketch"]))
            size_sum = a["users"] + b["users"]
            union_size = F.least(
                F.greatest(raw_estimate, a["users"], b["users"]), size_sum
            )
            return F.struct(a["id"], b["id"], union_size, size_sum)

        return F.transform(F.filter("b", lambda b: a["id"] < b["id"]), estimate_pair)

    columns = ["category_a", "category_b", "approx_union"]
    pairs = block_pairs.select(
        F.inline(F.flatten(F.transform("a", estimate_overlaps))).alias(*columns, "both")
    )
    return pairs.select(
        *columns, (F.col("both") - F.col("approx_union")).alias("approx_shared")
    )


def daily_sketches(actions: DataFrame) -> DataFrame:
    """Compute the action count and a HyperLogLog sketch of users for each day."""
    return (
        actions.filter(is_valid_time())
        .groupBy(truncate_to_day().alias("day"))
        .agg(
            F.count("*").alias("action_count"),
            _distinct_sketch("user_id").alias("users"),
        )
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 28-day active users per active day from :func:`daily_sketches`."""
    offset = F.col("age")
    offsets = F.sequence(F.lit(0), F.lit(max(ACTIVITY_WINDOWS) - 1))

    def estimate_active_users(days: int) -> Column:
        merged = F.hll_union_agg(F.when(offset < days, F.col("users")))
        return F.hll_sketch_estimate(merged).alias(f"users_{days}d")

    return (
        sketches.withColumn("age", F.explode(offsets))
        .groupBy(format_day(day_number("day") + offset).alias("day"))
        .agg(
            F.sum(F.when(offset == 0, F.col("action_count"))).alias("action_count"),
            *map(estimate_active_users, ACTIVITY_WINDOWS),
        )
        .filter(F.col("action_count").isNotNull())
    )


def duration_quantiles(actions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, p90 and p99 session duration per landing page."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_seconds", [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return (
        summarize_sessions(actions)
        .filter(F.col("entry_page_id").isNotNull())
        .groupBy("entry_page_id")
        .agg(
            F.count("*").alias("session_count"),
            *[
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(percents)
            ],
        )
    )


def heavy_hitter_products(
    actions: DataFrame, inverse_threshold: int = 1000
) -> DataFrame:
    """Find products with at least ``1 / inverse_threshold`` of clicks using a frequent-items sketch.

    Counts are never underestimated and are overestimated by less than half the threshold, so there
    are no false negatives and no product below half the threshold is returned. Each task builds one
    sketch, and the sketches are merged in two stages so no single task receives them all.
    """
    sketch_size = 8 * inverse_threshold
    merged = (
        actions.filter(is_product_click())
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            top_k_sketch("accumulate", "click_product_id", sketch_size).alias("sketch"),
            F.count("*").alias("n"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows when there are no clicks.
        .groupBy(F.lit("all"))
        .agg(
            top_k_sketch("combine", "sketch", sketch_size).alias("sketch"),
            F.sum("n").alias("total_clicks"),
        )
    )
    top_k = F.inline(top_k_sketch("estimate", "sketch", 2 * inverse_threshold)).alias(
        "product_id", "approx_clicks"
    )
    is_heavy_hitter = F.col("approx_clicks") * inverse_threshold >= F.col(
        "total_clicks"
    )
    return merged.select(top_k, "total_clicks").filter(is_heavy_hitter)
