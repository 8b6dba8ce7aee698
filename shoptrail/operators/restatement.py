"""Incrementally update stored flow counts when late actions arrive for processed sessions.

A late action replaces the page transition between its two neighbours with two new transitions,
so only the surrounding actions need to be re-sorted rather than the whole log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import truncate_to_hour
from shoptrail.operators.conversion import count_flows, sum_flow_counts
from shoptrail.operators.moves import MOVE_COLUMNS, build_page_moves
from shoptrail.operators.page_path import PagePath
from shoptrail.plans.joins import split_by_bloom_filter, skew_join
from shoptrail.storage.scratch import materialize


def get_surrounding_actions(actions: DataFrame, new_actions: DataFrame) -> DataFrame:
    """Return the existing actions that may be adjacent to ``new_actions``.

    These belong to the same session and fall either in an hour with a new action or in the
    session's nearest active hour before or after it.
    """
    hour = truncate_to_hour().alias("hour")
    affected_hours = materialize(new_actions.select("session_id", hour).distinct())
    sessions = materialize(affected_hours.select("session_id").distinct())
    candidate_hours, _ = split_by_bloom_filter(
        actions.select("session_id", hour), sessions, ["session_id"]
    )
    active_hours = skew_join(
        candidate_hours.distinct(), sessions, ["session_id"], "semi"
    )
    adjacent_window = (
        Window.partitionBy("session_id").orderBy("hour").rowsBetween(-1, 1)
    )
    target_hours = materialize(
        active_hours.withColumn("touched", F.lit(False))
        .unionByName(affected_hours.withColumn("touched", F.lit(True)))
        .groupBy("session_id", "hour")
        .agg(F.bool_or("touched").alias("touched"))
        .withColumn("needed", F.bool_or("touched").over(adjacent_window))
        .filter("needed")
        .select("session_id", "hour")
    )
    candidates, _ = split_by_bloom_filter(
        actions.select(*MOVE_COLUMNS, hour), target_hours, target_hours.columns
    )
    return skew_join(candidates, target_hours, target_hours.columns, "semi").drop(
        "hour"
    )


def update_flow_counts(
    counts: DataFrame,
    surrounding_actions: DataFrame,
    new_actions: DataFrame,
    path: PagePath,
) -> DataFrame:
    """Return the stored flow ``counts`` updated to include ``new_actions``.

    ``surrounding_actions`` is any subset of the already counted actions that includes the direct
    neighbours of every new action. Its flows are counted with and without the new actions, and the
    delta is applied. Spurious transitions across its gaps appear in both counts and cancel out.
    """
    existing_actions = materialize(surrounding_actions.select(*MOVE_COLUMNS))
    signed_actions = existing_actions.withColumn(
        "sign", F.explode(F.lit([-1, 1]))
    ).unionByName(new_actions.select(*MOVE_COLUMNS, F.lit(1).alias("sign")))
    counts_by_sign = count_flows(
        build_page_moves(signed_actions, key=["session_id", "sign"]), path, by=["sign"]
    )
    return (
        counts_by_sign.unionByName(counts.withColumn("sign", F.lit(1)))
        .groupBy("page_id", "flow")
        .agg(*sum_flow_counts(F.col("sign")))
    )


def compare_flow_counts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the old and new counts and rates for every flow that occurs in either input."""
    old_counts = old_counts.select(
        "flow",
        F.col("flow_count").alias("old_flow_count"),
        F.col("page_count").alias("old_page_count"),
    )
    return (
        new_counts.join(old_counts, "flow", "full")
        .fillna(0)
        .filter(F.col("flow_count") + F.col("old_flow_count") > 0)
        .select(
            "flow",
            "flow_count",
            "page_count",
            F.try_divide("flow_count", "page_count").alias("rate"),
            "old_flow_count",
            "old_page_count",
            F.try_divide("old_flow_count", "old_page_count").alias("old_rate"),
        )
    )
