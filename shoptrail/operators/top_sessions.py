"""Top sessions per category by click count.

Clicks are aggregated per category and session before ranking, and each task emits only its local
top N, so the sessions of a skewed category are never all shuffled to a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.operators.categories import category_counts, filter_top_category_clicks
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranking import RANK, top, top_per_group
from shoptrail.storage.scratch import materialize

TOP_SESSIONS_SCHEMA = (
    f"category_id BIGINT, {RANK} BIGINT, session_id STRING, cnt BIGINT"
)


def session_rank_order() -> list[Column]:
    """Return the sort order: click count descending, with ties broken by ascending session id."""
    return [F.desc("cnt"), F.asc("session_id")]


def count_session_clicks(clicks: DataFrame) -> DataFrame:
    """Count the input rows per clicked ``category_id`` and session as ``cnt``."""
    category = F.col("click_category_id").alias("category_id")
    return clicks.groupBy(category, "session_id").agg(F.count("*").alias("cnt"))


def top_sessions(clicks: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` sessions by click count for each category in ``clicks``."""
    return top_per_group(
        count_session_clicks(clicks), ["category_id"], session_rank_order(), n
    )


def hot_category_top_sessions(
    actions: DataFrame, categories: int = 10, n: int = 10
) -> DataFrame:
    """Return the top ``n`` sessions for each of the ``categories`` highest-ranked categories."""
    return top_sessions(
        filter_top_category_clicks(actions, category_counts(actions), categories), n
    )


def top_sessions_of_category(
    actions: DataFrame, category_id: int, n: int = 10
) -> DataFrame:
    """Return the top ``n`` sessions by click count for a single category."""
    clicks = actions.filter(F.col("click_category_id") == category_id)
    return top(
        count_session_clicks(clicks).drop("category_id"), session_rank_order(), n
    )


def nest_sessions(ranked: DataFrame) -> DataFrame:
    """Collect ranked sessions into one row per category, with a ``sessions`` array sorted by rank."""
    entries = F.collect_list(F.struct(RANK, "session_id", "cnt"))
    return ranked.groupBy("category_id").agg(F.sort_array(entries).alias("sessions"))


def session_click_shares(actions: DataFrame) -> DataFrame:
    """Compute each session's click count per category and its share of the category total."""
    clicks = actions.filter(is_click())
    totals = clicks.groupBy(F.col("click_category_id").alias("category_id")).count()
    return skew_join(
        count_session_clicks(clicks), materialize(totals), ["category_id"]
    ).select(
        "category_id",
        "session_id",
        "cnt",
        (F.col("cnt") / F.col("count")).alias("click_share"),
    )


def click_concentration(actions: DataFrame, n: int = 10) -> DataFrame:
    """Measure how concentrated each category's clicks are in a few sessions, e.g. from bot traffic.

    ``top_share`` is the click share of the top ``n`` sessions. ``effective_sessions`` is the number
    of equally active sessions that would give the same concentration (inverse Herfindahl index).
    """
    counts = materialize(count_session_clicks(actions.filter(is_click())))
    top_session_counts = top_per_group(counts, ["category_id"], session_rank_order(), n)
    totals = counts.groupBy("category_id").agg(
        F.sum("cnt").alias("click_count"),
        F.count("*").alias("session_count"),
        (F.sum("cnt") ** 2 / F.sum(F.col("cnt") ** 2)).alias("effective_sessions"),
    )
    top_clicks = top_session_counts.groupBy("category_id").agg(
        F.sum("cnt").alias("top_clicks")
    )
    return totals.join(top_clicks, "category_id").select(
        *totals.columns, (F.col("top_clicks") / F.col("click_count")).alias("top_share")
    )
