"""Conversion rate breakdowns by day, sales area, audience and session.

Sessions are always sorted in full. A move is attributed to the day and city of its first action.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.areas import with_area
from shoptrail.operators.categories import (
    category_counts,
    filter_clicked_categories,
    filter_top_category_clicks,
)
from shoptrail.operators.conversion import (
    count_flows,
    compute_flow_rates,
    sum_flow_counts,
)
from shoptrail.operators.moves import SESSION_KEY, build_page_moves
from shoptrail.operators.page_path import PagePath
from shoptrail.operators.robots import with_robot_flag


def count_flows_by_session(actions: DataFrame, path: PagePath) -> DataFrame:
    """Count each flow per session, for the sessions that visited the flow's source page."""
    return build_page_moves(
        actions, per_session=lambda moves: count_flows(moves, path, SESSION_KEY)
    )


def compute_daily_conversion(actions: DataFrame, path: PagePath) -> DataFrame:
    """Compute conversion rates per logged ``date``."""
    return compute_flow_rates(
        count_flows(build_page_moves(actions, ties=["date"]), path, by=["date"])
    )


def compute_area_conversion(
    actions: DataFrame, cities: DataFrame, path: PagePath
) -> DataFrame:
    """Compute conversion rates per sales ``area``."""
    city_counts = count_flows(
        build_page_moves(actions, ties=["city_id"]), path, by=["city_id"]
    )
    return compute_flow_rates(
        with_area(city_counts, cities).groupBy("area", "flow").agg(*sum_flow_counts())
    )


def compute_audience_conversion(
    actions: DataFrame, path: PagePath, num_categories: int = 10
) -> DataFrame:
    """Compute conversion rates over the sessions that clicked each of the top categories."""
    audiences = (
        filter_top_category_clicks(
            actions, filter_clicked_categories(category_counts(actions)), num_categories
        )
        .select(F.col("click_category_id").alias("category_id"), "session_id")
        .distinct()
    )
    counts = count_flows_by_session(actions, path).join(audiences, "session_id")
    return compute_flow_rates(
        counts.groupBy("category_id", "flow").agg(*sum_flow_counts())
    )


def compute_conversion_without_robots(actions: DataFrame, path: PagePath) -> DataFrame:
    """Compute conversion rates excluding robot sessions; ``unfiltered_rate`` includes them."""
    counts = with_robot_flag(count_flows_by_session(actions, path), actions)
    is_human = (~F.col("is_robot")).cast("int")
    unfiltered_rate = (F.sum("flow_count") / F.sum("page_count")).alias(
        "unfiltered_rate"
    )
    totals = counts.groupBy("flow").agg(*sum_flow_counts(is_human), unfiltered_rate)
    return compute_flow_rates(totals).select(
        "flow", "flow_count", "page_count", "rate", "unfiltered_rate"
    )


def compute_conversion_intervals(
    actions: DataFrame, path: PagePath, confidence: float = 0.95
) -> DataFrame:
    """Compute each flow's rate and its ``margin`` of error, to distinguish change from noise.

    The actions of a session are not independent trials, so a binomial confidence interval would be
    too narrow. The rate is treated as a ratio of two sums over sessions instead (the delta method).
    With a single session the margin is null.
    """
    flows, views = (F.col(name).cast("double") for name in ("flow_count", "page_count"))
    totals = (
        count_flows_by_session(actions, path)
        .groupBy("flow")
        .agg(
            *sum_flow_counts(),
            F.count("*").alias("session_count"),
            F.sum(flows * flows).alias("flow_squares"),
            F.sum(flows * views).alias("mixed"),
            F.sum(views * views).alias("view_squares"),
        )
    )
    rate = F.col("rate")
    session_count = F.col("session_count")
    residual_sum_squares = F.col("flow_squares") - rate * (
        2 * F.col("mixed") - rate * F.col("view_squares")
    )
    variance = F.greatest(residual_sum_squares, F.lit(0.0)) * F.try_divide(
        session_count, session_count - 1
    )
    margin = (
        NormalDist().inv_cdf((1 + confidence) / 2)
        * F.sqrt(variance)
        / F.col("page_count")
    )
    return compute_flow_rates(totals).select(
        "flow", "session_count", "rate", margin.alias("margin")
    )
