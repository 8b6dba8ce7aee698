"""Product category popularity: clicks, orders and payments, overall and by day or city.

Category ids are strings here because order and payment lists are strings: ``7``, `` 7`` and ``07``
are three distinct categories, and a non-numeric entry also counts as a category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    ACTION_COUNT_COLUMNS,
    get_action_type,
    extract_category_ids,
    count_by_action_type,
    is_click,
    sum_action_counts,
)
from shoptrail.functions.text import strict_integer
from shoptrail.functions.times import (
    day_number,
    truncate_to_day,
    format_day,
    is_valid_time,
)
from shoptrail.operators.robots import with_robot_flag
from shoptrail.plans.graphs import find_ancestors
from shoptrail.plans.ranking import RANK, top, top_per_group, with_rank
from shoptrail.storage.scratch import materialize

# The log columns required to compute category counts.
CATEGORY_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")

CATEGORY_COUNTS_SCHEMA = "category_id STRING, " + ", ".join(
    f"{n} BIGINT" for n in ACTION_COUNT_COLUMNS
)
TOP_CATEGORIES_SCHEMA = f"{RANK} BIGINT, {CATEGORY_COUNTS_SCHEMA}"


def get_popularity_sort_order(tiebreaker: str = "category_id") -> list[Column]:
    """Return the sort keys: clicks, orders and payments descending, then ``tiebreaker`` ascending."""
    return [*map(F.desc, ACTION_COUNT_COLUMNS), F.asc(tiebreaker)]


def explode_category_events(actions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return an (``action``, ``entry_no``, ``category_id``) row per clicked, ordered or paid category."""
    return actions.select(
        *keep,
        get_action_type().alias("action"),
        F.posexplode(extract_category_ids()).alias("entry_no", "category_id"),
    ).withColumn("entry_no", F.col("entry_no") + 1)


def category_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``click_count``, ``order_count`` and ``pay_count`` per category and ``by`` columns."""
    events = explode_category_events(actions, by)
    return events.groupBy(*by, "category_id").agg(
        *count_by_action_type(F.col("action"))
    )


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Compute the counts in long format: ``cnt`` per observed category and ``action``."""
    return (
        explode_category_events(actions)
        .groupBy("category_id", "action")
        .agg(F.count("*").alias("cnt"))
    )


def get_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories with their rank and counts."""
    return top(category_counts(actions), get_popularity_sort_order(), n)


def get_top_category_ids(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ids of the top ``n`` categories as integers, in ``click_category_id``.

    A non-integer id fails the job: a malformed value that ranks this high indicates a corrupt log.
    """
    raw_id = F.col("category_id")
    error = F.raise_error(
        F.format_string("the hot category '%s' is not an integer", raw_id)
    )
    parsed_id = F.coalesce(strict_integer(raw_id), error)
    return (
        counts.orderBy(get_popularity_sort_order())
        .limit(n)
        .select(parsed_id.alias("click_category_id"))
    )


def filter_clicked_categories(counts: DataFrame) -> DataFrame:
    """Keep the categories with at least one click. Their ids are always integers."""
    return counts.filter(F.col("click_count") > 0)


def filter_top_category_clicks(
    actions: DataFrame, counts: DataFrame, n: int = 10
) -> DataFrame:
    """Keep the actions whose clicked category is among the top ``n`` in ``counts``.

    If the list entry ``-1`` ranks in the top ``n``, every non-click action matches it.
    """
    top_category_ids = F.broadcast(get_top_category_ids(counts, n))
    return actions.join(top_category_ids, "click_category_id", "semi").select(
        actions.columns
    )


def get_daily_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories per day, with the previous day's rank in ``previous_rk``."""
    dated_actions = actions.filter(is_valid_time()).withColumn("day", truncate_to_day())
    ranked = with_rank(
        category_counts(dated_actions, ["day"]), ["day"], get_popularity_sort_order()
    )
    previous_day_ranks = ranked.select(
        format_day(day_number("day") + 1).alias("day"),
        "category_id",
        F.col(RANK).alias("previous_rk"),
    )
    return (
        ranked.filter(F.col(RANK) <= n)
        .join(previous_day_ranks, ["day", "category_id"], "left")
        .select("day", RANK, "category_id", *ACTION_COUNT_COLUMNS, "previous_rk")
    )


def get_top_categories_by_city(
    actions: DataFrame, cities: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories per city, with their site-wide rank in ``overall_rk``."""
    counts = materialize(category_counts(actions, ["city_id"]))
    return (
        top_per_group(counts, ["city_id"], get_popularity_sort_order(), n)
        .join(_compute_overall_ranks(counts, "overall_rk"), "category_id")
        .join(cities, "city_id", "left")
        .select(
            "city_id",
            "city_name",
            RANK,
            "category_id",
            *ACTION_COUNT_COLUMNS,
            "overall_rk",
        )
    )


def get_top_categories_without_robots(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories excluding robot traffic; ``unfiltered_rk`` includes it."""
    counts = materialize(
        category_counts(with_robot_flag(actions, actions), ["is_robot"])
    )
    return (
        top(counts.filter(~F.col("is_robot")), get_popularity_sort_order(), n)
        .join(_compute_overall_ranks(counts, "unfiltered_rk"), "category_id")
        .select(RANK, "category_id", *ACTION_COUNT_COLUMNS, "unfiltered_rk")
    )


def _compute_overall_ranks(counts: DataFrame, rank_column: str) -> DataFrame:
    totals = counts.groupBy("category_id").agg(*sum_action_counts())
    return with_rank(totals, [], get_popularity_sort_order()).select(
        "category_id", F.col(RANK).alias(rank_column)
    )


def count_daily_clicks(actions: DataFrame) -> DataFrame:
    """Count clicks per numeric ``category_id`` and ``day``, ignoring invalid timestamps."""
    return (
        actions.filter(is_click() & is_valid_time())
        .groupBy(
            F.col("click_category_id").alias("category_id"),
            truncate_to_day().alias("day"),
        )
        .agg(F.count("*").alias("click_count"))
    )


def compute_click_trend(actions: DataFrame) -> DataFrame:
    """Compute each category's daily clicks and their ``lift`` over the prior seven-day average."""
    window = Window.partitionBy("category_id").orderBy(day_number("day"))
    prior_week_count = F.coalesce(
        F.sum("click_count").over(window.rangeBetween(-7, -1)), F.lit(0)
    )
    return count_daily_clicks(actions).withColumns(
        {
            "prior_week_count": prior_week_count,
            "lift": F.try_divide(7 * F.col("click_count"), prior_week_count),
            "running_count": F.sum("click_count").over(window),
        }
    )


def roll_up_category_tree(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum the counts of each category in the tree with those of all its descendants."""
    edges = categories.select("category_id", "parent_id").toDF("node", "parent")
    subtree_members = find_ancestors(edges).select(
        "ancestor", F.col("node").cast("string").alias("category_id")
    )
    return (
        subtree_members.join(category_counts(actions), "category_id", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(F.count("*").alias("subtree_size"), *sum_action_counts())
        .fillna(0)
    )
