"""Traffic and product metrics by sales area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import get_action_type, is_product_click
from shoptrail.plans.hot_keys import aggregate_by_key, repartition_by_size
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranking import RANK, argmax, top_per_group

UNKNOWN_AREA = "unknown"

_VISITOR_COLUMNS = ("date", "area", "action")
_VISITOR = ("session_id", "user_id")


def with_area(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the sales ``area`` of each row's city."""
    joined = skew_join(df, cities.select("city_id", "area"), ["city_id"], "left")
    return joined.fillna(UNKNOWN_AREA, ["area"])


def get_top_products_by_area(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` most clicked products per area, each with its top city by clicks."""
    product = F.col("click_product_id").alias("product_id")
    city_clicks = actions.filter(is_product_click()).groupBy("city_id", product).count()
    area_clicks = (
        with_area(city_clicks, cities)
        .groupBy("area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            argmax("city_id", F.col("count")).alias("top_city_id"),
            (F.max("count") / F.sum("count")).alias("top_city_share"),
        )
    )
    product_names = products.select("product_id", "product_name").distinct()
    return (
        top_per_group(area_clicks, ["area"], [F.desc("click_count"), "product_id"], n)
        .join(product_names, "product_id", "left")
        .select("area", RANK, "product_id", "product_name", *area_clicks.columns[2:])
    )


def count_visitor_actions_by_cell(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count actions per cube cell for each session and each user, partitioned by session or user.

    Sessions and users are aggregated separately, so a session ID shared by multiple users still
    produces only one row per cell.
    """
    session_or_user = F.stack(
        F.lit(2), "session_id", F.lit(None), F.lit(None), "user_id"
    )
    visits = (
        with_area(actions, F.broadcast(cities))
        .withColumn("action", F.coalesce(get_action_type(), F.lit("other")))
        .select(*_VISITOR_COLUMNS, session_or_user.alias(*_VISITOR))
    )
    cells = aggregate_by_key(
        visits, _VISITOR, lambda df: df.groupBy(visits.columns).count()
    )
    return cells.repartition(*_VISITOR)


def build_traffic_cube(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count actions, sessions and users for every grouping set of date, area and action type.

    A null dimension means "all". ``cube`` would shuffle each visitor once per group it belongs to.
    Partitioning by session or user first lets its few cells be expanded and deduplicated locally.
    Each action counts towards both a session and a user, so the partition count is based on twice
    the number of actions.
    """
    cells = repartition_by_size(
        count_visitor_actions_by_cell(actions, cities),
        _VISITOR,
        len(_VISITOR) * actions.count(),
    )
    for dimension in _VISITOR_COLUMNS:
        cells = cells.withColumn(dimension, F.explode(F.array(dimension, F.lit(None))))
    return (
        cells.groupBy(*_VISITOR, *_VISITOR_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .groupBy(*_VISITOR_COLUMNS)
        .agg(
            F.sum(F.when(F.col("user_id").isNull(), F.col("count"))).alias(
                "action_count"
            ),
            F.count("session_id").alias("session_count"),
            F.count("user_id").alias("user_count"),
        )
    )
