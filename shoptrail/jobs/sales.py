"""Sales fact table with one row per ordered or paid product. Invalid baskets are quarantined."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    get_action_type,
    extract_category_ids,
    is_order,
    is_payment,
)
from shoptrail.functions.text import list_entries
from shoptrail.plans.graphs import find_ancestors
from shoptrail.plans.joins import skew_join
from shoptrail.sources.schema import ACTION_COLUMNS, ACTION_SCHEMA
from shoptrail.storage.scratch import materialize_with_aggregate
from shoptrail.storage.tables import VersionedTable

logger = logging.getLogger(__name__)

_LINE_SCHEMA = (
    "kind STRING, user_id BIGINT, session_id STRING, action_time STRING, city_id BIGINT, "
    "category_id BIGINT, product_id BIGINT, quantity BIGINT, product_name STRING, "
    "department_id BIGINT, area STRING"
)


class LoadStats(NamedTuple):
    """Counts of orders and payments loaded, dropped as duplicates and quarantined."""

    loaded: int
    repeats: int
    quarantined: int


class SalesTable:
    """Order lines from the log, plus a quarantine table for actions with invalid id lists."""

    def __init__(self, spark: SparkSession, location: str):
        self._lines = VersionedTable(spark, f"{location}/lines", _LINE_SCHEMA)
        rejects_schema = f"{ACTION_SCHEMA}, reason STRING"
        self._rejects = VersionedTable(spark, f"{location}/rejects", rejects_schema)

    def load(
        self,
        actions: DataFrame,
        products: DataFrame,
        categories: DataFrame,
        cities: DataFrame,
    ) -> LoadStats:
        """Refresh both tables from ``actions``. A rerun only writes missing or changed tables."""
        baskets = (
            actions.filter(is_order() | is_payment()).groupBy(*ACTION_COLUMNS).count()
        )
        is_valid = F.isnull("reason")
        duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
        validated, counts = materialize_with_aggregate(
            baskets.withColumn("reason", _get_rejection_reason()),
            F.struct(F.count_if(is_valid), duplicate_count, F.count("reason")),
        )
        lines = _build_order_lines(validated.filter(is_valid))
        self._lines.refresh(_enrich_order_lines(lines, products, categories, cities))
        self._rejects.refresh(validated.filter(~is_valid))
        stats = LoadStats(*counts)
        logger.info("%d actions loaded, %d dropped as repeats, %d quarantined", *stats)
        return stats

    def lines(self) -> DataFrame:
        """Return the stored order lines."""
        return self._lines.latest()

    def quarantine(self) -> DataFrame:
        """Return the rejected actions with all original columns and a rejection ``reason``."""
        return self._rejects.latest()


def _parse_product_ids() -> Column:
    raw_ids = F.when(is_order(), F.col("order_product_ids")).otherwise(
        F.col("pay_product_ids")
    )
    return list_entries(raw_ids)


def _get_rejection_reason() -> Column:
    """Return why an action's category and product id lists are invalid, or null if they are valid."""

    def is_valid_id(raw_id: Column) -> Column:
        parsed_id = raw_id.try_cast("bigint")
        return parsed_id.cast("string").eqNullSafe(raw_id) & (parsed_id >= 0)

    category_ids = extract_category_ids()
    product_ids = _parse_product_ids()
    return (
        F.when(F.size(category_ids) != F.size(product_ids), "unequal lists")
        .when(F.size(category_ids) == 0, "empty lists")
        .when(~F.forall(category_ids, is_valid_id), "bad category id")
        .when(~F.forall(product_ids, is_valid_id), "bad product id")
    )


def _build_order_lines(valid_actions: DataFrame) -> DataFrame:
    id_arrays = [
        ids.try_cast("array<bigint>")
        for ids in (extract_category_ids(), _parse_product_ids())
    ]
    id_pairs = F.inline(F.arrays_zip(*id_arrays)).alias("category_id", "product_id")
    context_columns = ("user_id", "session_id", "action_time", "city_id")
    items = valid_actions.select(
        get_action_type().alias("kind"), *context_columns, id_pairs
    )
    return items.groupBy(items.columns).agg(F.count("*").alias("quantity"))


def _enrich_order_lines(
    lines: DataFrame, products: DataFrame, categories: DataFrame, cities: DataFrame
) -> DataFrame:
    """Enrich order lines with the product name, department (root category) and city area."""
    edges = categories.select("category_id", "parent_id").toDF("node", "parent")
    roots = edges.filter(F.isnull("parent")).select(F.col("node").alias("ancestor"))
    departments = (
        find_ancestors(edges).join(roots, "ancestor").select("node", "ancestor")
    )
    lookups = [
        products.select("product_id", "product_name").distinct(),
        departments.toDF("category_id", "department_id"),
        cities.select("city_id", "area"),
    ]
    for lookup in lookups:
        lines = skew_join(lines, lookup, lookup.columns[:1], "left")
    return lines
