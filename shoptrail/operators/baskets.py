"""Market basket analysis: product pairs and category sets that are ordered together."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    extract_category_ids,
    is_order,
    extract_product_ids,
)
from shoptrail.operators.support import MinSupport
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranges import repartition_evenly
from shoptrail.sources.schema import ACTION_COLUMNS
from shoptrail.storage.scratch import materialize, materialize_with_aggregate

# Up to this size, enumerating a basket's pairs is cheaper than searching for overlapping baskets.
MAX_SHORT_BASKET_SIZE = 16

_ANCHORS_PER_ROW = 64


def _build_baskets(actions: DataFrame, item_ids: Column) -> tuple[DataFrame, int]:
    """Return the distinct baskets with their ``orders`` count, and the total number of orders.

    Exact duplicate rows count as one order, and orders with an empty basket are excluded.
    """
    items = F.sort_array(F.array_distinct(F.array_remove(item_ids, "")))
    baskets = (
        actions.filter(is_order())
        .select(*ACTION_COLUMNS)
        .distinct()
        .groupBy(items.alias("items"))
        .agg(F.count("*").alias("orders"))
        .filter(F.size("items") > 0)
        .withColumn("basket", F.unhex(F.sha2(F.array_join("items", ","), 256)))
    )
    return materialize_with_aggregate(baskets, F.coalesce(F.sum("orders"), F.lit(0)))


def _find_frequent_items(
    baskets: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items in at least ``min_count`` orders, and their (basket, item) rows."""
    basket_items = baskets.select("basket", "orders", F.explode("items").alias("item"))
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.sum("orders").alias("item_orders"), F.count("*").alias("item_baskets"))
        .filter(F.col("item_orders") >= min_count)
    )
    return frequent_items, skew_join(basket_items, frequent_items, ["item"])


def find_frequent_category_sets(
    actions: DataFrame, support: MinSupport = MinSupport(0.005), max_size: int = 4
) -> DataFrame:
    """Return the sets of two to ``max_size`` categories that are frequently ordered together.

    Itemsets are extended one item at a time, from frequent itemsets and frequent categories only,
    and baskets with the same remaining items are merged. MLlib's FP-growth is not used because it
    has no itemset size limit: a few long, similar baskets would make it enumerate all their subsets.
    """
    baskets, total_orders = _build_baskets(actions, extract_category_ids())
    min_count = support.min_count(total_orders)
    _, basket_items = _find_frequent_items(baskets, min_count)

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        merged = itemsets.groupBy("members", "rest").agg(
            F.sum("orders").alias("orders")
        )
        return merged.select("*", F.posexplode("rest").alias("at", "item")).select(
            F.array_append("members", F.col("item")).alias("members"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
            "orders",
        )

    itemsets = extend_itemsets(
        basket_items.groupBy("basket", "orders").agg(
            F.array().cast("array<string>").alias("members"),
            F.sort_array(F.collect_list("item")).alias("rest"),
        )
    )
    frequent_by_size = []
    for _ in range(2, max_size + 1):
        candidates = extend_itemsets(materialize(itemsets.filter(F.size("rest") > 0)))
        counts = (
            candidates.groupBy("members")
            .agg(F.sum("orders").alias("basket_count"))
            .filter(F.col("basket_count") >= min_count)
        )
        frequent_itemsets, num_frequent = materialize_with_aggregate(
            counts, F.count("*")
        )
        frequent_by_size.append(frequent_itemsets)
        if not num_frequent:
            break
        itemsets = skew_join(candidates, frequent_itemsets, ["members"], "semi")
    return reduce(DataFrame.union, frequent_by_size).select(
        F.array_join("members", ",").alias("category_set"),
        F.size("members").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / total_orders).alias("support"),
    )


def find_frequent_product_pairs(
    actions: DataFrame, short_basket: int = MAX_SHORT_BASKET_SIZE
) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with confidence and lift.

    Enumerating every pair in a long basket is quadratic in its size, and nearly all of those pairs
    occur nowhere else. Each item therefore uses the cheaper of two exact strategies (Chiba and
    Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985). A product whose basket count is
    at least the current basket's size is an anchor and is paired directly with the other items. A
    rarer product is looked up in its other baskets and paired only with items in the intersections.
    """
    baskets, total_orders = _build_baskets(actions, extract_product_ids())
    products, basket_items = _find_frequent_items(baskets, min_count=2)

    size = F.size("entries")
    all_anchors = (size <= short_basket) | (F.col("orders") > 1)
    anchors = F.filter(
        "entries", lambda entry: all_anchors | (entry.item_baskets >= size)
    )["item"]
    split_baskets = materialize(
        basket_items.groupBy("basket", "orders")
        .agg(
            F.sort_array(F.collect_list(F.struct("item", "item_baskets"))).alias(
                "entries"
            )
        )
        .withColumn("anchors", anchors)
        .withColumn("rare", F.array_except("entries.item", "anchors"))
        .drop("entries")
    )
    direct_pairs = _generate_pairs(
        split_baskets.select("orders", "anchors", F.col("rare").alias("others"))
    )
    overlap_pairs = (
        _generate_pairs(_find_rare_product_overlaps(split_baskets))
        .distinct()
        .drop("basket")
    )

    def get_order_counts(side: str) -> DataFrame:
        return products.select("item", "item_orders").toDF(
            f"product_{side}", f"count_{side}"
        )

    pairs = (
        direct_pairs.unionByName(overlap_pairs)
        .groupBy("product_a", "product_b")
        .agg(F.sum("orders").alias("pair_count"))
        .filter(F.col("pair_count") >= 2)
    )
    for side in "ab":
        pairs = skew_join(pairs, get_order_counts(side), [f"product_{side}"])
    pair_count, count_a, count_b = (
        F.col(name).cast("double") for name in ("pair_count", "count_a", "count_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_count",
        "count_a",
        "count_b",
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * total_orders / (count_a * count_b)).alias("lift"),
    )


def _find_rare_product_overlaps(split_baskets: DataFrame) -> DataFrame:
    """Return the groups of rare products that each long basket shares with another basket.

    If pairing within a basket's groups would cost more than pairing all of its rare products
    directly, fall back to a single group containing all of them.
    """
    rare_items = split_baskets.select("basket", F.explode("rare").alias("item"))
    other_basket_items = split_baskets.select(
        F.col("basket").alias("other"),
        F.explode(F.concat("anchors", "rare")).alias("item"),
    )
    overlap_groups = materialize(
        skew_join(other_basket_items, rare_items, ["item"])
        .filter(F.col("basket") != F.col("other"))
        .groupBy("basket", "other")
        .agg(F.sort_array(F.collect_list("item")).alias("anchors"))
        .filter(F.size("anchors") > 1)
        .select("basket", "anchors")
        .distinct()
    )
    fallback_groups = (
        overlap_groups.groupBy("basket")
        .agg(F.sum(F.pow(F.size("anchors"), 2)).alias("cost"))
        .join(split_baskets.select("basket", F.col("rare").alias("anchors")), "basket")
        .filter(F.col("cost") > F.pow(F.size("anchors"), 2))
        .drop("cost")
    )
    return (
        skew_join(overlap_groups, fallback_groups, ["basket"], "anti")
        .unionByName(fallback_groups)
        .withColumns({"others": F.array().cast("array<string>"), "orders": F.lit(1)})
    )


def _generate_pairs(groups: DataFrame) -> DataFrame:
    """Pair each of a row's ``anchors`` with the subsequent anchors and with its ``others``.

    Long anchor arrays are first chunked and repartitioned to spread the work across tasks.
    """
    passthrough_columns = [
        name for name in groups.columns if name not in ("anchors", "others")
    ]
    chunk_starts = F.sequence(F.lit(1), F.size("anchors"), F.lit(_ANCHORS_PER_ROW))
    items = F.concat("anchors", "others")
    chunks = (
        groups.filter(F.size("anchors") > 0)
        .withColumn("start", F.explode(chunk_starts))
        .select(
            *passthrough_columns,
            F.slice("anchors", "start", _ANCHORS_PER_ROW).alias("anchors"),
            F.slice(items, "start", F.size(items)).alias("items"),
        )
    )
    subsequent_items = F.slice("items", F.col("at") + 2, F.size("items"))
    pair_columns = F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias(
        "product_b"
    )
    return (
        repartition_evenly(chunks)
        .select(*passthrough_columns, "items", F.posexplode("anchors").alias("at", "a"))
        .select(*passthrough_columns, "a", F.explode(subsequent_items).alias("b"))
        .select(*passthrough_columns, *pair_columns)
    )
