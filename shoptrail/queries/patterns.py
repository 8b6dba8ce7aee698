"""Frequent itemset and sequential pattern mining queries for orders and browsing sessions."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import baskets, sequences
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import read_actions


def _basket_items_sql(ids_column: str) -> str:
    return f"""(
        SELECT DISTINCT basket, item
        FROM (SELECT basket, unnest(string_split(nullif({ids_column}, 'null'), ',')) AS item
              FROM (SELECT row_number() OVER () AS basket, *
                    FROM (SELECT DISTINCT * FROM visit_actions WHERE {sql.ACTION_TYPE} = 'order')))
        WHERE item <> '')"""


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are ordered together, with confidence and lift."""
    return baskets.find_frequent_product_pairs(read_actions(spark, data_dir))


PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item) AS n FROM {_basket_items_sql("order_product_ids")})
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_count,
       a.n AS count_a, b.n AS count_b,
       count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 2"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four categories that are ordered together."""
    return baskets.find_frequent_category_sets(read_actions(spark, data_dir))


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE items AS MATERIALIZED {_basket_items_sql("order_category_ids")},
total AS (SELECT count(DISTINCT basket) AS n FROM items),
sets(basket, members) AS (
    SELECT basket, [item] FROM items
    UNION ALL
    SELECT basket, list_append(members, item) FROM sets JOIN items USING (basket), total
    WHERE item > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, item) * 200 >= greatest(n, 5 * 200))
SELECT array_to_string(members, ',') AS category_set, CAST(len(members) AS INTEGER) AS set_size,
       count(*) AS basket_count, count(*) / (FROM total) AS support
FROM sets WHERE len(members) > 1 GROUP BY members"""


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent contiguous page sequences as candidate paths for conversion analysis."""
    return sequences.frequent_page_paths(read_actions(spark, data_dir))


FREQUENT_PAGE_PATHS_SQL = f"""
WITH RECURSIVE steps AS MATERIALIZED (SELECT session_id, step_no, page_id FROM {sql.PAGE_TRANSITIONS}),
total AS (SELECT count(DISTINCT session_id) AS n FROM steps),
runs(session_id, step_no, pages, sessions, stem_sessions) AS (
    SELECT session_id, step_no, [page_id],
           count(DISTINCT session_id) OVER (PARTITION BY page_id), CAST(NULL AS BIGINT)
    FROM steps
    UNION ALL
    SELECT s.session_id, s.step_no, list_append(pages, page_id),
           count(DISTINCT s.session_id) OVER (PARTITION BY pages, page_id) AS longer, sessions
    FROM runs r JOIN steps s ON s.session_id = r.session_id AND s.step_no = r.step_no + 1, total
    QUALIFY longer * 500 >= greatest(n, 5 * 500))
SELECT DISTINCT array_to_string(pages, ',') AS path, CAST(len(pages) AS INTEGER) AS path_length,
       sessions AS session_count, sessions / stem_sessions AS continue_rate
FROM runs WHERE len(pages) > 1"""


def frequent_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category click sequences within sessions, allowing intervening clicks."""
    return sequences.frequent_category_sequences(read_actions(spark, data_dir))


FREQUENT_CATEGORY_SEQUENCES_SQL = f"""
WITH RECURSIVE clicks AS MATERIALIZED (
    SELECT session_id, click_category_id AS category, list(DISTINCT action_time) AS times
    FROM visit_actions WHERE {sql.IS_CLICK} GROUP BY ALL),
total AS (SELECT count(DISTINCT session_id) AS n FROM clicks),
matches(session_id, ids, completed) AS (
    SELECT session_id, [category], list_min(times) FROM clicks
    UNION ALL
    SELECT session_id, list_append(ids, category), list_min([t FOR t IN times IF t > completed])
    FROM (SELECT session_id, ids, category, completed
          FROM matches
          JOIN (SELECT *, list_max(times) AS latest FROM clicks) USING (session_id), total
          WHERE len(ids) < 4 AND latest > completed AND NOT list_contains(ids, category)
          QUALIFY count(*) OVER (PARTITION BY ids, category) * 2000 >= greatest(n, 5 * 2000))
    JOIN clicks USING (session_id, category))
SELECT array_to_string(ids, '->') AS category_sequence,
       CAST(len(ids) AS INTEGER) AS sequence_length,
       count(*) AS session_count, count(*) / (FROM total) AS support
FROM matches WHERE len(ids) > 1 GROUP BY ids"""
