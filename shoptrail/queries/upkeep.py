"""Data quality and table maintenance queries for the action log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.city_history import CityHistory
from shoptrail.jobs.deliveries import (
    CategoryCountsTable,
    ConversionTable,
    iter_deliveries,
)
from shoptrail.jobs.retention import RetentionArchive
from shoptrail.jobs.sales import SalesTable
from shoptrail.operators import quality
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.action_table import ActionTable, new_actions
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage.scratch import new_scratch_location

EXPIRIES = (date(2025, 5, 12), date(2025, 5, 19))


def visit_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the action log.

    Counts duplicates, invalid timestamps, missing session IDs, mixed action types and malformed
    ID lists.
    """
    return quality.compute_daily_quality_metrics(read_actions(spark, data_dir))


VISIT_LOG_QUALITY_SQL = f"""
SELECT date, count(*) AS row_count, count(*) - count(DISTINCT ({sql.ACTION_COLUMNS_SQL})) AS repeat_count,
       count(*) FILTER (NOT valid) AS bad_time_count,
       count(*) FILTER (valid AND action_time[:10] <> date) AS wrong_date_count,
       count(*) FILTER (session_id IN ('', 'null')) AS lost_session_count,
       count(*) FILTER (if({sql.IS_CLICK}, 1, 0) + if(order_category_ids <> 'null', 1, 0)
                        + if(pay_category_ids <> 'null', 1, 0) > 1) AS mixed_kind_count,
       count(*) FILTER (NOT (regexp_full_match(order_category_ids, clean)
                             AND regexp_full_match(pay_category_ids, clean))) AS odd_list_count
FROM (SELECT *, action_time IN (SELECT action_time FROM {sql.TIMED_ACTIONS}) AS valid,
             'null|[1-9][0-9]*(,[1-9][0-9]*)*' AS clean
      FROM visit_actions)
GROUP BY date"""


def lookup_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs missing from the lookup tables and clicks with a product/category mismatch."""
    lookups = [
        read_table(spark, data_dir, name)
        for name in ("cities", "categories", "products")
    ]
    return quality.audit_ids(read_actions(spark, data_dir), *lookups)


LOOKUP_ID_AUDIT_SQL = f"""
SELECT problem, bad_id, count(*) AS row_count, count(DISTINCT session_id) AS session_count
FROM (
    SELECT 'unknown_city' AS problem, city_id AS bad_id, session_id
    FROM visit_actions ANTI JOIN cities USING (city_id)
    UNION ALL
    SELECT 'unknown_category', click_category_id, session_id
    FROM visit_actions ANTI JOIN categories ON category_id = click_category_id
    UNION ALL
    SELECT 'unknown_product', click_product_id, session_id
    FROM visit_actions ANTI JOIN products ON product_id = click_product_id
    UNION ALL
    SELECT 'category_mismatch', click_product_id, session_id
    FROM visit_actions SEMI JOIN products
      ON product_id = click_product_id AND category_id <> click_category_id
    WHERE {sql.IS_CLICK})
WHERE bad_id <> -1 GROUP BY ALL"""


def late_actions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the action log, then merge each late delivery without inserting duplicates."""
    table = ActionTable(spark, new_scratch_location(spark))
    table.load_actions(read_actions(spark, data_dir))
    table.merge_backlog(read_table(spark, data_dir, "late_actions"))
    return table.actions().drop("log_file")


LATE_ACTIONS_MERGE_SQL = f"""
SELECT {sql.ACTION_COLUMNS_SQL}, CAST(NULL AS INTEGER) AS delivery_no FROM visit_actions
UNION ALL SELECT * FROM {sql.NEW_ACTIONS}"""


def category_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the category counts table, then incrementally upsert each late delivery."""
    actions = read_actions(spark, data_dir)
    table = CategoryCountsTable(spark, new_scratch_location(spark))
    table.initialize(actions)
    late_actions = read_table(spark, data_dir, "late_actions")
    for delivery_no, delivery in iter_deliveries(new_actions(late_actions, actions)):
        table.upsert(delivery, delivery_no)
    return table.current()


CATEGORY_COUNTS_UPSERT_SQL = f"""
WITH merged AS ({LATE_ACTIONS_MERGE_SQL})
SELECT category_id, {sql.ACTION_TYPE_COUNTS}, max(delivery_no) AS last_delivery_no
FROM {sql.category_events("merged")} GROUP BY category_id"""


def page_conversion_restate(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Write the conversion counts, restate them for late actions, and return old and new values."""
    actions = read_actions(spark, data_dir)
    table = ConversionTable(spark, new_scratch_location(spark), path)
    table.initialize(actions)
    late_actions = read_table(spark, data_dir, "late_actions")
    # Apply the whole backlog as one delivery so the log is scanned for adjacent actions only once.
    table.restate(actions, new_actions(late_actions, actions), delivery_no=1)
    return table.corrections()


PAGE_CONVERSION_RESTATE_SQL = f"""
WITH merged AS ({LATE_ACTIONS_MERGE_SQL})
SELECT n.*, coalesce(o.flow_count, 0) AS old_flow_count,
       coalesce(o.page_count, 0) AS old_page_count, o.rate AS old_rate
FROM {sql.flow_counts(sql.moves("merged"))} n LEFT JOIN {sql.flow_counts(sql.PAGE_TRANSITIONS)} o USING (flow)
WHERE n.flow_count > 0 OR o.flow_count > 0"""


def order_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one sales line item per ordered or paid product and quarantine malformed baskets."""
    table = SalesTable(spark, new_scratch_location(spark))
    lookups = [
        read_table(spark, data_dir, name)
        for name in ("products", "categories", "cities")
    ]
    table.load(read_actions(spark, data_dir), *lookups)
    return table.lines()


ORDER_LINES_LOAD_SQL = f"""
WITH RECURSIVE departments AS (
    SELECT category_id, category_id AS department_id FROM categories WHERE parent_id IS NULL
    UNION
    SELECT c.category_id, department_id FROM categories c JOIN departments d
      ON c.parent_id = d.category_id),
baskets AS (
    SELECT DISTINCT *, {sql.ACTION_TYPE} AS kind,
           {sql.list_entries("if(kind = 'order', order_category_ids, pay_category_ids)")} AS cs,
           {sql.list_entries("if(kind = 'order', order_product_ids, pay_product_ids)")} AS ps
    FROM visit_actions WHERE kind <> 'click'),
lines AS (
    SELECT kind, user_id, session_id, action_time, city_id,
           TRY_CAST(unnest(cs) AS BIGINT) AS category_id,
           TRY_CAST(unnest(ps) AS BIGINT) AS product_id
    FROM baskets
    WHERE len(cs) = len(ps) AND list_bool_and(list_transform(cs || ps, lambda e:
          regexp_full_match(e, '0|[1-9][0-9]*') AND TRY_CAST(e AS BIGINT) IS NOT NULL)))
SELECT l.*, product_name, department_id, area
FROM (SELECT *, count(*) AS quantity FROM lines GROUP BY ALL) l
LEFT JOIN (SELECT DISTINCT product_id, product_name FROM products) USING (product_id)
LEFT JOIN departments USING (category_id) LEFT JOIN cities USING (city_id)"""


def user_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's city and update it for each late delivery."""
    history = CityHistory(spark, new_scratch_location(spark))
    history.apply(read_actions(spark, data_dir), 0)
    deliveries = iter_deliveries(read_table(spark, data_dir, "late_actions"))
    for version, (_, delivery) in enumerate(deliveries, start=1):
        history.apply(delivery, version)
    return history.current()


USER_CITY_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT user_id, action_time, min(city_id) AS city_id
    FROM {sql.timed_actions("(FROM visit_actions UNION ALL BY NAME FROM late_actions)")}
    WHERE city_id <> -1 GROUP BY ALL),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY user_id ORDER BY action_time) AS version_no
    FROM (SELECT *, city_id IS DISTINCT FROM
                    lag(city_id) OVER (PARTITION BY user_id ORDER BY action_time) AS moved
          FROM sightings))
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to
FROM (SELECT user_id, version_no, city_id, min(action_time) AS valid_from,
             max(action_time) AS last_seen
      FROM numbered GROUP BY ALL)"""


def log_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, expire its first two weeks, and roll them up into anonymous all-time counts."""
    archive = RetentionArchive(spark, new_scratch_location(spark))
    archive.initialize(read_actions(spark, data_dir))
    archive.expire(*EXPIRIES)
    return archive.totals()


LOG_RETENTION_ARCHIVE_SQL = f"""
SELECT measure, subject, count(*) FILTER (action_time < '{EXPIRIES[-1]}') AS archived_count,
       count(*) FILTER (action_time >= '{EXPIRIES[-1]}') AS kept_count
FROM (SELECT action AS measure, category_id AS subject, action_time
      FROM {sql.category_events("visit_actions")}
      UNION ALL SELECT 'page', CAST(page_id AS VARCHAR), action_time FROM visit_actions
      UNION ALL SELECT 'flow', concat(page_id, '->', next_page_id), action_time
      FROM {sql.PAGE_TRANSITIONS} WHERE next_page_id IS NOT NULL)
GROUP BY ALL"""
