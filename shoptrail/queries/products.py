"""Product, order and payment queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import areas, attribution, products
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import read_actions, read_table


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per category, ranked by clicks, then orders, then payments."""
    return products.top_products_by_category(read_actions(spark, data_dir))


CATEGORY_TOP_PRODUCTS_SQL = f"""
WITH listed AS (
    SELECT *, CASE action WHEN 'click' THEN CAST(nullif(click_product_id, -1) AS VARCHAR)
                          WHEN 'order' THEN nullif(order_product_ids, 'null')
                          ELSE nullif(pay_product_ids, 'null') END AS product_list,
           {sql.list_entries("product_list")} AS product_ids
    FROM {sql.category_events("visit_actions")})
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY {sql.POPULARITY_ORDER}, product_id) AS rk,
       product_id, click_count, order_count, pay_count
FROM (SELECT category_id, product_ids[entry_no] AS product_id, {sql.ACTION_TYPE_COUNTS}
      FROM listed WHERE len(product_ids) = len(ids) GROUP BY ALL)
QUALIFY rk <= 10"""


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products by clicks per sales area, each with its top city by clicks."""
    return areas.get_top_products_by_area(
        read_actions(spark, data_dir),
        read_table(spark, data_dir, "cities"),
        read_table(spark, data_dir, "products"),
    )


AREA_TOP_PRODUCTS_SQL = f"""
WITH city_clicks AS (
    SELECT coalesce(area, 'unknown') AS area, click_product_id AS product_id, city_id, count(*) AS n
    FROM visit_actions LEFT JOIN cities USING (city_id) WHERE {sql.IS_PRODUCT_CLICK} GROUP BY ALL)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY sum(n) DESC, product_id) AS rk,
       product_id, product_name, CAST(sum(n) AS BIGINT) AS click_count,
       first(city_id ORDER BY n DESC, city_id) AS top_city_id, max(n) / sum(n) AS top_city_share
FROM city_clicks LEFT JOIN (SELECT DISTINCT * FROM products) USING (product_id)
GROUP BY area, product_id, product_name QUALIFY rk <= 3"""


def product_clicked_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five other products most often clicked next."""
    return products.clicked_next(read_actions(spark, data_dir))


PRODUCT_CLICKED_NEXT_SQL = f"""
WITH clicks AS (
    SELECT session_id, click_product_id AS product_id, lead(click_product_id) OVER (
        PARTITION BY session_id ORDER BY action_time, page_id, click_product_id) AS next_product_id
    FROM visit_actions WHERE {sql.IS_PRODUCT_CLICK})
SELECT product_id, row_number() OVER (
           PARTITION BY product_id
           ORDER BY session_count DESC, move_count DESC, next_product_id) AS rk,
       next_product_id, session_count, move_count
FROM (SELECT product_id, next_product_id,
             count(DISTINCT session_id) AS session_count, count(*) AS move_count
      FROM clicks WHERE product_id <> next_product_id GROUP BY ALL)
QUALIFY rk <= 5"""


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ordered product to the user's last click on it within a 7-day lookback window."""
    return attribution.attribute_orders_to_clicks(read_actions(spark, data_dir))


ORDER_CLICK_ATTRIBUTION_SQL = f"""
WITH ordered AS (
    SELECT DISTINCT user_id, action_time, sec,
           unnest(string_split(nullif(order_product_ids, 'null'), ',')) AS product_id
    FROM {sql.TIMED_ACTIONS} WHERE {sql.ACTION_TYPE} = 'order')
SELECT o.user_id, o.action_time AS order_time, o.product_id, c.action_time AS click_time,
       c.session_id AS click_session_id, c.page_id AS click_page_id, o.sec - c.sec AS lag_seconds
FROM ordered o LEFT JOIN (FROM {sql.TIMED_ACTIONS} WHERE {sql.IS_PRODUCT_CLICK}) c
  ON c.user_id = o.user_id AND CAST(c.click_product_id AS VARCHAR) = o.product_id
 AND o.sec - c.sec BETWEEN 0 AND 604800
WHERE o.product_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY o.user_id, o.sec, o.product_id ORDER BY c.sec DESC, c.session_id, c.page_id) = 1"""


def order_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their payments to identify unpaid orders and compute payment delays."""
    return attribution.compute_payment_delays(read_actions(spark, data_dir))


ORDER_PAYMENT_DELAY_SQL = f"""
SELECT o.user_id, o.action_time AS order_time, o.order_product_ids AS product_ids,
       min(p.action_time) AS pay_time, min(p.sec - o.sec) AS delay_seconds
FROM (FROM {sql.TIMED_ACTIONS} WHERE {sql.ACTION_TYPE} = 'order') o
LEFT JOIN (FROM {sql.TIMED_ACTIONS} WHERE {sql.ACTION_TYPE} = 'pay') p
  ON p.user_id = o.user_id AND p.pay_product_ids = o.order_product_ids
 AND p.sec - o.sec BETWEEN 0 AND 86400
GROUP BY ALL"""
