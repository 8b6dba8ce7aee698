"""Conversion and funnel queries for a page path (the checkout path by default)."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import breakdowns, conversion, funnels
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import read_actions, read_table


def page_view_counts(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Count the actions on the source page of each path step."""
    return conversion.count_path_page_views(read_actions(spark, data_dir), path)


PAGE_VIEW_COUNTS_SQL = f"""
SELECT page_id, count(*) AS page_count FROM visit_actions WHERE {sql.ON_PATH} GROUP BY page_id"""


def target_flow_counts(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Count the transitions for each path step in the stored log."""
    rates = conversion.compute_conversion_rates(read_actions(spark, data_dir), path)
    return rates.select("flow", "flow_count")


TARGET_FLOW_COUNTS_SQL = (
    f"SELECT flow, flow_count FROM {sql.conversion('visit_actions')}"
)


def multi_path_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for all saved page paths in one run."""
    paths = read_table(spark, data_dir, "page_paths")
    return conversion.compute_saved_path_conversion(
        read_actions(spark, data_dir), paths
    )


MULTI_PATH_CONVERSION_SQL = f"""
SELECT path_id, concat(page_id, '->', next_page_id) AS flow, flow_count, page_count,
       flow_count / page_count AS rate, {sql.RATE_TEXT} AS rate_text
FROM (SELECT page_id, next_page_id, count(*) AS flow_count,
             CAST(sum(flow_count) OVER (PARTITION BY page_id) AS BIGINT) AS page_count
      FROM {sql.PAGE_TRANSITIONS} GROUP BY page_id, next_page_id)
JOIN page_paths
  ON contains(',' || page_list || ',', ',' || page_id || ',' || next_page_id || ',')"""


def daily_page_conversion(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Compute daily conversion rates without splitting sessions that cross midnight."""
    return breakdowns.compute_daily_conversion(read_actions(spark, data_dir), path)


DAILY_PAGE_CONVERSION_SQL = f"""
SELECT * FROM {sql.flow_counts(sql.PAGE_TRANSITIONS, "date")} WHERE flow_count > 0"""


def area_page_conversion(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Compute conversion rates by sales area to show where a path step underperforms."""
    cities = read_table(spark, data_dir, "cities")
    return breakdowns.compute_area_conversion(
        read_actions(spark, data_dir), cities, path
    )


AREA_PAGE_CONVERSION_SQL = f"""
WITH located AS (
    SELECT coalesce(area, 'unknown') AS area, page_id, next_page_id
    FROM {sql.moves("visit_actions", tie="city_id")} LEFT JOIN cities USING (city_id))
SELECT * FROM {sql.flow_counts("located", "area")} WHERE flow_count > 0"""


def page_conversion_without_robots(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Compute conversion rates excluding robot sessions, alongside the unfiltered rates."""
    return breakdowns.compute_conversion_without_robots(
        read_actions(spark, data_dir), path
    )


PAGE_CONVERSION_WITHOUT_ROBOTS_SQL = f"""
SELECT people.*, everyone.rate AS unfiltered_rate
FROM {sql.flow_counts(sql.moves(sql.NON_ROBOT_ACTIONS))} people
JOIN {sql.flow_counts(sql.PAGE_TRANSITIONS)} everyone USING (flow)
WHERE people.flow_count > 0"""


def page_conversion_intervals(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Compute each conversion rate with its 95% margin of error, clustered by session."""
    return breakdowns.compute_conversion_intervals(read_actions(spark, data_dir), path)


PAGE_CONVERSION_INTERVALS_SQL = f"""
SELECT flow, count(*) AS session_count, shop.rate,
       1.959963984540054 / shop.page_count * sqrt(
           sum(pow(s.flow_count - shop.rate * s.page_count, 2))
           * session_count / nullif(session_count - 1, 0)) AS margin
FROM {sql.flow_counts(sql.PAGE_TRANSITIONS, "session_id")} s
JOIN {sql.flow_counts(sql.PAGE_TRANSITIONS)} shop USING (flow)
WHERE shop.flow_count > 0 GROUP BY flow, shop.rate, shop.page_count"""


def top_category_page_conversion(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Compute conversion rates for the audience of each of the top 10 categories."""
    return breakdowns.compute_audience_conversion(read_actions(spark, data_dir), path)


TOP_CATEGORY_PAGE_CONVERSION_SQL = f"""
WITH audience_moves AS (
    SELECT * FROM {sql.PAGE_TRANSITIONS} JOIN (
        SELECT DISTINCT click_category_id AS category_id, session_id FROM visit_actions
        WHERE click_category_id IN {sql.top_category_ids("visit_actions", "click_count > 0")}
    ) USING (session_id))
SELECT * FROM {sql.flow_counts("audience_moves", "category_id")} WHERE flow_count > 0"""


def strict_path_funnel(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Count sessions that follow the path from its start to each step with no intervening pages."""
    return funnels.compute_strict_funnel(read_actions(spark, data_dir), path)


STRICT_PATH_FUNNEL_SQL = f"""
WITH ahead AS (
    SELECT session_id, list(page_id) OVER (
        PARTITION BY session_id ORDER BY step_no ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS pages
    FROM {sql.PAGE_TRANSITIONS})
SELECT CAST(k AS INTEGER) AS step_no, k AS page_id, count(session_id) AS run_count,
       count(DISTINCT session_id) AS session_count,
       session_count / nullif(lag(session_count) OVER (ORDER BY k), 0) AS step_rate
FROM range(1, 8) steps(k) LEFT JOIN ahead ON pages[:k] = range(1, k + 1)
GROUP BY k"""


def timed_path_funnel(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Count users who reach each step within an hour, across sessions and allowing intervening pages."""
    return funnels.compute_timed_funnel(read_actions(spark, data_dir), path)


TIMED_PATH_FUNNEL_SQL = f"""
WITH RECURSIVE visits AS (SELECT DISTINCT user_id, page_id, sec FROM {sql.TIMED_ACTIONS}),
attempts(user_id, k, started, sec) AS (
    SELECT user_id, page_id, sec, sec FROM visits WHERE page_id = 1
    UNION
    SELECT a.user_id, v.page_id, a.started, v.sec
    FROM attempts a JOIN visits v ON v.user_id = a.user_id AND v.page_id = a.k + 1
    WHERE a.k < 7 AND v.sec BETWEEN a.sec AND a.started + 3600)
SELECT CAST(k AS INTEGER) AS step_no, k AS page_id, count(DISTINCT user_id) AS user_count,
       user_count / nullif(first(user_count) OVER (ORDER BY k), 0) AS overall_rate
FROM range(1, 8) steps(k) LEFT JOIN attempts USING (k)
GROUP BY k"""


def path_dropoff_destinations(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Return the top drop-off destinations for each path step."""
    return conversion.get_top_dropoff_destinations(read_actions(spark, data_dir), path)


PATH_DROPOFF_DESTINATIONS_SQL = f"""
SELECT page_id,
       row_number() OVER (PARTITION BY page_id ORDER BY dropoff_count DESC, destination) AS rk,
       destination, dropoff_count,
       dropoff_count / sum(dropoff_count) OVER (PARTITION BY page_id) AS dropoff_share
FROM (SELECT page_id, coalesce(CAST(next_page_id AS VARCHAR), 'exit') AS destination,
             count(*) AS dropoff_count
      FROM {sql.PAGE_TRANSITIONS}
      WHERE CASE WHEN {sql.ON_PATH} THEN next_page_id IS DISTINCT FROM page_id + 1 END
      GROUP BY ALL)
QUALIFY rk <= 5"""


def top_routes_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent page routes leading to a session's first order."""
    return funnels.get_top_routes_to_order(read_actions(spark, data_dir))


TOP_ROUTES_TO_ORDER_SQL = f"""
WITH lead_up AS (
    SELECT * FROM {sql.PAGE_TRANSITIONS}
    QUALIFY step_no <= min(step_no) FILTER ({sql.ACTION_TYPE} = 'order') OVER (PARTITION BY session_id)
        AND page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY step_no)),
routes AS (
    SELECT array_to_string(list(page_id ORDER BY step_no)[-5:], '->') AS route
    FROM lead_up GROUP BY session_id)
SELECT row_number() OVER (ORDER BY count(*) DESC, route) AS rk, route, count(*) AS session_count,
       count(*) / (SELECT count(*) FROM routes) AS session_share
FROM routes GROUP BY route QUALIFY rk <= 100"""
