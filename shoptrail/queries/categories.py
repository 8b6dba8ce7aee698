"""Queries about categories and the sessions that click them."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.actions import is_click
from shoptrail.operators import categories, funnels, top_sessions
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import read_actions, read_table


def category_action_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the action log into one event per clicked, ordered or paid category."""
    actions = read_actions(spark, data_dir)
    return categories.explode_category_events(
        actions, ["user_id", "session_id", "action_time"]
    )


CATEGORY_ACTION_EVENTS_SQL = f"""
SELECT user_id, session_id, action_time, action, CAST(entry_no AS INTEGER) AS entry_no, category_id
FROM {sql.category_events("visit_actions")}"""


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category and action type, in long format."""
    return categories.category_action_counts(read_actions(spark, data_dir))


CATEGORY_ACTION_COUNTS_SQL = f"""
SELECT category_id, action, count(*) AS cnt FROM {sql.category_events("visit_actions")} GROUP BY ALL"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return categories.category_counts(read_actions(spark, data_dir))


CATEGORY_COUNTS_SQL = f"""
SELECT category_id, {sql.ACTION_TYPE_COUNTS} FROM {sql.category_events("visit_actions")} GROUP BY category_id"""


def top_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full click records of the top 10 categories, for downstream analysis."""
    actions = read_actions(spark, data_dir)
    return categories.filter_top_category_clicks(
        actions, categories.category_counts(actions)
    )


TOP_CATEGORY_CLICKS_SQL = f"""
SELECT {sql.ACTION_COLUMNS_SQL} FROM visit_actions
WHERE click_category_id IN {sql.top_category_ids("visit_actions")}"""


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category and session, with each session's share of the category total."""
    return top_sessions.session_click_shares(read_actions(spark, data_dir))


CATEGORY_SESSION_COUNTS_SQL = f"""
SELECT click_category_id AS category_id, session_id, count(*) AS cnt,
       cnt / sum(cnt) OVER (PARTITION BY click_category_id) AS click_share
FROM visit_actions WHERE {sql.IS_CLICK} GROUP BY click_category_id, session_id"""


def category_top_sessions_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clicked category with its top 10 sessions by clicks as an ordered array."""
    clicks = read_actions(spark, data_dir).filter(is_click())
    return top_sessions.nest_sessions(top_sessions.top_sessions(clicks))


CATEGORY_TOP_SESSIONS_NESTED_SQL = f"""
SELECT category_id, list(struct_pack(rk, session_id, cnt) ORDER BY rk) AS sessions
FROM {sql.top_sessions("visit_actions", sql.IS_CLICK)} GROUP BY category_id"""


def category_session_top10_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories, each with its top 10 sessions by clicks as an ordered array."""
    ranked = top_sessions.hot_category_top_sessions(read_actions(spark, data_dir))
    return top_sessions.nest_sessions(ranked)


CATEGORY_SESSION_TOP10_NESTED_SQL = f"""
WITH hot AS {sql.top_category_ids("visit_actions")}
SELECT category_id, list(struct_pack(rk, session_id, cnt) ORDER BY rk) AS sessions
FROM {sql.top_sessions("visit_actions", "click_category_id IN (FROM hot)")} GROUP BY category_id"""


def category_click_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's clicks are by session, to detect click inflation."""
    return top_sessions.click_concentration(read_actions(spark, data_dir))


CATEGORY_CLICK_CONCENTRATION_SQL = f"""
SELECT category_id, CAST(sum(cnt) AS BIGINT) AS click_count, count(*) AS session_count,
       1 / sum(click_share * click_share) AS effective_sessions,
       list_sum(list(cnt ORDER BY cnt DESC)[:10]) / sum(cnt) AS top_share
FROM ({CATEGORY_SESSION_COUNTS_SQL}) GROUP BY category_id"""


def single_category_top_sessions(
    spark: SparkSession, data_dir: str, category_id: int = 3
) -> DataFrame:
    """Return the top 10 sessions by clicks on the given category."""
    return top_sessions.top_sessions_of_category(
        read_actions(spark, data_dir), category_id
    )


SINGLE_CATEGORY_TOP_SESSIONS_SQL = f"""
SELECT rk, session_id, cnt FROM {sql.top_sessions("visit_actions", "click_category_id = 3")}"""


def daily_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day, with their rank on the previous day."""
    return categories.get_daily_top_categories(read_actions(spark, data_dir))


DAILY_CATEGORY_TOP10_SQL = f"""
WITH ranked AS {sql.ranked_categories(sql.TIMED_ACTIONS, "CAST(ts AS DATE)")}
SELECT CAST(t.part AS VARCHAR) AS day, t.rk, t.category_id,
       t.click_count, t.order_count, t.pay_count, y.rk AS previous_rk
FROM ranked t LEFT JOIN ranked y ON y.category_id = t.category_id AND y.part = t.part - 1
WHERE t.rk <= 10"""


def city_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per city, with their overall rank."""
    cities = read_table(spark, data_dir, "cities")
    return categories.get_top_categories_by_city(read_actions(spark, data_dir), cities)


CITY_CATEGORY_TOP10_SQL = f"""
SELECT c.part AS city_id, city_name, c.rk, category_id,
       c.click_count, c.order_count, c.pay_count, shop.rk AS overall_rk
FROM {sql.ranked_categories("visit_actions", "city_id")} c
JOIN {sql.ranked_categories("visit_actions")} shop USING (category_id)
LEFT JOIN cities ON cities.city_id = c.part
WHERE c.rk <= 10"""


def hot_categories_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories excluding robot sessions, with their unfiltered rank."""
    return categories.get_top_categories_without_robots(read_actions(spark, data_dir))


HOT_CATEGORIES_WITHOUT_ROBOTS_SQL = f"""
SELECT p.rk, category_id, p.click_count, p.order_count, p.pay_count, everyone.rk AS unfiltered_rk
FROM {sql.ranked_categories(sql.NON_ROBOT_ACTIONS)} p
JOIN {sql.ranked_categories("visit_actions")} everyone USING (category_id)
WHERE p.rk <= 10"""


def category_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily clicks with the mean of the previous seven days to find trending categories."""
    return categories.compute_click_trend(read_actions(spark, data_dir))


CATEGORY_CLICK_TREND_SQL = f"""
WITH daily AS (
    SELECT click_category_id AS category_id, CAST(ts AS DATE) AS d, count(*) AS n
    FROM {sql.TIMED_ACTIONS} WHERE {sql.IS_CLICK} GROUP BY ALL)
SELECT t.category_id, CAST(t.d AS VARCHAR) AS day, t.n AS click_count,
       CAST(sum(if(t.d - e.d BETWEEN 1 AND 7, e.n, 0)) AS BIGINT) AS prior_week_count,
       7 * t.n / nullif(prior_week_count, 0) AS lift, CAST(sum(e.n) AS BIGINT) AS running_count
FROM daily t JOIN daily e ON e.category_id = t.category_id AND e.d <= t.d
GROUP BY t.category_id, t.d, t.n"""


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each stage of the click, order and payment funnel per category."""
    return funnels.compute_purchase_funnel(read_actions(spark, data_dir))


CATEGORY_PURCHASE_FUNNEL_SQL = f"""
WITH events AS (
    SELECT DISTINCT session_id, category_id, action, action_time
    FROM {sql.category_events("visit_actions")})
SELECT CAST(c.category_id AS BIGINT) AS category_id,
       count(DISTINCT c.session_id) AS click_sessions,
       count(DISTINCT o.session_id) AS order_sessions,
       count(DISTINCT p.session_id) AS pay_sessions,
       order_sessions / click_sessions AS order_rate,
       pay_sessions / nullif(order_sessions, 0) AS pay_rate
FROM (FROM events WHERE action = 'click') c
LEFT JOIN (FROM events WHERE action = 'order') o ON o.session_id = c.session_id
     AND o.category_id = c.category_id AND o.action_time >= c.action_time
LEFT JOIN (FROM events WHERE action = 'pay') p ON p.session_id = o.session_id
     AND p.category_id = o.category_id AND p.action_time >= o.action_time
GROUP BY c.category_id"""


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up click, order and payment counts to every ancestor in the category tree."""
    tree = read_table(spark, data_dir, "categories")
    return categories.roll_up_category_tree(read_actions(spark, data_dir), tree)


CATEGORY_TREE_ROLLUP_SQL = f"""
WITH RECURSIVE subtree(top, member) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT top, category_id FROM subtree JOIN categories ON parent_id = member)
SELECT top AS category_id, count(DISTINCT member) AS subtree_size, {sql.ACTION_TYPE_COUNTS}
FROM subtree LEFT JOIN {sql.category_events("visit_actions")} e ON e.category_id = CAST(member AS VARCHAR)
GROUP BY top"""
