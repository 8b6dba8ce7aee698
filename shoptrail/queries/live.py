"""Queries that run each streaming job until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import shared_sql as sql
from shoptrail.sources.streams import watch_actions, watch_log_files
from shoptrail.sources.tables import read_table, table_location
from shoptrail.sources.textlog import restore_files
from shoptrail.storage.scratch import new_scratch_location
from shoptrail.streaming.alerts import RobotAlerts, UnpaidOrders
from shoptrail.streaming.boards import (
    CategoryLeaderboard,
    SessionLeaderboard,
    SlidingCategoryLeaderboard,
)
from shoptrail.streaming.conversion import LiveConversion
from shoptrail.streaming.ingest import DistinctActions, LogIngest
from shoptrail.streaming.visits import UserVisits


def _read_action_stream(
    spark: SparkSession, data_dir: str, table: str = "visit_actions"
) -> DataFrame:
    return watch_actions(spark, table_location(data_dir, table))


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files on arrival, writing each line exactly once to the action table or quarantine."""
    landing_dir = new_scratch_location(spark)
    restore_files(
        read_table(spark, data_dir, "log_lines"), landing_dir, named_by_folder=True
    )
    lines = watch_log_files(spark, landing_dir, named_by_folder=True)
    return LogIngest(spark, new_scratch_location(spark)).catch_up(lines)


STREAM_LOG_INGEST_SQL = (
    f"SELECT log_file, {sql.ACTION_COLUMNS_SQL} FROM {sql.PARSED_ACTIONS}"
)


def stream_action_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the live and late action streams and deduplicate the result."""
    actions = _read_action_stream(spark, data_dir).union(
        _read_action_stream(spark, data_dir, "late_actions")
    )
    return DistinctActions(spark, new_scratch_location(spark)).catch_up(actions)


STREAM_ACTION_DEDUP_SQL = f"""
SELECT {sql.ACTION_COLUMNS_SQL} FROM visit_actions UNION SELECT {sql.ACTION_COLUMNS_SQL} FROM late_actions"""


def stream_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming leaderboard of the top 10 categories."""
    return CategoryLeaderboard(spark, new_scratch_location(spark)).catch_up(
        _read_action_stream(spark, data_dir)
    )


STREAM_CATEGORY_TOP10_SQL = f"""
SELECT rk, category_id, click_count, order_count, pay_count
FROM {sql.ranked_categories("visit_actions")} WHERE rk <= 10"""


def stream_category_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming leaderboard of the 10 most active sessions in each top 10 category."""
    return SessionLeaderboard(spark, new_scratch_location(spark)).catch_up(
        _read_action_stream(spark, data_dir)
    )


STREAM_CATEGORY_TOP_SESSIONS_SQL = f"""
WITH hot AS {sql.top_category_ids("visit_actions", "click_count > 0")}
SELECT * FROM {sql.top_sessions("visit_actions", "click_category_id IN (FROM hot)")}"""


def stream_sliding_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 categories by clicks over a one-hour window that slides every 15 minutes."""
    return SlidingCategoryLeaderboard(spark, new_scratch_location(spark)).catch_up(
        _read_action_stream(spark, data_dir)
    )


STREAM_SLIDING_HOT_CATEGORIES_SQL = f"""
SELECT CAST(opens AS VARCHAR) AS window_start,
       row_number() OVER (PARTITION BY opens ORDER BY click_count DESC, category_id) AS rk,
       category_id, click_count
FROM (SELECT date_trunc('minute', ts) - to_minutes(minute(ts) % 15 + back) AS opens,
             click_category_id AS category_id, count(*) AS click_count
      FROM {sql.TIMED_ACTIONS}, range(0, 60, 15) earlier(back) WHERE {sql.IS_CLICK} GROUP BY ALL)
QUALIFY rk <= 3"""


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming checkout conversion rates that remain exact with out-of-order actions."""
    return LiveConversion(spark, new_scratch_location(spark)).catch_up(
        _read_action_stream(spark, data_dir)
    )


STREAM_PAGE_CONVERSION_SQL = f"SELECT * FROM {sql.conversion('visit_actions')}"


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's action stream into visits using a 30-minute inactivity gap."""
    return UserVisits(spark, new_scratch_location(spark)).catch_up(
        _read_action_stream(spark, data_dir)
    )


STREAM_USER_VISITS_SQL = f"""
SELECT user_id, min(action_time) AS start_time, max(action_time) AS end_time,
       count(*) AS action_count, count(*) FILTER ({sql.IS_CLICK}) AS click_count
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY sec) AS visit_no
      FROM (SELECT *, sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS pause
            FROM {sql.TIMED_ACTIONS}))
GROUP BY user_id, visit_no"""


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect orders in the stream with no payment in the same session within 30 minutes."""
    return UnpaidOrders(spark, new_scratch_location(spark)).catch_up(
        _read_action_stream(spark, data_dir)
    )


STREAM_UNPAID_ORDERS_SQL = f"""
SELECT DISTINCT session_id, user_id, action_time AS order_time, order_product_ids AS product_ids
FROM (FROM {sql.TIMED_ACTIONS} WHERE {sql.ACTION_TYPE} = 'order') o
ANTI JOIN (FROM {sql.TIMED_ACTIONS} WHERE {sql.ACTION_TYPE} = 'pay') p
  ON p.session_id = o.session_id AND p.pay_product_ids = o.order_product_ids
 AND p.sec - o.sec BETWEEN 0 AND 1800"""


def stream_robot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each minute in which a session's action count exceeds the robot threshold."""
    return RobotAlerts(spark, new_scratch_location(spark)).catch_up(
        _read_action_stream(spark, data_dir)
    )


STREAM_ROBOT_ALERTS_SQL = f"""
SELECT session_id, CAST(date_trunc('minute', ts) AS VARCHAR) AS minute_start,
       count(*) AS action_count, count(*) FILTER ({sql.IS_CLICK}) AS click_count,
       count(DISTINCT page_id) AS distinct_pages
FROM {sql.TIMED_ACTIONS} GROUP BY ALL HAVING count(*) > 30"""
