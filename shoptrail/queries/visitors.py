"""Session, user and search analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import areas, buyers, searches, sessions, users
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.storage.scratch import new_scratch_location
from shoptrail.storage.tables import save


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the session table with duration, entry and exit pages, and action counts."""
    summary = sessions.summarize_sessions(read_actions(spark, data_dir))
    return save(summary, f"{new_scratch_location(spark)}/sessions")


SESSION_SUMMARY_SQL = f"""
SELECT * FROM (
    SELECT session_id, count(*) AS action_count, {sql.ACTION_TYPE_COUNTS},
           count(*) FILTER (search_keyword <> 'null') AS search_count,
           count(DISTINCT user_id) AS user_count
    FROM (SELECT *, {sql.ACTION_TYPE} AS action FROM visit_actions) GROUP BY session_id
) LEFT JOIN (
    SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time,
           max(sec) - min(sec) AS duration_seconds,
           first(page_id ORDER BY sec, page_id) AS entry_page_id,
           last(page_id ORDER BY sec, page_id) AS exit_page_id
    FROM {sql.TIMED_ACTIONS} GROUP BY session_id
) USING (session_id)"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent session count and the time it was first reached."""
    return sessions.peak_concurrency(read_actions(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH spans AS (
    SELECT action_time[:10] AS day, session_id,
           min(action_time) AS opens, max(action_time) AS closes
    FROM {sql.TIMED_ACTIONS} GROUP BY ALL)
SELECT day, count(*) AS session_count, max(n) AS peak_sessions,
       first(opens ORDER BY n DESC, opens) AS peak_time
FROM (SELECT s.day, s.session_id, s.opens, count(*) AS n
      FROM spans s JOIN spans o ON o.day = s.day AND s.opens BETWEEN o.opens AND o.closes
      GROUP BY ALL)
GROUP BY day"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, sessions and users over a cube of date, sales area and action type."""
    return areas.build_traffic_cube(
        read_actions(spark, data_dir), read_table(spark, data_dir, "cities")
    )


TRAFFIC_CUBE_SQL = f"""
SELECT date, area, action, count(*) AS action_count,
       count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
FROM (SELECT date, coalesce(area, 'unknown') AS area, coalesce({sql.ACTION_TYPE}, 'other') AS action,
             session_id, user_id
      FROM visit_actions LEFT JOIN cities USING (city_id))
GROUP BY CUBE (date, area, action) HAVING count(*) > 0"""


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same week."""
    return users.retention_cohorts(read_actions(spark, data_dir))


USER_RETENTION_COHORTS_SQL = f"""
WITH weeks AS (
    SELECT user_id, CAST(date_trunc('week', ts) AS DATE) AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort
    FROM {sql.TIMED_ACTIONS})
SELECT CAST(cohort AS VARCHAR) AS cohort_week, CAST((week - cohort) // 7 AS INTEGER) AS week_no,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM weeks
JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY 1) USING (cohort)
GROUP BY cohort, week, cohort_users"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of user accounts linked by shared sessions."""
    return users.group_linked_users(read_actions(spark, data_dir))


LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE logins AS (
    SELECT DISTINCT session_id, user_id FROM visit_actions WHERE session_id NOT IN ('', 'null')),
links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM logins a JOIN logins b USING (session_id)),
reach(user_id, member) AS (
    SELECT DISTINCT user_id, user_id FROM visit_actions
    UNION
    SELECT user_id, b FROM reach JOIN links ON a = member)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id"""


def search_keyword_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search count, attributed clicks and most-clicked category for each keyword."""
    return searches.compute_keyword_click_stats(read_actions(spark, data_dir))


SEARCH_KEYWORD_CLICKS_SQL = f"""
WITH searches AS (
    SELECT session_id, action_time, lower(trim(search_keyword, ' ')) AS keyword
    FROM visit_actions WHERE NOT {sql.IS_CLICK} AND search_keyword <> 'null'),
credited AS (
    SELECT keyword, click_category_id, count(*) AS n
    FROM (FROM visit_actions WHERE {sql.IS_CLICK})
    ASOF JOIN (SELECT session_id, action_time, min(keyword) AS keyword FROM searches GROUP BY ALL)
    USING (session_id, action_time) GROUP BY ALL)
SELECT keyword, search_count, session_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS click_count,
       first(click_category_id ORDER BY n DESC, click_category_id) AS top_category_id
FROM (SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count
      FROM searches GROUP BY keyword)
LEFT JOIN credited USING (keyword) GROUP BY ALL"""


def search_keyword_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's top three refinements following a search with no clicks."""
    return searches.keyword_refinements(read_actions(spark, data_dir))


SEARCH_KEYWORD_REFINEMENTS_SQL = f"""
WITH steps AS (
    SELECT session_id, if({sql.IS_CLICK}, NULL, lower(trim(search_keyword, ' '))) AS keyword,
           lead(keyword) OVER (
               PARTITION BY session_id ORDER BY action_time, keyword NULLS LAST) AS next_keyword
    FROM visit_actions WHERE {sql.IS_CLICK} OR search_keyword <> 'null')
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY session_count DESC, next_keyword) AS rk,
       next_keyword, session_count
FROM (SELECT keyword, next_keyword, count(DISTINCT session_id) AS session_count
      FROM steps WHERE keyword <> next_keyword GROUP BY ALL)
QUALIFY rk <= 3"""


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the autocomplete table with the top five keywords for each prefix."""
    suggestions = searches.keyword_suggestions(read_actions(spark, data_dir))
    return save(suggestions, f"{new_scratch_location(spark)}/completions")


SEARCH_SUGGESTIONS_SQL = f"""
SELECT keyword[:n] AS typed_text,
       row_number() OVER (PARTITION BY typed_text ORDER BY user_count DESC, keyword) AS rk,
       keyword, user_count
FROM (SELECT *, unnest(generate_series(1, length(keyword))) AS n
      FROM (SELECT lower(trim(search_keyword, ' ')) AS keyword,
                   count(DISTINCT user_id) AS user_count
            FROM visit_actions WHERE {sql.IS_SEARCH} GROUP BY ALL HAVING user_count >= 2))
QUALIFY rk <= 5"""


def search_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match search terms against product names to find unmet demand."""
    catalog = read_table(spark, data_dir, "products")
    return searches.catalog_gaps(read_actions(spark, data_dir), catalog)


SEARCH_CATALOG_GAPS_SQL = f"""
WITH asked AS (
    SELECT {sql.distinct_words("search_keyword")} AS words, count(*) AS search_count,
           count(DISTINCT user_id) AS user_count
    FROM visit_actions WHERE {sql.IS_SEARCH} GROUP BY ALL),
named AS (SELECT DISTINCT product_id, unnest({sql.distinct_words("product_name")}) AS word FROM products),
met AS (FROM (SELECT words, unnest(words) AS word FROM asked) LEFT JOIN named USING (word)),
shared AS (SELECT words, product_id, count(*) AS n FROM met GROUP BY ALL)
SELECT array_to_string(words, ' ') AS search_terms, search_count, user_count,
       count(product_id) FILTER (n = len(words)) AS product_count,
       coalesce(max(n) FILTER (product_id IS NULL), 0) AS unknown_word_count,
       first(product_id ORDER BY n DESC, product_id) FILTER (product_id IS NOT NULL)
           AS closest_product_id
FROM asked JOIN shared USING (words) GROUP BY words, search_count, user_count"""


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the customer table with RFM-style recency, frequency and volume scores."""
    scores = buyers.compute_rfm_scores(read_actions(spark, data_dir))
    return save(scores, f"{new_scratch_location(spark)}/customers")


BUYER_VALUE_SCORES_SQL = f"""
SELECT *, {sql.quintile_score("last_pay_time")} AS recency_score,
       {sql.quintile_score("pay_count")} AS frequency_score, {sql.quintile_score("item_count")} AS volume_score
FROM (SELECT user_id, max(action_time) AS last_pay_time, count(*) AS pay_count,
             CAST(sum(if(pay_product_ids = 'null', 0,
                         len(regexp_extract_all(pay_product_ids, '[^,]+')))) AS BIGINT)
                 AS item_count
      FROM (SELECT DISTINCT * FROM {sql.TIMED_ACTIONS} WHERE {sql.ACTION_TYPE} = 'pay') GROUP BY user_id)"""
