"""Page traffic and page transition queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import incidents, moves, pages
from shoptrail.operators.page_graph import PageGraph
from shoptrail.operators.page_path import HOME_PAGE, PAYMENT_PAGE
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import read_actions


def session_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's page transitions with their step numbers."""
    return moves.build_numbered_moves(read_actions(spark, data_dir))


SESSION_PAGE_TRANSITIONS_SQL = f"""
SELECT session_id, step_no, page_id, next_page_id, concat(page_id, '->', next_page_id) AS flow
FROM {sql.PAGE_TRANSITIONS} WHERE next_page_id IS NOT NULL"""


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of every page transition on the site."""
    return moves.build_transition_matrix(read_actions(spark, data_dir))


PAGE_TRANSITION_MATRIX_SQL = f"""
SELECT page_id, next_page_id, count(*) AS flow_count, count(DISTINCT session_id) AS session_count,
       page_count, flow_count / page_count AS rate
FROM (SELECT *, count(*) OVER (PARTITION BY page_id) AS page_count FROM {sql.PAGE_TRANSITIONS})
WHERE next_page_id IS NOT NULL GROUP BY page_id, next_page_id, page_count"""


def page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, sessions, entries, exits and bounces per page."""
    return pages.compute_page_traffic(read_actions(spark, data_dir))


PAGE_TRAFFIC_SQL = f"""
SELECT page_id, count(*) AS page_count, count(DISTINCT session_id) AS session_count,
       count(*) FILTER (step_no = 1) AS entry_count,
       count(*) FILTER (next_page_id IS NULL) AS exit_count,
       count(*) FILTER (step_no = 1 AND next_page_id IS NULL) AS bounce_count,
       exit_count / page_count AS exit_rate, bounce_count / nullif(entry_count, 0) AS bounce_rate
FROM {sql.PAGE_TRANSITIONS} GROUP BY page_id"""


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of dwell time per page."""
    return pages.compute_dwell_times(read_actions(spark, data_dir))


PAGE_DWELL_TIME_SQL = f"""
SELECT page_id, count(*) AS dwell_count, avg(dwell) AS mean_seconds,
       list(dwell ORDER BY dwell)[(count(*) + 1) // 2] AS median_seconds,
       list(dwell ORDER BY dwell)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM (SELECT page_id, lead(sec) OVER (PARTITION BY session_id ORDER BY sec, page_id) - sec AS dwell
      FROM {sql.TIMED_ACTIONS})
WHERE dwell IS NOT NULL GROUP BY page_id"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's weighted PageRank in the transition graph."""
    return PageGraph.of(read_actions(spark, data_dir)).importance()


def page_goal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching the payment page from each page by any route."""
    return PageGraph.of(read_actions(spark, data_dir)).goal_probability(PAYMENT_PAGE)


def page_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much removing each page reduces the probability of reaching the payment page."""
    return PageGraph.of(read_actions(spark, data_dir)).removal_effect(PAYMENT_PAGE)


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click depth from the home page to identify deeply nested and unreachable pages."""
    return PageGraph.of(read_actions(spark, data_dir)).click_depth(HOME_PAGE)


PAGE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE links AS (SELECT page_id, next_page_id, count(*) AS n FROM {sql.PAGE_TRANSITIONS} GROUP BY ALL),
site AS (SELECT DISTINCT page_id FROM links),
walk(page_id, depth) AS (
    SELECT page_id, 0 FROM site WHERE page_id = 1
    UNION
    SELECT next_page_id, depth + 1 FROM walk JOIN links USING (page_id)
    WHERE depth < (SELECT count(*) FROM site)),
depths AS (SELECT page_id, min(depth) AS depth FROM site LEFT JOIN walk USING (page_id) GROUP BY 1)
SELECT page_id, depth, (
    SELECT l.page_id FROM links l JOIN depths nearer USING (page_id)
    WHERE l.next_page_id = d.page_id AND nearer.depth = d.depth - 1
    ORDER BY n DESC, l.page_id LIMIT 1) AS via_page_id
FROM depths d"""


def page_traffic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive hours in which a page's session count is far above or below its baseline."""
    return incidents.detect_traffic_incidents(read_actions(spark, data_dir))


PAGE_TRAFFIC_INCIDENTS_SQL = f"""
WITH hourly AS (
    SELECT page_id, CAST(floor(sec / 3600) AS BIGINT) AS h, count(DISTINCT session_id) AS n
    FROM {sql.TIMED_ACTIONS} GROUP BY ALL),
judged AS (
    SELECT unnest(range(24 * d, 24 * d + 24)) AS now
    FROM (SELECT CAST(floor(h / 24) AS BIGINT) + age AS d FROM hourly, range(1, 8) ages(age)
          GROUP BY d HAVING count(DISTINCT age) = 7)),
grid AS (
    SELECT page_id, now, age, now - 24 * age AS h
    FROM (SELECT DISTINCT page_id FROM hourly), judged, range(8) ages(age)
    WHERE now <= (SELECT max(h) FROM hourly)),
unusual AS (
    SELECT page_id, now, max(coalesce(n, 0)) FILTER (age = 0) AS t,
           quantile_disc(coalesce(n, 0), 0.5) FILTER (age > 0) AS u
    FROM grid LEFT JOIN hourly USING (page_id, h)
    GROUP BY ALL HAVING (t - u) * (t - u) > 9 * (u + 1))
SELECT page_id, CAST(TIMESTAMP '1970-01-01' + to_hours(min(now)) AS VARCHAR) AS start_time,
       direction, count(*) AS hour_count, CAST(sum(t) AS BIGINT) AS traffic,
       CAST(sum(u) AS BIGINT) AS usual_traffic
FROM (SELECT *, if(t > u, 'surge', 'drop') AS direction,
             now - row_number() OVER (PARTITION BY page_id, t > u ORDER BY now) AS run
      FROM unusual)
GROUP BY page_id, direction, run"""
