"""Queries that read the raw text log.

The ``log_lines`` table is an archive of the log files. For jobs that read plain text, the archive
is first restored to text files so that the job runs as it would in production.
Malformed lines are counted and skipped; with ``strict``, the first one fails the job.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.report import analyse_log, run_report
from shoptrail.operators import quality
from shoptrail.operators.categories import CATEGORY_COLUMNS
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.operators.top_sessions import hot_category_top_sessions
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.action_table import ActionTable
from shoptrail.sources.schema import ACTION_COLUMNS, NUMBER_COLUMNS
from shoptrail.sources.tables import read_table
from shoptrail.sources.textlog import read_log, restore_files, scan_lines
from shoptrail.storage.scratch import new_scratch_location
from shoptrail.storage.tables import save


def _prepare_text_files(spark: SparkSession, data_dir: str) -> str:
    log_dir = new_scratch_location(spark)
    restore_files(read_table(spark, data_dir, "log_lines"), log_dir)
    return log_dir


def visit_log_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the text log into the typed action table, quarantining malformed lines."""
    table = ActionTable(spark, new_scratch_location(spark))
    table.load_lines(
        scan_lines(spark.read, _prepare_text_files(spark, data_dir)), strict=strict
    )
    return table.actions().select(*ACTION_COLUMNS)


VISIT_LOG_LOAD_SQL = f"SELECT {sql.ACTION_COLUMNS_SQL} FROM {sql.PARSED_ACTIONS}"


def visit_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each line that would fail a strict load, with its file, line number and reason."""
    rejects = quality.get_rejected_lines(read_table(spark, data_dir, "log_lines"))
    return save(rejects, f"{new_scratch_location(spark)}/quarantine")


VISIT_LOG_REJECTS_SQL = f"""
SELECT log_file, line_no, line, CAST(len(fields) AS INTEGER) AS field_count,
       CASE WHEN len(fields) < 13 THEN 'short' ELSE 'number' END AS reason,
       CASE WHEN len(fields) < 13 THEN NULL
            {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in NUMBER_COLUMNS)}
       END AS bad_field
FROM {sql.SPLIT_LINES} WHERE NOT ({sql.IS_WELL_FORMED})"""


def log_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event-time lateness per log file to help choose a watermark delay."""
    return quality.compute_lateness_profile(read_table(spark, data_dir, "log_lines"))


LOG_LATENESS_PROFILE_SQL = f"""
WITH visit_actions AS {sql.PARSED_ACTIONS}
SELECT log_file, count(*) AS line_count, count(*) FILTER (late > 0) AS late_count,
       count(*) FILTER (late > 60) AS over_minute_count,
       count(*) FILTER (late > 3600) AS over_hour_count, max(late) AS max_late_seconds
FROM (SELECT log_file, max(sec) OVER (PARTITION BY log_file ORDER BY line_no) - sec AS late
      FROM {sql.TIMED_ACTIONS})
GROUP BY log_file"""


def page_conversion_rate(
    spark: SparkSession,
    data_dir: str,
    path: PagePath = CHECKOUT_PATH,
    strict: bool = False,
) -> DataFrame:
    """Compute the conversion rate of each path step from the text log."""
    report = analyse_log(
        spark, _prepare_text_files(spark, data_dir), path, ["conversion"], strict
    )
    return report.results["conversion"]


PAGE_CONVERSION_RATE_SQL = f"SELECT * FROM {sql.conversion(sql.PARSED_ACTIONS)}"


def category_top10(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the top 10 categories in the text log, ranked by clicks, then orders, then payments."""
    log_dir = _prepare_text_files(spark, data_dir)
    return analyse_log(spark, log_dir, analyses=["categories"], strict=strict).results[
        "categories"
    ]


CATEGORY_TOP10_SQL = f"""
SELECT rk, category_id, click_count, order_count, pay_count
FROM {sql.ranked_categories(sql.PARSED_ACTIONS)} WHERE rk <= 10"""


def category_session_top10(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the 10 most active sessions for each of the top 10 categories in the text log."""
    log = read_log(
        spark,
        _prepare_text_files(spark, data_dir),
        [*CATEGORY_COLUMNS, "session_id"],
        strict,
    )
    return hot_category_top_sessions(log.actions)


CATEGORY_SESSION_TOP10_SQL = f"""
WITH parsed AS {sql.PARSED_ACTIONS}
SELECT * FROM {sql.top_sessions("parsed", f"click_category_id IN {sql.top_category_ids('parsed')}")}"""


def clickstream_report(
    spark: SparkSession,
    data_dir: str,
    path: PagePath = CHECKOUT_PATH,
    strict: bool = False,
) -> DataFrame:
    """Run and save the full report, and return its three results as one long-format table."""
    log_dir = _prepare_text_files(spark, data_dir)
    output_dir = new_scratch_location(spark)
    return run_report(spark, log_dir, output_dir, path, strict=strict).combined()


CLICKSTREAM_REPORT_SQL = f"""
WITH parsed AS {sql.PARSED_ACTIONS}, hot AS {sql.top_category_ids("parsed")}
SELECT 'categories' AS section, category_id AS subject, rk, CAST(NULL AS VARCHAR) AS session_id,
       click_count AS n1, order_count AS n2, pay_count AS n3, CAST(NULL AS DOUBLE) AS rate
FROM {sql.ranked_categories("parsed")} WHERE rk <= 10
UNION ALL
SELECT 'sessions', CAST(category_id AS VARCHAR), rk, session_id, cnt, NULL, NULL, NULL
FROM {sql.top_sessions("parsed", "click_category_id IN (FROM hot)")}
UNION ALL
SELECT 'conversion', flow, CAST(flow[1] AS BIGINT), NULL, flow_count, page_count, NULL, rate
FROM {sql.conversion("parsed")}"""
