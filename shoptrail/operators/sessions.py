"""Session-level metrics: duration, activity and concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    ACTION_COUNT_COLUMNS,
    MISSING_TEXT,
    get_action_type,
    count_by_action_type,
)
from shoptrail.functions.times import (
    truncate_to_day,
    epoch_seconds,
    format_time,
    is_valid_time,
)
from shoptrail.plans.hot_keys import aggregate_by_key
from shoptrail.plans.ranking import argmax


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session with its counts, time range, and entry and exit pages.

    The time range and pages are derived only from actions with valid timestamps.
    """
    sort_key = F.when(is_valid_time(), F.struct("action_time", "page_id"))

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return (
            df.withColumns({"place": sort_key, "kind": get_action_type()})
            .groupBy("session_id")
            .agg(
                F.count("*").alias("action_count"),
                *count_by_action_type(F.col("kind")),
                F.count_if(F.col("search_keyword") != MISSING_TEXT).alias(
                    "search_count"
                ),
                F.count_distinct("user_id").alias("user_count"),
                F.min("place").alias("first"),
                F.max("place").alias("last"),
            )
        )

    session_stats = aggregate_by_key(actions, ["session_id"], aggregate_sessions)
    start = F.col("first.action_time")
    end = F.col("last.action_time")
    return session_stats.select(
        "session_id",
        "action_count",
        *ACTION_COUNT_COLUMNS,
        "search_count",
        "user_count",
        start.alias("start_time"),
        end.alias("end_time"),
        (epoch_seconds(end) - epoch_seconds(start)).alias("duration_seconds"),
        F.col("first.page_id").alias("entry_page_id"),
        F.col("last.page_id").alias("exit_page_id"),
    )


def peak_concurrency(actions: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent sessions and the first second it is reached.

    Session starts and ends are first aggregated into a net change per second, so the daily running
    total covers at most one row per second regardless of the number of sessions.
    """
    intervals = (
        actions.filter(is_valid_time())
        .select(
            truncate_to_day().alias("day"),
            "session_id",
            epoch_seconds().alias("second"),
        )
        .groupBy("day", "session_id")
        .agg(F.min("second").alias("opens"), (F.max("second") + 1).alias("closes"))
    )
    start_count, end_count = (
        F.count_if(F.col("event") == event) for event in ("opens", "closes")
    )
    return (
        intervals.unpivot("day", ["opens", "closes"], "event", "second")
        .groupBy("day", "second")
        .agg(start_count.alias("opened"), (start_count - end_count).alias("change"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy("day")
        .agg(
            F.sum("opened").alias("session_count"),
            F.max("open").alias("peak_sessions"),
            format_time(argmax("second", F.col("open"))).alias("peak_time"),
        )
    )
