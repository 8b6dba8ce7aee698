"""Rate-based detection of robot sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import is_valid_time, truncate_to_minute
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize

# Assumed upper bound on the number of actions a human can perform in one clock minute.
MAX_HUMAN_ACTIONS_PER_MINUTE = 30


def find_high_activity_minutes(
    actions: DataFrame, *extra_aggs: Column, limit: int = MAX_HUMAN_ACTIONS_PER_MINUTE
) -> DataFrame:
    """Return the clock minutes in which a session exceeds ``limit`` actions (batch or streaming).

    ``extra_aggs`` are additional aggregate expressions evaluated per session and minute.
    """
    minute_start = F.concat(truncate_to_minute(), F.lit(":00")).alias("minute_start")
    return (
        actions.filter(is_valid_time())
        .groupBy("session_id", minute_start)
        .agg(F.count("*").alias("action_count"), *extra_aggs)
        .filter(F.col("action_count") > limit)
    )


def detect_robot_sessions(
    actions: DataFrame, limit: int = MAX_HUMAN_ACTIONS_PER_MINUTE
) -> DataFrame:
    """Return the ids of sessions that exceed ``limit`` actions in any clock minute."""
    return (
        find_high_activity_minutes(actions, limit=limit).select("session_id").distinct()
    )


def with_robot_flag(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``is_robot``, which is true if the row's session is detected as a robot in ``actions``."""
    robot_sessions = materialize(
        detect_robot_sessions(actions).withColumn("is_robot", F.lit(True))
    )
    return skew_join(df, robot_sessions, ["session_id"], "left").fillna(
        False, ["is_robot"]
    )
