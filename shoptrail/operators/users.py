"""User retention cohorts and identity resolution across linked accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_missing_session_id
from shoptrail.functions.times import truncate_to_day, is_valid_time
from shoptrail.plans.graphs import connected_components
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize


def retention_cohorts(actions: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped by first active week (starting on Monday)."""
    user_weeks = (
        actions.filter(is_valid_time())
        .select(
            "user_id", F.trunc(truncate_to_day().try_cast("date"), "week").alias("week")
        )
        .distinct()
        .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    )
    # Every user is active in their cohort's first week, so the maximum count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy(
            F.col("cohort").cast("string").alias("cohort_week"),
            (F.datediff("week", "cohort") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def group_linked_users(actions: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts transitively connected by shared sessions.

    Each user in a session is linked to the session's smallest user ID. This yields the same
    connected components as linking every pair, with only one edge per user.
    """
    session_users = materialize(actions.select("session_id", "user_id").distinct())
    shared = (
        session_users.filter(~is_missing_session_id())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("b"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = skew_join(session_users, shared, ["session_id"]).select(
        F.col("user_id").alias("a"), "b"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        session_users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    return skew_join(members, group_sizes, ["group_id"], "left").select(
        "user_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
