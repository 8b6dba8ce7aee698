"""Per-page traffic and dwell time metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import epoch_seconds, is_valid_time
from shoptrail.operators.moves import SESSION_KEY, SESSION_ORDER
from shoptrail.plans.ordered import with_lead_values


def compute_page_traffic(actions: DataFrame) -> DataFrame:
    """Compute action and session counts and entry, exit and bounce metrics per page."""
    sort_key = F.struct(*SESSION_ORDER)
    sessions = actions.groupBy("session_id").agg(
        F.min(sort_key)["page_id"].alias("entry"),
        F.max(sort_key)["page_id"].alias("exit"),
        F.when(F.count("*") == 1, F.min("page_id")).alias("bounce"),
    )
    roles = ["entry", "exit", "bounce"]
    role_counts = (
        sessions.unpivot([], roles, "role", "page_id")
        .groupBy("page_id")
        .agg(
            *[
                F.count_if(F.col("role") == role).alias(f"{role}_count")
                for role in roles
            ]
        )
    )
    return (
        actions.groupBy("page_id")
        .agg(
            F.count("*").alias("page_count"),
            F.count_distinct(*SESSION_KEY).alias("session_count"),
        )
        .join(role_counts, "page_id", "left")
        .fillna(0)
        .withColumn("exit_rate", F.col("exit_count") / F.col("page_count"))
        .withColumn("bounce_rate", F.try_divide("bounce_count", "entry_count"))
    )


def compute_dwell_times(actions: DataFrame) -> DataFrame:
    """Compute mean, median and p90 dwell time (seconds until the next action) per page.

    Percentiles are exact. They are computed from a histogram with one row per page and dwell
    time, whose size is bounded by the log's time span rather than by page traffic.
    """
    with_next_time = with_lead_values(
        actions.withColumn("second", epoch_seconds()),
        SESSION_KEY,
        ["second", "page_id"],
        F.col("second"),
        where=is_valid_time(),
    )
    page_window = Window.partitionBy("page_id")
    histogram = (
        with_next_time.filter(F.col("next_1").isNotNull())
        .groupBy("page_id", (F.col("next_1") - F.col("second")).alias("seconds"))
        .agg(F.count("*").alias("dwells"))
        .withColumn("up_to", F.sum("dwells").over(page_window.orderBy("seconds")))
        .withColumn("total", F.sum("dwells").over(page_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("seconds"))
        )

    total_seconds = F.sum(
        F.col("seconds").cast("decimal(18,0)") * F.col("dwells")
    ).cast("double")
    return histogram.groupBy("page_id").agg(
        F.sum("dwells").alias("dwell_count"),
        (total_seconds / F.sum("dwells")).alias("mean_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )
