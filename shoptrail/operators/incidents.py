"""Traffic anomaly detection: hours in which a page has far fewer or more sessions than usual."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    floor_to,
    format_time,
    is_valid_time,
)
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize_with_aggregate

_LOOKBACK_DAYS = 7


def detect_traffic_incidents(actions: DataFrame, z_threshold: int = 3) -> DataFrame:
    """Return each run of consecutive hours in which a page's traffic is anomalous in one direction.

    The baseline is the median session count for the same hour over the previous seven days. An hour
    is anomalous if it deviates by more than ``z_threshold`` Poisson standard errors. Hours are
    evaluated only after seven days with traffic and up to the end of the log. An hour with no
    sessions is also evaluated, but only gets a row if that hour had sessions on a lookback day.
    """
    hour, day_offset = F.col("hour"), F.col("age")
    hourly_sessions, last_hour = materialize_with_aggregate(
        actions.filter(is_valid_time())
        .groupBy("page_id", floor_to(epoch_seconds(), HOUR).alias("hour"))
        .agg(F.count_distinct("session_id").alias("sessions")),
        F.max("hour"),
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(_LOOKBACK_DAYS)))
    eligible_days = (
        hourly_sessions.select(floor_to(hour, DAY).alias("day"))
        .distinct()
        .withColumn("age", day_offsets)
        .groupBy((F.col("day") + day_offset * DAY).alias("day"))
        .agg(F.count_if(day_offset > 0).alias("earlier_days"))
        .filter(F.col("earlier_days") == _LOOKBACK_DAYS)
    )
    lookback_counts = F.sort_array(
        F.collect_list(F.when(day_offset > 0, F.col("sessions"))), asc=False
    )
    traffic_with_baseline = (
        hourly_sessions.withColumn("age", day_offsets)
        .groupBy("page_id", (hour + day_offset * DAY).alias("hour"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("sessions")).otherwise(0)).alias(
                "traffic"
            ),
            F.coalesce(F.get(lookback_counts, _LOOKBACK_DAYS // 2), F.lit(0)).alias(
                "usual_traffic"
            ),
        )
    )
    deviation = F.col("traffic") - F.col("usual_traffic")
    is_anomalous = deviation * deviation > z_threshold**2 * (F.col("usual_traffic") + 1)
    anomalies = traffic_with_baseline.filter(
        is_anomalous & (hour <= last_hour)
    ).withColumns(
        {
            "day": floor_to(hour, DAY),
            "direction": F.when(deviation > 0, "surge").otherwise("drop"),
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy("page_id", "direction").orderBy("hour")
    )
    return (
        skew_join(anomalies, eligible_days, ["day"], "semi")
        .withColumn("run", hour / HOUR - row_number)
        .groupBy("page_id", "direction", "run")
        .agg(
            format_time(F.min("hour")).alias("start_time"),
            F.count("*").alias("hour_count"),
            *[F.sum(name).alias(name) for name in ("traffic", "usual_traffic")],
        )
        .select(
            "page_id",
            "start_time",
            "direction",
            "hour_count",
            "traffic",
            "usual_traffic",
        )
    )
