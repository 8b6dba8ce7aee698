"""Per-user city history (SCD Type 2) with support for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import MISSING_ID
from shoptrail.functions.times import is_valid_time
from shoptrail.plans.joins import split_by_bloom_filter, skew_join
from shoptrail.plans.ordered import as_of_join, with_lead_values
from shoptrail.plans.ranking import RANK
from shoptrail.storage.scratch import ScratchFolder, materialize
from shoptrail.storage.tables import VERSION, TOMBSTONE, KeyedTable, VersionedTable

_USER_KEY = ["user_id"]
_PERIOD_KEY = ["user_id", "version_no"]
_OBSERVATIONS_SCHEMA = "user_id BIGINT, action_time STRING, city_id BIGINT"
_PERIODS_SCHEMA = (
    "user_id BIGINT, version_no BIGINT, city_id BIGINT, "
    "valid_from STRING, last_seen STRING, valid_to STRING"
)


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy("user_id", "action_time").agg(
        F.min("city_id").alias("city_id")
    )


def build_city_periods(observations: DataFrame) -> DataFrame:
    """Collapse each user's consecutive observations in the same city into periods numbered from 1.

    Only the observations at period boundaries go through the second sort.
    """
    action_time = F.col("action_time")
    next_row = F.col("next_1")
    sort_columns = ["action_time", "city_id"]
    with_next = with_lead_values(
        observations, _USER_KEY, sort_columns, F.struct(*sort_columns)
    )
    # Each period starts where the previous one ends, so prepend a sentinel end row for each user.
    end_columns = ["last_seen", "valid_to", "city_id"]
    sentinel_end = F.lit(""), action_time, F.lit(None), F.col(RANK) == 1
    is_period_end = ~next_row["city_id"].eqNullSafe(F.col("city_id"))
    period_end = action_time, next_row["action_time"], F.col("city_id"), is_period_end
    candidates = with_next.select(
        "user_id",
        F.stack(F.lit(2), *sentinel_end, *period_end).alias(*end_columns, "is_end"),
    )
    boundaries = with_lead_values(
        materialize(candidates.filter("is_end")),
        _USER_KEY,
        end_columns,
        F.struct(*end_columns),
    )
    return boundaries.filter(next_row.isNotNull()).select(
        "user_id",
        F.col(RANK).alias("version_no"),
        "next_1.city_id",
        F.col("valid_to").alias("valid_from"),
        "next_1.last_seen",
        "next_1.valid_to",
    )


def _select_observations_for_rebuild(
    stored: DataFrame, periods: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Select the ``stored`` observations needed to rebuild ``periods`` with the ``incoming`` ones.

    A period's two endpoints are sufficient unless an observation in another city splits it. All
    observations are needed only from a user's first split period through their last.
    """
    action_time = F.col("action_time")
    period_starts = periods.withColumnRenamed("valid_from", "action_time").drop(
        "version_no", "valid_to"
    )
    splits_period = (action_time <= F.col("match.last_seen")) & (
        F.col("city_id") != F.col("match.city_id")
    )
    rebuild_ranges = materialize(
        as_of_join(incoming, period_starts, _USER_KEY)
        .filter(splits_period)
        .groupBy(_USER_KEY)
        .agg(
            F.min("match.action_time").alias("since"),
            F.max("match.last_seen").alias("until"),
        )
    )
    candidates, _ = split_by_bloom_filter(stored, rebuild_ranges, _USER_KEY)
    in_range = skew_join(candidates, rebuild_ranges, _USER_KEY).filter(
        action_time.between(F.col("since"), F.col("until"))
    )
    endpoints = periods.withColumn(
        "action_time", F.explode(F.array("valid_from", "last_seen"))
    )
    return in_range.select(incoming.columns).union(endpoints.select(incoming.columns))


class CityHistory:
    """Stored city periods, plus the observations needed to rebuild them when late data arrives."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._sightings = VersionedTable(
            spark, f"{location}/sightings", _OBSERVATIONS_SCHEMA
        )
        self._periods = KeyedTable(
            spark, f"{location}/periods", _PERIODS_SCHEMA, _PERIOD_KEY
        )

    def apply(self, actions: DataFrame, batch_no: int) -> None:
        """Ingest a load or delivery and write the changed periods for its users.

        Batch numbers must increase. Replaying a batch is idempotent, even after an interrupted run.
        """
        versions = self._sightings.versions()
        if versions and batch_no not in versions and batch_no < versions[-1]:
            raise ValueError(
                f"delivery {batch_no} cannot follow delivery {versions[-1]}"
            )
        valid_actions = actions.filter(
            (F.col("city_id") != MISSING_ID) & is_valid_time()
        )
        self._sightings.publish(batch_no, _deduplicate_observations(valid_actions))
        for version in sorted({*versions, batch_no}):
            if not self._periods.has(version):
                with ScratchFolder(self._spark):
                    self._revise(version)

    def current(self) -> DataFrame:
        """Return all periods. ``valid_to`` is null for each user's latest period."""
        return self._periods.current()

    def _revise(self, batch_no: int) -> None:
        incoming = (
            self._sightings.read([batch_no]).drop(VERSION).dropna(subset=_USER_KEY)
        )
        if not self._sightings.versions(before=batch_no):
            self._periods.update(batch_no, build_city_periods(incoming))
            return
        affected_users = materialize(incoming.select(_USER_KEY).distinct())
        old_periods = materialize(
            self._periods.current(before=batch_no).join(
                affected_users, _USER_KEY, "semi"
            )
        )
        historical = _select_observations_for_rebuild(
            self._sightings.history(before=batch_no), old_periods, incoming
        )
        observations = materialize(
            _deduplicate_observations(historical.unionByName(incoming))
        )
        new_periods = materialize(build_city_periods(observations))
        stale_periods = old_periods.join(new_periods, _PERIOD_KEY, "anti")
        upserts = new_periods.subtract(old_periods).withColumn(TOMBSTONE, F.lit(False))
        deletes = stale_periods.withColumn(TOMBSTONE, F.lit(True))
        self._periods.update(batch_no, upserts.unionByName(deletes))
