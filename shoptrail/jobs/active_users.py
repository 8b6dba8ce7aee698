"""Rolling 1-, 7- and 28-day active users, updated incrementally without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.sketches import (
    DAILY_SKETCH_SCHEMA,
    daily_sketches,
    rolling_active_users,
)
from shoptrail.storage.tables import VersionedTable


class ActiveUsersTable:
    """Table of bounded-size daily user sketches.

    Sketches for the same day are mergeable, so late-arriving actions are appended as a new batch.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._summaries = VersionedTable(spark, location, DAILY_SKETCH_SCHEMA)

    def add(self, actions: DataFrame, batch_no: int) -> None:
        """Write one sketch per day in ``actions``, unless the batch is already stored."""
        self._summaries.publish(batch_no, daily_sketches(actions))

    def estimates(self) -> DataFrame:
        """Return daily action counts and active user estimates using only the stored sketches."""
        return rolling_active_users(self._summaries.history())
