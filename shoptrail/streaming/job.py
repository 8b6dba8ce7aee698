"""Base class for streaming jobs with checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.storage.scratch import ScratchFolder, materialize
from shoptrail.storage.settings import default_settings
from shoptrail.storage.tables import pin_parameters

# Lateness is unbounded, so there is no watermark and state is never evicted. Keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Maintains a stored result from a stream, with its tables and checkpoint under ``location``.

    On restart, Spark replays the unfinished micro-batch with the same ID and rows. Each table
    commits a batch ID only once and is read in its pre-batch state, which gives exactly-once
    semantics. A location can be resumed only by the same job with the same ``parameters``.
    """

    def __init__(self, spark: SparkSession, location: str, **parameters: object):
        pin_parameters(spark, location, job=type(self).__name__, **parameters)
        self._spark = spark
        self._location = location

    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation. Its updated rows form each micro-batch."""
        return stream

    def stage(self, batch_df: DataFrame) -> DataFrame:
        """Prepare a micro-batch for :meth:`store`.

        Materializing it runs the stateful operators exactly once, however often ``store`` reads
        it, and lets ``store`` use accurate size estimates and adaptive query execution.
        """
        return materialize(batch_df)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``1 minute``) or ``availableNow``."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._location}/checkpoint")
            .foreachBatch(self._take_batch)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self._spark, _STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self._spark):
            self.store(self.stage(batch_df), batch_id)
