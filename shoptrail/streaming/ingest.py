"""Streaming ingestion into the action table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.plans.joins import split_by_bloom_filter
from shoptrail.sources.action_table import ActionTable
from shoptrail.sources.schema import ACTION_COLUMNS
from shoptrail.storage.scratch import materialize_with_aggregate
from shoptrail.streaming.job import StreamJob

# Staged actions keep only a digest prefix of this length, which is enough for the Bloom filter.
_TAG_BYTES = 5


def _action_digest() -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*ACTION_COLUMNS)), 224)).alias("digest")


class _ActionTableStreamJob(StreamJob):
    """Base class for streaming jobs that write to the action table."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = ActionTable(spark, location)


class LogIngest(_ActionTableStreamJob):
    """Loads a stream of raw log lines into the action table, quarantining malformed lines."""

    def stage(self, batch_df: DataFrame) -> DataFrame:
        """Skip materialization, since the micro-batch is stateless and read only once."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.load_lines(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.actions().select("log_file", *ACTION_COLUMNS)


class DistinctActions(_ActionTableStreamJob):
    """Appends only the first occurrence of each action, however late its duplicates arrive.

    The state store counts occurrences of each action, keyed by a digest of its fields. An action
    is new if all its occurrences are in the current micro-batch, so no other history is read.
    ``dropDuplicates`` would keep a second copy of the whole log in state and shuffle all
    duplicates of an action to a single task.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the batch's actions, plus a running ``total`` row for each duplicated digest."""
        actions = stream.select(*ACTION_COLUMNS, _action_digest())
        totals = (
            actions.groupBy("digest")
            .count()
            .toDF("digest", "total")
            .filter("total > 1")
        )
        digest_prefix = F.substring("digest", 1, _TAG_BYTES).alias("tag")
        tagged = actions.select(*ACTION_COLUMNS, digest_prefix)
        return tagged.unionByName(
            totals.select("*", digest_prefix), allowMissingColumns=True
        )

    def stage(self, batch_df: DataFrame) -> DataFrame:
        """Defer materialization to :meth:`store`, which counts ``total`` rows in the same pass."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new actions. Only those with a ``total`` row need to be checked for duplicates."""
        total = F.col("total")
        batch_count = F.col("count")
        staged, num_totals = materialize_with_aggregate(batch_df, F.count(total))
        # The totals match the Bloom filter built from them, so one scan finds them and their actions.
        candidates, unique_actions = split_by_bloom_filter(
            staged, staged.filter(total.isNotNull()), ["tag"], num_totals
        )
        digest_window = Window.partitionBy(F.coalesce("digest", _action_digest()))
        first_seen = (
            candidates.groupBy(*ACTION_COLUMNS, "digest", total)
            .count()
            .withColumn(
                "so_far", F.coalesce(F.max(total).over(digest_window), batch_count)
            )
            .filter(F.col("so_far") == batch_count)
        )
        new_actions = unique_actions.unionByName(
            first_seen, allowMissingColumns=True
        ).filter(total.isNull())
        self.table.append(new_actions, batch_id)

    def result(self) -> DataFrame:
        return self.table.actions().select(*ACTION_COLUMNS)
