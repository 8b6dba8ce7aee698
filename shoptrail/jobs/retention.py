"""Roll up expired actions into anonymous aggregates, preserving all-time counts and rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import format_path
from shoptrail.operators.categories import explode_category_events
from shoptrail.operators.moves import build_page_moves
from shoptrail.sources.schema import ACTION_SCHEMA
from shoptrail.storage.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_aggregate,
)
from shoptrail.storage.tables import VersionedTable

_KEY_COLUMNS = ("measure", "subject")
_COUNT_COLUMNS = ("archived_count", "kept_count")


class RetentionArchive:
    """An action log with data retention, plus an archive of aggregate counts for expired actions.

    Both are versioned by cutoff date. Each expiry publishes a log version without the expired
    actions. Earlier version directories are no longer read and can be deleted by the storage owner.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._log = VersionedTable(spark, f"{location}/actions", ACTION_SCHEMA)
        schema = (
            "measure STRING, subject STRING, archived_count BIGINT, kept_count BIGINT"
        )
        self._totals = VersionedTable(spark, f"{location}/archive", schema)

    def initialize(self, actions: DataFrame) -> None:
        """Write the log and its initial counts, unless already initialized."""
        self._log.publish(0, actions)
        if not self._totals.has(0):
            counts = _count(self.actions()).withColumnRenamed("count", "kept_count")
            self._totals.publish(
                0, counts.withColumn("archived_count", F.lit(0).cast("bigint"))
            )

    def expire(self, *cutoffs: date) -> None:
        """Archive and remove actions before each cutoff date, comparing timestamps as strings.

        The log is aggregated once and the cutoffs are applied in ascending order. Actions are only
        removed if the archived and retained counts reconcile with the previous totals. A cutoff at
        or before the last one applied is a no-op, apart from completing an interrupted run.
        """
        self._drop_archived()
        latest_version = self._totals.versions()[-1]
        pending_cutoffs = sorted(
            {cutoff for cutoff in cutoffs if cutoff.toordinal() > latest_version}
        )
        if not pending_cutoffs:
            return
        with ScratchFolder(self._spark):
            counts = materialize(_count(self.actions(), pending_cutoffs))
            for period, cutoff in enumerate(pending_cutoffs):
                self._totals.publish(
                    cutoff.toordinal(), self._totals_after(cutoff, counts, period)
                )
                self._drop_archived()

    def actions(self) -> DataFrame:
        """Return the actions that have not expired."""
        return self._log.latest()

    def totals(self) -> DataFrame:
        """Return the archived and retained counts for each ``measure`` and ``subject``."""
        return self._totals.latest()

    def _drop_archived(self) -> None:
        if version := self._totals.versions()[-1]:
            self._log.publish(
                version, self.actions().filter(~_is_expired(date.fromordinal(version)))
            )

    def _totals_after(self, cutoff: date, counts: DataFrame, period: int) -> DataFrame:
        """Return the totals after archiving the ``period`` of ``counts`` ending at ``cutoff``."""
        expired_count = F.when(F.col("period") == period, F.col("count")).otherwise(0)
        retained_count = F.when(F.col("period") > period, F.col("count")).otherwise(0)
        combined_counts = (
            self.totals()
            .select(*_KEY_COLUMNS, "archived_count", F.lit(0), -F.col("kept_count"))
            .union(
                counts.select(
                    *_KEY_COLUMNS,
                    expired_count,
                    retained_count,
                    expired_count + retained_count,
                )
            )
            .toDF(*_KEY_COLUMNS, *_COUNT_COLUMNS, "balance")
        )
        aggregated = combined_counts.groupBy(*_KEY_COLUMNS).agg(
            *[F.sum(c).alias(c) for c in (*_COUNT_COLUMNS, "balance")]
        )
        totals, mismatch_count = materialize_with_aggregate(
            aggregated, F.count_if(F.col("balance") != 0)
        )
        if mismatch_count:
            raise RuntimeError(
                f"{mismatch_count} counts would change, so nothing is expired at {cutoff}"
            )
        return totals


def _is_expired(cutoff: date) -> Column:
    return F.col("action_time") < cutoff.isoformat()


def _count(actions: DataFrame, cutoffs: Sequence[date] = ()) -> DataFrame:
    """Count page views, page flows, and clicks, orders and payments per category.

    Counts are grouped by ``period``, the number of ``cutoffs`` at or before the action's time. A
    page transition belongs to the period of its first action. A cutoff only removes a prefix of a
    session, so the transitions in later periods are exactly those of the retained actions.
    """
    period = sum(((~_is_expired(cutoff)).cast("int") for cutoff in cutoffs), F.lit(0))
    transitions = build_page_moves(actions).withColumn("period", period)
    events = explode_category_events(
        actions.withColumn("period", period), keep=["period"]
    )

    page = F.col("page_id")
    next_page = F.col("next_page_id")
    flow = F.when(next_page.isNotNull(), format_path(page, next_page))
    stacked_measures = F.stack(
        F.lit(2), F.lit("page"), page.cast("string"), F.lit("flow"), flow
    )
    transition_counts = transitions.groupBy(page, next_page, "period").count()
    category_counts = events.groupBy("action", "category_id", "period").count()
    counts = (
        transition_counts.select(
            stacked_measures.alias(*_KEY_COLUMNS), "period", "count"
        )
        .dropna()
        .union(category_counts)
    )
    return counts.groupBy(*_KEY_COLUMNS, "period").agg(F.sum("count").alias("count"))
