"""Action log table with raw line ingestion and merging of late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans.joins import split_by_bloom_filter
from shoptrail.sources.schema import ACTION_COLUMNS, ACTION_SCHEMA
from shoptrail.sources.textlog import (
    is_well_formed,
    parse_lines,
    reporting_malformed_lines,
)
from shoptrail.storage.days import (
    LOG_DAY,
    repartition_fragmented_days,
    log_day,
    day_partition_filter,
)
from shoptrail.storage.tables import VERSION, VersionedTable

_ACTIONS, _QUARANTINE = "actions", "quarantine"
_REJECT_COLUMNS = ("line", "reason", "bad_field")


def new_actions(late_actions: DataFrame, existing_actions: DataFrame) -> DataFrame:
    """Return the distinct late actions not yet stored, each with its earliest ``delivery_no``.

    Actions are compared on all 13 fields. A Bloom filter is applied to ``existing_actions`` during
    the scan, so only candidate matches are shuffled.
    """
    candidates, _ = split_by_bloom_filter(
        existing_actions.select(*ACTION_COLUMNS), late_actions, ACTION_COLUMNS
    )
    deduplicated = late_actions.groupBy(*ACTION_COLUMNS).agg(
        F.min("delivery_no").alias("delivery_no")
    )
    return deduplicated.join(candidates.distinct(), list(ACTION_COLUMNS), "anti")


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Add the ``log_day`` partition column and rebalance on it to avoid small files."""
    return df.select("*", log_day()).hint("rebalance", LOG_DAY)


class ActionTable:
    """Table of parsed actions partitioned by day, with a quarantine for malformed lines.

    Loads and deliveries are numbered and idempotent: replaying a committed one is a no-op that
    returns False. Writes are atomic, so readers never see partial output from an interrupted one.
    """

    def __init__(self, spark: SparkSession, location: str):
        metadata_schema = ", ".join(
            f"{name} STRING" for name in ("log_file", *_REJECT_COLUMNS, "part")
        )
        schema = f"{ACTION_SCHEMA}, {LOG_DAY} STRING"
        self._loads = VersionedTable(
            spark,
            f"{location}/loads",
            f"{schema}, {metadata_schema}",
            ["part", LOG_DAY],
        )
        self._deliveries = VersionedTable(
            spark, f"{location}/deliveries", schema, [LOG_DAY]
        )

    def load_lines(
        self, lines: DataFrame, load_no: int = 0, strict: bool = False
    ) -> bool:
        """Parse and load rows of ``log_file`` and ``line``, quarantining malformed lines.

        Valid and quarantined rows are written in one pass, so the text is parsed once and both are
        committed together. With ``strict``, a malformed line raises ``MalformedLineError`` and
        nothing is committed.
        """
        is_valid = is_well_formed()
        parsed = parse_lines(lines, strict).select(
            "log_file",
            *[F.when(is_valid, F.col(name)).alias(name) for name in ACTION_COLUMNS],
            *[F.when(~is_valid, F.col(name)).alias(name) for name in _REJECT_COLUMNS],
            F.when(is_valid, _ACTIONS).otherwise(_QUARANTINE).alias("part"),
        )
        with reporting_malformed_lines():
            return self._loads.publish(load_no, _repartition_by_day(parsed))

    def load_actions(self, actions: DataFrame, load_no: int = 0) -> bool:
        """Load already parsed actions without deduplicating them.

        ``actions`` is evaluated more than once, so it should be a scan or a materialized result.
        """
        if self._loads.has(load_no):
            return False
        null_columns = [
            F.lit(None).cast("string").alias(name)
            for name in ("log_file", *_REJECT_COLUMNS)
        ]
        output_df = actions.select(
            *ACTION_COLUMNS, *null_columns, F.lit(_ACTIONS).alias("part")
        )
        return self._loads.publish(load_no, repartition_fragmented_days(output_df))

    def append(self, delivery: DataFrame, delivery_no: int) -> bool:
        """Append a delivery whose actions are known to be distinct and not yet stored."""
        return self._deliveries.publish(
            delivery_no, _repartition_by_day(delivery.select(*ACTION_COLUMNS))
        )

    def merge(self, delivery: DataFrame, delivery_no: int) -> bool:
        """Deduplicate a delivery and insert its new actions, reading only its day partitions."""
        if self._deliveries.has(delivery_no):
            return False
        late_actions = delivery.select(
            *ACTION_COLUMNS, F.lit(delivery_no).alias("delivery_no")
        )
        return self._deliveries.publish(delivery_no, self._additions(late_actions))

    def merge_backlog(self, late_actions: DataFrame) -> None:
        """Merge multiple deliveries in ``delivery_no`` order.

        Equivalent to calling :meth:`merge` for each delivery, but scans the table only once.
        """
        pending = late_actions.filter(
            ~F.col("delivery_no").isin(self._deliveries.versions())
        )
        inserts = self._additions(pending).withColumnRenamed("delivery_no", VERSION)
        self._deliveries.publish_all(inserts)

    def actions(self) -> DataFrame:
        """Return all actions with their source ``log_file`` or ``delivery_no``, if any."""
        return self._stored().select(*ACTION_COLUMNS, "log_file", "delivery_no")

    def numbers(self) -> list[int]:
        """Return the version numbers of all committed loads and deliveries in ascending order."""
        return sorted(self._loads.versions() + self._deliveries.versions())

    def numbered_actions(self) -> DataFrame:
        """Return all actions with the ``number`` of their source load or delivery."""
        return self._stored().select(*ACTION_COLUMNS, F.col(VERSION).alias("number"))

    def quarantine(self) -> DataFrame:
        """Return raw malformed lines with their load number, source file and rejection reason."""
        rejects = self._loads.history().filter(F.col("part") == _QUARANTINE)
        return rejects.select(
            F.col(VERSION).alias("load_no"), "log_file", *_REJECT_COLUMNS
        )

    def _additions(self, late_actions: DataFrame) -> DataFrame:
        existing_actions = self._stored().filter(
            day_partition_filter(late_actions.select(log_day()))
        )
        return _repartition_by_day(new_actions(late_actions, existing_actions))

    def _stored(self) -> DataFrame:
        loaded = self._loads.history().filter(F.col("part") == _ACTIONS)
        merged = self._deliveries.history().withColumn(
            "delivery_no", F.col(VERSION).cast("int")
        )
        return loaded.unionByName(merged, allowMissingColumns=True)
