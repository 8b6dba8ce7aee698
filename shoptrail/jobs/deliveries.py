"""Incremental updates to stored results for late-arriving actions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import sum_action_counts
from shoptrail.operators.categories import CATEGORY_COUNTS_SCHEMA, category_counts
from shoptrail.operators.conversion import FLOW_COUNTS_SCHEMA, count_flows
from shoptrail.operators.moves import MOVE_COLUMNS, build_page_moves
from shoptrail.operators.page_path import PagePath
from shoptrail.operators.restatement import (
    compare_flow_counts,
    get_surrounding_actions,
    update_flow_counts,
)
from shoptrail.storage.scratch import materialize
from shoptrail.storage.tables import VersionedTable, pin_parameters


def iter_deliveries(late_actions: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(delivery_no, rows)`` for each delivery in ``late_actions``, in ascending order."""
    late_actions = materialize(late_actions)
    for (delivery_no,) in sorted(
        late_actions.select("delivery_no").distinct().collect()
    ):
        yield delivery_no, late_actions.filter(F.col("delivery_no") == delivery_no)


class _DeliverySnapshotTable:
    """A small table with one snapshot for the initial log and one per delivery."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self._initial = VersionedTable(spark, f"{location}/initial", schema)
        self._updated = VersionedTable(spark, f"{location}/deliveries", schema)

    def current(self) -> DataFrame:
        """Return the latest snapshot."""
        return (self._updated if self._updated.versions() else self._initial).latest()

    def _is_due(self, delivery_no: int) -> bool:
        applied = self._updated.versions()
        if delivery_no in applied:
            return False
        if applied and delivery_no < applied[-1]:
            raise ValueError(
                f"delivery {delivery_no} cannot follow delivery {applied[-1]}"
            )
        return True


class CategoryCountsTable(_DeliverySnapshotTable):
    """Stored category counts. ``last_delivery_no`` tracks the last delivery to update each row."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, f"{CATEGORY_COUNTS_SCHEMA}, last_delivery_no INT"
        )

    def initialize(self, actions: DataFrame) -> None:
        """Write the initial counts from the full log, unless already initialized."""
        self._initial.publish(0, self._count(actions, None))

    def upsert(self, new_actions: DataFrame, delivery_no: int) -> None:
        """Merge a delivery's new actions into the counts, unless it was already applied."""
        if not self._is_due(delivery_no):
            return
        merged = (
            self.current()
            .unionByName(self._count(new_actions, delivery_no))
            .groupBy("category_id")
            .agg(
                *sum_action_counts(),
                F.max("last_delivery_no").alias("last_delivery_no"),
            )
        )
        self._updated.publish(delivery_no, merged)

    @staticmethod
    def _count(actions: DataFrame, delivery_no: int | None) -> DataFrame:
        last_delivery_no = F.lit(delivery_no).cast("int")
        return category_counts(actions).withColumn("last_delivery_no", last_delivery_no)


class ConversionTable(_DeliverySnapshotTable):
    """Stored flow counts for a page path."""

    def __init__(self, spark: SparkSession, location: str, path: PagePath):
        super().__init__(spark, location, FLOW_COUNTS_SCHEMA)
        pin_parameters(spark, location, pages=path.pages)
        self._path = path

    def initialize(self, actions: DataFrame) -> None:
        """Write the initial counts from the full log, unless already initialized."""
        self._initial.publish(0, count_flows(build_page_moves(actions), self._path))

    def restate(
        self, existing_actions: DataFrame, new_actions: DataFrame, delivery_no: int
    ) -> None:
        """Restate the counts computed from ``existing_actions`` to include ``new_actions``."""
        if not self._is_due(delivery_no):
            return
        new_actions = materialize(new_actions.select(*MOVE_COLUMNS))
        surrounding_actions = get_surrounding_actions(existing_actions, new_actions)
        self._updated.publish(
            delivery_no,
            update_flow_counts(
                self.current(), surrounding_actions, new_actions, self._path
            ),
        )

    def corrections(self) -> DataFrame:
        """Compare the current counts and rates with the initial snapshot."""
        return compare_flow_counts(self._initial.latest(), self.current())
