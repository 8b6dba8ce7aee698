"""Streaming alerts for bot activity and unpaid orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.functions.times import MINUTE, epoch_seconds, floor_to, format_time
from shoptrail.operators.attribution import get_purchase_events
from shoptrail.operators.robots import (
    MAX_HUMAN_ACTIONS_PER_MINUTE,
    find_high_activity_minutes,
)
from shoptrail.storage.tables import TOMBSTONE, KeyedTable
from shoptrail.streaming.job import StreamJob


class RobotAlerts(StreamJob):
    """Maintains an alert for each session and clock minute with more than ``limit`` actions."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        limit: int = MAX_HUMAN_ACTIONS_PER_MINUTE,
    ):
        super().__init__(spark, location, limit=limit)
        self._limit = limit
        self.table = KeyedTable(
            spark,
            f"{location}/alerts",
            "session_id STRING, minute_start STRING, "
            "action_count BIGINT, click_count BIGINT, distinct_pages BIGINT",
            key=["session_id", "minute_start"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return find_high_activity_minutes(
            stream,
            F.count_if(is_click()).alias("click_count"),
            F.size(F.collect_set("page_id")).cast("bigint").alias("distinct_pages"),
            limit=self._limit,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.update(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.current()


class UnpaidOrders(StreamJob):
    """Tracks orders with no payment for the same session and products within ``limit`` seconds.

    An order is listed as soon as it arrives without a matching payment, and retracted when the
    payment arrives, however late. The state store holds the distinct orders and candidate payments
    for each session, product list and time bucket. A micro-batch looks up only the buckets it
    affects and reads no other history.
    """

    def __init__(self, spark: SparkSession, location: str, limit: int = 30 * MINUTE):
        super().__init__(spark, location, limit=limit)
        self._limit = limit
        self.table = KeyedTable(
            spark,
            f"{location}/unpaid",
            "session_id STRING, user_id BIGINT, order_time STRING, product_ids STRING",
            key=["session_id", "user_id", "order_time", "product_ids"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the orders in each updated time bucket, marking paid ones as ``withdrawn``."""
        event_ts = F.col("second")
        is_order = F.col("is_order")
        earliest_order_ts = F.when(is_order, event_ts).otherwise(event_ts - self._limit)
        buckets = [
            floor_to(ts, max(self._limit, 1)) for ts in (earliest_order_ts, event_ts)
        ]
        orders = (
            get_purchase_events(stream)
            .withColumn("second", epoch_seconds())
            .withColumn("slot", F.explode(F.array_distinct(F.array(*buckets))))
            .groupBy("session_id", "product_ids", "slot")
            .agg(
                F.collect_set(F.when(is_order, F.struct("user_id", event_ts))).alias(
                    "orders"
                ),
                F.collect_set(F.when(~is_order, event_ts)).alias("payments"),
            )
            .select("*", F.inline("orders"))
        )
        is_paid = F.exists(
            "payments", lambda ts: ts.between(event_ts, event_ts + self._limit)
        )
        updates = orders.withColumns(
            {"order_time": format_time(event_ts), TOMBSTONE: is_paid}
        )
        return updates.select(*self.table.columns, TOMBSTONE)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.update(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.current()
