"""Attribute orders to clicks and match payments to orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    is_order,
    is_payment,
    is_product_click,
    extract_product_ids,
)
from shoptrail.functions.times import DAY, WEEK, epoch_seconds, is_valid_time
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ordered import as_of_join
from shoptrail.storage.scratch import materialize


def apply_match_tolerance(matched: DataFrame, tolerance: int) -> DataFrame:
    """Add ``seconds``, the time gap to ``match``, and null both if it exceeds ``tolerance``."""
    gap_seconds = F.abs(epoch_seconds("match.action_time") - epoch_seconds())
    within_tolerance = F.col("seconds") <= tolerance
    return matched.withColumn("seconds", gap_seconds).withColumns(
        {name: F.when(within_tolerance, F.col(name)) for name in ("match", "seconds")}
    )


def attribute_orders_to_clicks(actions: DataFrame, tolerance: int = WEEK) -> DataFrame:
    """Attribute each ordered product to the user's last click on it within ``tolerance`` seconds."""
    join_keys = ["user_id", "product_id"]
    order_items = materialize(
        actions.filter(is_order() & is_valid_time())
        .select(
            "user_id",
            F.explode(extract_product_ids()).alias("product_id"),
            "action_time",
        )
        .filter(F.col("product_id") != "")
        .distinct()
    )
    clicks = actions.filter(is_product_click()).select(
        "user_id",
        F.col("click_product_id").cast("string").alias("product_id"),
        "action_time",
        "session_id",
        "page_id",
    )
    # Semi-join first so that only the few clicks on products the user ordered need sorting.
    candidate_clicks = materialize(
        skew_join(clicks, order_items.select(join_keys).distinct(), join_keys, "semi")
    )
    return apply_match_tolerance(
        as_of_join(order_items, candidate_clicks.filter(is_valid_time()), join_keys),
        tolerance,
    ).select(
        "user_id",
        F.col("action_time").alias("order_time"),
        "product_id",
        F.col("match.action_time").alias("click_time"),
        F.col("match.session_id").alias("click_session_id"),
        F.col("match.page_id").alias("click_page_id"),
        F.col("seconds").alias("lag_seconds"),
    )


def get_purchase_events(actions: DataFrame) -> DataFrame:
    """Return orders and payments with valid timestamps, adding ``product_ids`` and ``is_order``."""
    product_ids = F.when(is_order(), F.col("order_product_ids")).otherwise(
        F.col("pay_product_ids")
    )
    return actions.filter((is_order() | is_payment()) & is_valid_time()).select(
        "session_id",
        "user_id",
        "action_time",
        product_ids.alias("product_ids"),
        is_order().alias("is_order"),
    )


def compute_payment_delays(actions: DataFrame, tolerance: int = DAY) -> DataFrame:
    """Match each order to the next payment by user and products, within ``tolerance`` seconds."""
    join_keys = ["user_id", "product_ids"]
    events = materialize(get_purchase_events(actions).drop("session_id").distinct())
    orders = events.filter(events.is_order)
    payments = events.filter(~events.is_order)
    return apply_match_tolerance(
        as_of_join(orders, payments, join_keys, forward=True), tolerance
    ).select(
        "user_id",
        F.col("action_time").alias("order_time"),
        "product_ids",
        F.col("match.action_time").alias("pay_time"),
        F.col("seconds").alias("delay_seconds"),
    )
