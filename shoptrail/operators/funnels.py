"""Funnel analysis: how many sessions or users reach each step, and by which route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    CLICK,
    ORDER,
    PAY,
    is_click,
    is_order,
    is_payment,
)
from shoptrail.functions.text import format_path
from shoptrail.functions.times import HOUR, epoch_seconds, is_valid_time
from shoptrail.operators.categories import explode_category_events
from shoptrail.operators.moves import (
    MOVE_COLUMNS,
    SESSION_KEY,
    SESSION_ORDER,
    build_page_moves,
)
from shoptrail.operators.page_path import PagePath
from shoptrail.plans.hot_keys import transform_with_hot_keys
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ordered import as_of_join, with_lead_values
from shoptrail.plans.ranges import overlapping_chunks
from shoptrail.plans.ranking import top, top_per_group
from shoptrail.storage.scratch import materialize


def _unpivot_funnel_steps(
    totals: DataFrame, path: PagePath, measures: list[list[Column]]
) -> DataFrame:
    """Unpivot the single row of ``totals`` into one row per step of the path."""
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(page).cast("bigint").alias("page_id"),
            *columns,
        )
        for step_no, (page, columns) in enumerate(zip(path.pages, measures), start=1)
    ]
    return totals.select(F.inline(F.array(*steps)))


def compute_strict_funnel(actions: DataFrame, path: PagePath) -> DataFrame:
    """Count the runs and sessions that follow the path to each step in consecutive actions."""
    steps = range(len(path.pages))
    on_path, run_counts = F.lit(True), []
    for step in steps:
        on_path &= F.col(f"next_{step}" if step else "page_id") == F.lit(
            path.pages[step]
        )
        run_counts.append(F.count_if(on_path).alias(f"runs_{step}"))

    def count_runs(actions_with_leads: DataFrame) -> DataFrame:
        return (
            actions_with_leads.filter(F.col("page_id") == F.lit(path.pages[0]))
            .groupBy(*SESSION_KEY)
            .agg(*run_counts)
        )

    totals = with_lead_values(
        actions,
        SESSION_KEY,
        SESSION_ORDER,
        F.col("page_id"),
        steps[-1],
        per_key=count_runs,
    ).agg(
        F.array(*[F.coalesce(F.sum(f"runs_{step}"), F.lit(0)) for step in steps]).alias(
            "runs"
        ),
        F.array(*[F.count_if(F.col(f"runs_{step}") > 0) for step in steps]).alias(
            "sessions"
        ),
    )
    session_counts = F.col("sessions")
    measures = [
        [
            F.col("runs")[step].alias("run_count"),
            session_counts[step].alias("session_count"),
            F.try_divide(session_counts[step], F.get(session_counts, step - 1)).alias(
                "step_rate"
            ),
        ]
        for step in steps
    ]
    return _unpivot_funnel_steps(totals, path, measures)


def compute_timed_funnel(
    actions: DataFrame, path: PagePath, limit: int = HOUR
) -> DataFrame:
    """Count the users who reach each step within ``limit`` seconds of the first, allowing detours.

    Each action on a step's page is tagged with the latest start time from which it can be reached.
    A user's timeline is split into chunks that overlap by ``limit``, so every attempt fits entirely
    within one chunk and a very active user is spread across many tasks.
    """
    event_time = F.col("second")
    time_chunks, _ = overlapping_chunks(event_time, 8 * max(limit, 1), limit)
    visits = (
        actions.filter(F.col("page_id").isin(list(path.pages)) & is_valid_time())
        .select("user_id", "page_id", epoch_seconds().alias("second"))
        .distinct()
        .withColumn("stretch", time_chunks)
    )

    running_window = Window.partitionBy("user_id", "stretch").orderBy("second")
    steps = range(len(path.pages))
    for step in steps:
        start_time = (
            F.max(f"start_{step - 1}").over(running_window) if step else event_time
        )
        reached = (F.col("page_id") == F.lit(path.pages[step])) & (
            event_time - start_time <= limit
        )
        visits = visits.withColumn(f"start_{step}", F.when(reached, start_time))

    totals = (
        visits.groupBy("user_id")
        .agg(*[F.max(f"start_{step}").alias(f"start_{step}") for step in steps])
        .agg(F.array(*[F.count(f"start_{step}") for step in steps]).alias("users"))
    )
    user_counts = F.col("users")
    measures = [
        [
            user_counts[step].alias("user_count"),
            F.try_divide(user_counts[step], user_counts[0]).alias("overall_rate"),
        ]
        for step in steps
    ]
    return _unpivot_funnel_steps(totals, path, measures)


def compute_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that click each category, then order it, then pay for it."""
    key = ["session_id", "category_id"]

    def get_category_events(condition: Column) -> DataFrame:
        events = explode_category_events(
            actions.filter(condition), ["session_id", "action_time"]
        )
        return events.drop("entry_no")

    def get_action_time(action_type: str) -> Column:
        return F.when(F.col("action") == action_type, F.col("action_time"))

    purchases = materialize(get_category_events(is_order() | is_payment()))
    orders, payments = (
        purchases.filter(F.col("action") == action_type) for action_type in (ORDER, PAY)
    )
    paid_orders = as_of_join(payments, orders, key).select(
        *key, "match.action_time", F.lit("paid order").alias("action")
    )
    first_click = F.col("first_click")
    return (
        get_category_events(is_click())
        .unionByName(orders)
        .unionByName(paid_orders)
        .groupBy(key)
        .agg(
            F.min(get_action_time(CLICK)).alias("first_click"),
            F.max(get_action_time(ORDER)).alias("last_order"),
            F.max(get_action_time("paid order")).alias("last_paid_order"),
        )
        .filter(first_click.isNotNull())
        .groupBy(F.col("category_id").cast("bigint").alias("category_id"))
        .agg(
            F.count("*").alias("click_sessions"),
            F.count_if(F.col("last_order") >= first_click).alias("order_sessions"),
            F.count_if(F.col("last_paid_order") >= first_click).alias("pay_sessions"),
        )
        .withColumn("order_rate", F.col("order_sessions") / F.col("click_sessions"))
        .withColumn("pay_rate", F.try_divide("pay_sessions", "order_sessions"))
    )


def get_top_routes_to_order(
    actions: DataFrame, max_length: int = 5, n: int = 100
) -> DataFrame:
    """Return the top ``n`` routes of up to ``max_length`` pages ending in a session's first order."""
    sort_key = F.struct(*SESSION_ORDER)
    first_order = F.min(F.when(F.col("is_order"), sort_key))
    num_order_sessions = (
        actions.filter(is_order()).select(*SESSION_KEY).distinct().count()
    )

    def add_first_order_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "first_order", first_order.over(Window.partitionBy(*SESSION_KEY))
        )

    def add_first_order_by_join(df: DataFrame, _: int) -> DataFrame:
        first_orders = (
            df.filter("is_order")
            .groupBy(*SESSION_KEY)
            .agg(first_order.alias("first_order"))
        )
        return skew_join(df, materialize(first_orders), SESSION_KEY)

    steps = actions.select(*MOVE_COLUMNS, is_order().alias("is_order")).dropna(
        subset=SESSION_KEY
    )
    annotated_steps = transform_with_hot_keys(
        steps, SESSION_KEY, add_first_order_by_window, add_first_order_by_join
    )
    steps_to_order = materialize(
        annotated_steps.filter(sort_key <= F.col("first_order")).select(*MOVE_COLUMNS)
    )

    def build_session_routes(moves: DataFrame) -> DataFrame:
        page_changes = moves.filter(~F.col("next_page_id").eqNullSafe(F.col("page_id")))
        pages = F.sort_array(F.collect_list(F.struct("step_no", "page_id")))["page_id"]
        return (
            top_per_group(page_changes, SESSION_KEY, [F.desc("step_no")], max_length)
            .groupBy(*SESSION_KEY)
            .agg(format_path(pages.cast("array<string>")).alias("route"))
        )

    route_counts = (
        build_page_moves(steps_to_order, per_session=build_session_routes)
        .groupBy("route")
        .agg(F.count("*").alias("session_count"))
    )
    return top(route_counts, [F.desc("session_count"), "route"], n).withColumn(
        "session_share", F.col("session_count") / num_order_sessions
    )
