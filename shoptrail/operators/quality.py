"""Data quality checks for the log: invalid rows, referential integrity and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    MISSING_ID,
    MISSING_TEXT,
    is_click,
    is_missing_session_id,
)
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    truncate_to_day,
    epoch_seconds,
    is_valid_time,
)
from shoptrail.operators.moves import MOVE_COLUMNS
from shoptrail.plans.hot_keys import aggregate_by_key
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranges import with_running_max
from shoptrail.sources.schema import ACTION_COLUMNS
from shoptrail.sources.textlog import is_well_formed, parse_lines
from shoptrail.storage.scratch import materialize

_CATEGORY_LIST_COLUMNS = ("order_category_ids", "pay_category_ids")

# Matches an invalid character, an empty entry or an entry that starts with a zero.
# Searching for a violation needs no backtracking; fully matching a long list overflows the regex stack.
_MALFORMED_LIST_PATTERN = r"[^0-9,]|(?:\A|,)(?:[0,]|\z)"


def compute_daily_quality_metrics(actions: DataFrame) -> DataFrame:
    """Count rows, duplicates and violations of each quality check per logged ``date``."""
    order_list, pay_list = (F.col(name) for name in _CATEGORY_LIST_COLUMNS)
    action_type_flags = is_click(), order_list != MISSING_TEXT, pay_list != MISSING_TEXT

    def is_malformed(id_list: Column) -> Column:
        return (id_list != MISSING_TEXT) & id_list.rlike(_MALFORMED_LIST_PATTERN)

    checks = {
        "bad_time_count": ~is_valid_time(),
        "wrong_date_count": (truncate_to_day() != F.col("date")) & is_valid_time(),
        "lost_session_count": is_missing_session_id(),
        "mixed_kind_count": sum(flag.cast("int") for flag in action_type_flags) > 1,
        "odd_list_count": is_malformed(order_list) | is_malformed(pay_list),
    }
    row_count = F.col("count")
    return (
        aggregate_by_key(
            actions, MOVE_COLUMNS, lambda df: df.groupBy(*ACTION_COLUMNS).count()
        )
        .groupBy("date")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count - 1).alias("repeat_count"),
            *[
                F.sum(F.when(failed, row_count).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ],
        )
    )


def audit_ids(
    actions: DataFrame, cities: DataFrame, categories: DataFrame, products: DataFrame
) -> DataFrame:
    """Report ids missing from the lookup tables and products clicked under the wrong category.

    The catalog is large, so the distinct product ids are validated first. The log is then joined
    only with the small set of violations.
    """

    def find_unknown_ids(problem: str, column: str, known_ids: DataFrame) -> DataFrame:
        logged_ids = actions.filter(F.col(column) != MISSING_ID).select(
            "session_id", column
        )
        unmatched = skew_join(logged_ids, known_ids.toDF(column), [column], "anti")
        return unmatched.select(F.lit(problem), column, "session_id")

    product = F.col("click_product_id")
    category = F.col("click_category_id")
    problem = F.when(F.col("product_id").isNull(), "unknown_product").when(
        is_click() & (category != F.col("category_id")), "category_mismatch"
    )
    catalog = products.select("product_id", "category_id").distinct()
    product_actions = actions.filter(product != MISSING_ID)
    violations = materialize(
        product_actions.select(product, category)
        .distinct()
        .join(catalog, product == F.col("product_id"), "left")
        .select(product, category, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
    return (
        skew_join(
            product_actions, violations, ["click_product_id", "click_category_id"]
        )
        .select("problem", product.alias("bad_id"), "session_id")
        .union(find_unknown_ids("unknown_city", "city_id", cities.select("city_id")))
        .union(
            find_unknown_ids(
                "unknown_category",
                "click_category_id",
                categories.select("category_id"),
            )
        )
        .groupBy("problem", "bad_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw malformed lines with ``field_count``, ``reason`` and ``bad_field`` added."""
    malformed = parse_lines(lines).filter(~is_well_formed())
    return malformed.select(*lines.columns, "field_count", "reason", "bad_field")


def compute_lateness_profile(lines: DataFrame) -> DataFrame:
    """Summarize event lateness per log file, relative to the file's running maximum event time."""
    event_times = materialize(
        parse_lines(lines)
        .filter(is_well_formed() & is_valid_time())
        .select("log_file", "line_no", epoch_seconds().alias("second"))
    )
    with_max_time = with_running_max(
        event_times, ["log_file"], "line_no", "latest", F.col("second")
    )
    lateness = F.col("latest") - F.col("second")
    return with_max_time.groupBy("log_file").agg(
        F.count("*").alias("line_count"),
        F.count_if(lateness > 0).alias("late_count"),
        F.count_if(lateness > MINUTE).alias("over_minute_count"),
        F.count_if(lateness > HOUR).alias("over_hour_count"),
        F.max(lateness).alias("max_late_seconds"),
    )
