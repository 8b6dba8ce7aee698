"""Daily job that incrementally refreshes stored results from the action table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.active_users import ActiveUsersTable
from shoptrail.jobs.deliveries import CategoryCountsTable, ConversionTable
from shoptrail.operators.conversion import compute_formatted_flow_rates
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.sources.action_table import ActionTable


def refresh_results(
    spark: SparkSession, table: ActionTable, output: str, path: PagePath = CHECKOUT_PATH
) -> dict[str, DataFrame]:
    """Update the category counts, conversion and active users under ``output`` and return them.

    Loads and deliveries must share one increasing sequence of batch numbers. Each batch is applied
    to each result exactly once, so an interrupted run can be retried without double counting.
    """
    batch_numbers = table.numbers()
    if len(set(batch_numbers)) < len(batch_numbers):
        raise ValueError(
            "a load and a delivery share a number, so their order is unknown"
        )
    categories = CategoryCountsTable(spark, f"{output}/categories")
    conversion = ConversionTable(spark, f"{output}/conversion", path)
    active_users = ActiveUsersTable(spark, f"{output}/users")

    actions = table.numbered_actions()
    for batch_no in batch_numbers:
        new_actions = actions.filter(F.col("number") == batch_no)
        categories.upsert(new_actions, batch_no)
        conversion.restate(
            actions.filter(F.col("number") < batch_no), new_actions, batch_no
        )
        active_users.add(new_actions, batch_no)
    return {
        "categories": categories.current(),
        "conversion": compute_formatted_flow_rates(conversion.current()),
        "users": active_users.estimates(),
    }
