"""Column expressions that classify actions and extract their category and product ids.

The log uses sentinel values instead of SQL NULL: -1 for a missing id and the literal ``null`` for
a missing string. A row may populate the fields of several action types but is assigned only one,
in order of precedence: click, order, payment.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.text import list_entries

MISSING_ID = -1
MISSING_TEXT = "null"
MISSING_SESSION_IDS = ("", MISSING_TEXT)

CLICK, ORDER, PAY = "click", "order", "pay"
ACTION_TYPES = (CLICK, ORDER, PAY)
ACTION_COUNT_COLUMNS = tuple(f"{action_type}_count" for action_type in ACTION_TYPES)


def is_click() -> Column:
    """Return whether the row has a clicked category id."""
    return F.col("click_category_id") != MISSING_ID


def is_product_click() -> Column:
    """Return whether the row is a click with a product id."""
    return is_click() & (F.col("click_product_id") != MISSING_ID)


def is_order() -> Column:
    """Return whether the row has order category ids and is not a click."""
    return ~is_click() & (F.col("order_category_ids") != MISSING_TEXT)


def is_payment() -> Column:
    """Return whether the row has payment category ids and is neither a click nor an order."""
    return (
        ~is_click()
        & (F.col("order_category_ids") == MISSING_TEXT)
        & (F.col("pay_category_ids") != MISSING_TEXT)
    )


def is_search() -> Column:
    """Return whether the row has a search keyword, excluding clicks, which only repeat it."""
    return ~is_click() & (F.col("search_keyword") != MISSING_TEXT)


def is_missing_session_id() -> Column:
    """Return whether the session id is a lost-cookie placeholder shared by unrelated visitors."""
    return F.col("session_id").isin(*MISSING_SESSION_IDS)


def get_action_type() -> Column:
    """Return ``click``, ``order`` or ``pay``, or null for any other row."""
    return F.when(is_click(), CLICK).when(is_order(), ORDER).when(is_payment(), PAY)


def extract_category_ids() -> Column:
    """Return the row's category ids as a string array, or null if it has no action type."""
    return (
        F.when(is_click(), F.array(F.col("click_category_id").cast("string")))
        .when(is_order(), list_entries(F.col("order_category_ids")))
        .when(is_payment(), list_entries(F.col("pay_category_ids")))
    )


def extract_product_ids() -> Column:
    """Return the row's product ids as a string array, or null if they are missing."""
    order_product_ids = F.col("order_product_ids")
    pay_product_ids = F.col("pay_product_ids")
    return (
        F.when(is_product_click(), F.array(F.col("click_product_id").cast("string")))
        .when(
            is_order() & (order_product_ids != MISSING_TEXT),
            list_entries(order_product_ids),
        )
        .when(
            is_payment() & (pay_product_ids != MISSING_TEXT),
            list_entries(pay_product_ids),
        )
    )


def count_by_action_type(action_type: Column) -> list[Column]:
    """Return aggregate expressions for ``click_count``, ``order_count`` and ``pay_count``."""
    return [
        F.count_if(action_type == name).alias(f"{name}_count") for name in ACTION_TYPES
    ]


def sum_action_counts() -> list[Column]:
    """Return aggregate expressions that sum the columns from :func:`count_by_action_type`."""
    return [F.sum(name).alias(name) for name in ACTION_COUNT_COLUMNS]
