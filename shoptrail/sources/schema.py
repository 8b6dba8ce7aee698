"""Schema of the action log."""

FIELD_SEPARATOR = "_"

# Action field names and SQL types, in the order they appear in a log line.
ACTION_FIELDS = {
    "date": "STRING",
    "user_id": "BIGINT",
    "session_id": "STRING",
    "page_id": "BIGINT",
    "action_time": "STRING",
    "search_keyword": "STRING",
    "click_category_id": "BIGINT",
    "click_product_id": "BIGINT",
    "order_category_ids": "STRING",
    "order_product_ids": "STRING",
    "pay_category_ids": "STRING",
    "pay_product_ids": "STRING",
    "city_id": "BIGINT",
}

ACTION_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in ACTION_FIELDS.items()
)
ACTION_COLUMNS = tuple(ACTION_FIELDS)
NUMBER_COLUMNS = tuple(
    name for name, sql_type in ACTION_FIELDS.items() if sql_type == "BIGINT"
)
