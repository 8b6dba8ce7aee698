"""Readers for the shop's Parquet tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.action_table import ActionTable
from shoptrail.sources.schema import ACTION_COLUMNS, ACTION_SCHEMA
from shoptrail.storage.folder import Folder

_SCHEMAS = {
    "visit_actions": ACTION_SCHEMA,
    "late_actions": f"{ACTION_SCHEMA}, delivery_no INT",
    "log_lines": "log_file STRING, line_no BIGINT, line STRING",
    "products": "product_id BIGINT, category_id BIGINT, product_name STRING",
    "categories": "category_id BIGINT, parent_id BIGINT, category_name STRING",
    "cities": "city_id BIGINT, city_name STRING, area STRING",
    "page_paths": "path_id BIGINT, path_name STRING, page_list STRING",
}


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action table in the ``actions`` directory, falling back to ``visit_actions``."""
    table_dir = Folder(spark, f"{data_dir}/actions")
    if table_dir.exists():
        return ActionTable(spark, table_dir.location).actions().select(*ACTION_COLUMNS)
    return read_table(spark, data_dir, "visit_actions")
