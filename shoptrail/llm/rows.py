"""Helpers for joining results computed on narrow projections back to their source documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count to broadcast: tens of megabytes for a table with a few numeric columns.
BROADCAST_ROWS = 500_000


def build_row_key(*content_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, tolerating null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(*content_cols).alias("content"))


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same name."""
    temp_name = get_unique_column_name(rows, "result")
    with_struct = rows.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint that a narrow, materialized lookup table should be the build side of a join.

    Triggers a count. Up to ``BROADCAST_ROWS`` rows, the table is broadcast to avoid shuffling the
    text side. Larger tables use a shuffle hash join, which shuffles both sides but avoids a sort.
    """
    return lookup.hint(
        "broadcast" if lookup.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, defaults: Mapping[str, Column]
) -> DataFrame:
    """Left join the materialized ``results`` to ``docs`` on ``key``.

    ``defaults`` maps each column to add to its fallback value for unmatched documents.
    """
    temp_name = get_unique_column_name(docs, "found")
    result_col = F.col(temp_name)
    lookup = with_lookup_join_hint(results.select(F.struct("*").alias(temp_name)))
    values = {
        column: F.coalesce(result_col[column], default)
        for column, default in defaults.items()
    }
    return (
        docs.join(lookup, key == result_col["key"], "left")
        .withColumns(values)
        .drop(temp_name)
    )
