"""Registry of named queries over a directory of shop tables.

Each query is a function of ``(spark, data_dir)`` that reads its tables and calls the library.
Additional parameters default to the shop's standard values. Where plain SQL can express the result
for those defaults, reference SQL in DuckDB's dialect is defined next to the query as
``<NAME>_SQL``. Queries that write data use scratch storage.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    categories,
    conversion,
    estimates,
    live,
    pages,
    patterns,
    products,
    raw_log,
    upkeep,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    raw_log,
    categories,
    conversion,
    pages,
    products,
    visitors,
    patterns,
    estimates,
    upkeep,
    live,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for the query ``name``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
