"""Helpers for building small test inputs and comparing results."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.sources.schema import ACTION_COLUMNS, ACTION_SCHEMA

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
}


def time_at(seconds):
    """The log time that many seconds after 2025-06-01 00:00:00."""
    return str(datetime(2025, 6, 1) + timedelta(seconds=seconds))


def make_action(session="s", page=1, time=0, **overrides):
    """Build an action record: a plain page view with ``overrides`` applied."""
    time = time_at(time) if isinstance(time, int) else time
    values = (
        time[:10],
        1,
        session,
        page,
        time,
        "null",
        -1,
        -1,
        "null",
        "null",
        "null",
        "null",
        1,
    )
    return dict(zip(ACTION_COLUMNS, values)) | overrides


def make_session(session, pages, start=0, step=1, **overrides):
    """Build the actions of a session that views ``pages`` in order."""
    return [
        make_action(session, page, start + i * step, **overrides)
        for i, page in enumerate(pages)
    ]


def log_line(row):
    return "_".join(str(row[name]) for name in ACTION_COLUMNS)


def make_arrow_table(rows, schema=ACTION_SCHEMA):
    fields = dict(column_ddl.split() for column_ddl in schema.split(","))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema=ACTION_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(data_dir, name, rows, schema=ACTION_SCHEMA):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), f"{data_dir}/{name}.parquet")


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).fetchall()


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def sorted_rows(rows):
    """Convert a DataFrame or iterable of rows to tuples sorted by their non-float values."""
    rows = _to_tuples(rows.collect() if hasattr(rows, "collect") else list(rows))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-11)
            if isinstance(value, float)
            else value
        )

    assert sorted_rows(actual) == [
        tuple(map(approx_if_float, row)) for row in sorted_rows(expected)
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def area_under_roc(labels, scores):
    labels = pd.Series(labels, dtype=bool)
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
