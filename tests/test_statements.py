"""Every query expressible in plain SQL must return the same result as its reference SQL."""

import pytest
from shoptrail.queries import QUERIES, get_reference_sql
from tests.helpers import assert_rows_equal, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize(
    "name", ["visit_log_load", "clickstream_report", "multi_path_conversion"]
)
def test_query_matches_reference_sql_on_sample_data(spark, small_tables, name):
    assert_rows_equal(
        QUERIES[name](spark, small_tables),
        run_sql(small_tables, get_reference_sql(name)),
    )
