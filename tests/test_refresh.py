"""Incrementally refreshed results must match a full recompute from the log."""

import pyarrow.parquet as pq
import pytest

from shoptrail.jobs.refresh import refresh_results
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.categories import CATEGORY_COUNTS_SQL
from shoptrail.sources.action_table import ActionTable
from tests.helpers import make_action, assert_rows_equal, make_df, run_sql


def test_incremental_refresh_matches_full_recompute(spark, odd_tables, tmp_path):
    rows = pq.read_table(f"{odd_tables}/visit_actions.parquet").to_pylist()
    late_rows = [row for row in rows[:300] if rows.count(row) == 1]
    on_time_rows = [row for row in rows if row not in late_rows]
    table = ActionTable(spark, str(tmp_path / "actions"))
    output_path = str(tmp_path / "results")

    table.load_actions(make_df(spark, on_time_rows[:600]), 1)
    table.merge(make_df(spark, late_rows + on_time_rows[:50]), 2)
    refresh_results(spark, table, output_path)
    table.load_actions(make_df(spark, on_time_rows[600:]), 3)
    results = refresh_results(spark, table, output_path)

    counts = results["categories"].drop("last_delivery_no")
    assert_rows_equal(counts, run_sql(odd_tables, CATEGORY_COUNTS_SQL))
    assert_rows_equal(
        results["conversion"], run_sql(odd_tables, sql.conversion("visit_actions"))
    )
    daily_counts_sql = (
        f"SELECT action_time[:10], count(*) FROM {sql.TIMED_ACTIONS} GROUP BY 1"
    )
    assert_rows_equal(
        results["users"].select("day", "action_count"),
        run_sql(odd_tables, daily_counts_sql),
    )


def test_refresh_rejects_load_and_delivery_with_same_number(spark, tmp_path):
    table = ActionTable(spark, str(tmp_path / "actions"))
    table.load_actions(make_df(spark, [make_action(page=1)]), 1)
    table.merge(make_df(spark, [make_action(page=2)]), 1)
    with pytest.raises(ValueError, match="share a number"):
        refresh_results(spark, table, str(tmp_path / "results"))
