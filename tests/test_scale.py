"""Test physical plan properties that matter on a large, skewed log."""

import re

import pytest
from pyspark.sql import functions as F

from shoptrail.jobs.report import analyse_log
from shoptrail.operators.areas import count_visitor_actions_by_cell
from shoptrail.operators.moves import build_page_moves
from shoptrail.plans.hot_keys import HOT_KEY_ROWS
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranges import RANGE, range_partition_and_sort
from shoptrail.queries import QUERIES
from shoptrail.sources.action_table import ActionTable
from shoptrail.storage.days import LOG_DAY, log_day, day_partition_filter
from shoptrail.storage.scratch import ScratchFolder
from shoptrail.storage.tables import VersionedTable
from tests.helpers import (
    make_action,
    assert_rows_equal,
    make_df,
    log_line,
    settings,
    make_session,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_balanced_tasks(rows_per_task, total):
    row_counts = dict(rows_per_task.collect()).values()
    assert sum(row_counts) == total and max(row_counts) < 0.35 * total


@pytest.fixture
def query_plan(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_executed_plan(QUERIES[name](spark, small_tables))


def test_category_counts_use_one_column_pruned_scan_and_one_shuffle(query_plan):
    plan = query_plan("category_counts")
    [columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert columns.count(",") == 2 and plan.count("Exchange") == 1


def test_category_filter_is_pushed_down_to_scan(query_plan):
    plan = query_plan("single_category_top_sessions")
    assert "EqualTo(click_category_id,3)" in plan and "TakeOrderedAndProject" in plan


def test_top_n_limit_is_applied_before_shuffle(query_plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", query_plan("category_top_sessions_nested")
    )


def test_top_category_clicks_use_broadcast_join_without_shuffling_log(query_plan):
    plan = query_plan("top_category_clicks")
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)
    assert plan.count("Exchange hashpartitioning") == 1


def test_conversion_shuffles_non_hot_sessions_once(query_plan):
    plan = query_plan("target_flow_counts")
    assert plan.count("FileScan") == 1 and "Python" not in plan
    assert (
        plan.count("Exchange hashpartitioning(session_id") == 1
        and plan.count("Exchange") == 2
    )


def test_transition_session_counts_reuse_session_partitioning(query_plan):
    assert (
        query_plan("page_transition_matrix").count(
            "Exchange hashpartitioning(session_id"
        )
        == 1
    )


@pytest.mark.parametrize(
    "last_second", [20_000, 0], ids=["running clock", "stuck clock"]
)
def test_hot_session_sort_is_balanced_even_with_duplicate_rows(spark, last_second):
    epoch_seconds = F.least(F.col("id"), F.lit(last_second))
    crawler_df = spark.range(0, 120_000, 1, 16).select(
        F.lit("crawler").alias("session_id"),
        F.timestamp_seconds(epoch_seconds).cast("string").alias("action_time"),
        F.lit(1).alias("page_id"),
    )
    rows_per_range = (
        range_partition_and_sort(crawler_df, crawler_df.columns, tasks=4)
        .groupBy(RANGE)
        .count()
    )
    assert_balanced_tasks(rows_per_range, 120_000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        moves_per_task = (
            build_page_moves(crawler_df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("next_page_id"))
        )
        assert_balanced_tasks(moves_per_task, 119_999)


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark):
    df = spark.range(0, 60_000, 1, 8).withColumn("key", F.greatest("id", F.lit(58_000)))
    totals = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert len(totals.collect()) == 2000
        assert "skew=true" in get_executed_plan(totals)


def test_day_filter_prunes_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), f"page_id BIGINT, {LOG_DAY} STRING", [LOG_DAY]
    )
    actions = make_df(spark, make_session("s", [1, 2], step=86400)).select(
        "page_id", log_day()
    )
    table.publish(0, actions)
    for pruned_file in tmp_path.glob("*/log_day=2025-06-02/*.parquet"):
        pruned_file.write_text("made unreadable for the test")
    partition_filter = day_partition_filter(
        actions.filter("page_id = 1").select(LOG_DAY)
    )
    assert [
        row.page_id for row in table.history().filter(partition_filter).collect()
    ] == [1]


def test_session_shared_by_many_users_yields_one_row_per_cell(spark):
    action_cols = {
        name: F.lit(value) for name, value in make_action("", city_id=2**40).items()
    }
    shared_session_df = spark.range(100_000).withColumns(
        action_cols | {"user_id": F.col("id")}
    )
    cells = count_visitor_actions_by_cell(
        shared_session_df, make_df(spark, [], "city_id BIGINT, area STRING")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_balanced_tasks(cells.groupBy(F.spark_partition_id()).count(), 100_001)


def test_hll_sketches_are_not_shuffled_after_join(query_plan):
    post_join_plan, _, _ = query_plan("category_audience_overlap_approx").partition(
        "Join"
    )
    assert "hll_union" in post_join_plan and "Exchange" not in post_join_plan


def test_hot_session_requires_three_log_scans(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = make_df(
        spark, make_session("crawler", [1, 2] * 50) + make_session("person", [1, 2])
    )
    with settings(spark, {HOT_KEY_ROWS: 20}):
        assert (
            len(
                build_page_moves(df.mapInArrow(count_scanned_rows, df.schema)).collect()
            )
            == 102
        )
    assert rows_scanned.value == 3 * 102


def test_top_categories_are_counted_without_materializing_log(spark, tmp_path):
    rows = make_session("s", [1] * 500, click_category_id=4)
    (tmp_path / "log").write_text("\n".join(map(log_line, rows)))
    with ScratchFolder(spark) as scratch:
        report = analyse_log(spark, str(tmp_path), analyses=["categories"])
        assert (
            spark.read.parquet(scratch.location, recursiveFileLookup=True).count() == 1
        )
        assert_rows_equal(report.results["categories"], [(1, "4", 500, 0, 0)])


def test_load_writes_one_file_per_day_regardless_of_row_order(spark, tmp_path):
    df = make_df(spark, make_session("s", [1] * 72, step=3600)).repartition(8)
    ActionTable(spark, str(tmp_path)).load_actions(df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
