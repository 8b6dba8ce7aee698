"""Scan and shuffle volume tests for streaming deduplication."""

from shoptrail.sources.streams import watch_actions
from shoptrail.streaming.ingest import DistinctActions
from tests.costs import (
    LOG_ROWS,
    make_large_log,
    count_shuffled_rows,
    collect_stage_metrics,
)


def test_unique_actions_are_shuffled_only_for_date_partitioning(spark, tmp_path):
    log_df = make_large_log(spark)
    input_dir = str(tmp_path / "inbox")
    log_df.union(log_df.filter("user_id < 10")).write.parquet(input_dir)
    job = DistinctActions(spark, str(tmp_path / "job"))
    shuffled_rows = count_shuffled_rows(
        spark, lambda: job.catch_up(watch_actions(spark, input_dir))
    )
    # Each action also shuffles one digest row to the state store.
    assert LOG_ROWS <= shuffled_rows < 2.3 * LOG_ROWS
    assert job.result().count() == job.result().distinct().count() == LOG_ROWS


def test_totals_are_scanned_separately_only_for_bloom_filter(spark, tmp_path):
    log_df = make_large_log(spark)
    input_dir = str(tmp_path / "inbox")
    log_df.union(log_df.filter("user_id < 10")).write.parquet(input_dir)
    job = DistinctActions(spark, str(tmp_path / "job"))
    stages = collect_stage_metrics(
        spark, lambda: job.catch_up(watch_actions(spark, input_dir)), {}
    )
    assert sum(0 < stage.inputRecords() < LOG_ROWS for stage in stages) == 1
