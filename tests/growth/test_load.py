"""Shuffle and sort cost tests for loading a large log into the action table."""

from pyspark.sql import functions as F

from shoptrail.sources.action_table import ActionTable
from shoptrail.storage.scratch import materialize
from tests.costs import LOG_ROWS, make_large_log, collect_stage_metrics
from tests.helpers import make_action, make_df


def test_load_shuffles_only_fragmented_days_and_does_not_sort(spark, tmp_path):
    log_df = make_large_log(spark)
    table = ActionTable(spark, str(tmp_path))
    dense_df = materialize(
        log_df.union(log_df.withColumn("user_id", -F.col("user_id"))).coalesce(1)
    )
    # The invalid timestamps are synthetic test data.
    outliers = [
        make_action(action_time=ts) for ts in ("", None, "2000-01-01 00:00:00")
    ] * 8
    input_df = dense_df.union(make_df(spark, outliers).repartition(4))
    stages = collect_stage_metrics(spark, lambda: table.load_actions(input_df), {})
    assert (
        len(outliers)
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < LOG_ROWS / 100
    )
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]
    assert len(list(tmp_path.rglob("*.parquet"))) == 5

    stored_df = table.actions().select(input_df.columns)
    assert (
        stored_df.count() == input_df.count()
        and input_df.exceptAll(stored_df).isEmpty()
    )
