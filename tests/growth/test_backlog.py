"""Shuffle volume tests for merging a backlog of deliveries."""

from pyspark.sql import functions as F

from shoptrail.sources.action_table import ActionTable
from tests.costs import LOG_ROWS, make_large_log, count_shuffled_rows
from tests.helpers import make_action, make_df


def test_merge_backlog_does_not_shuffle_existing_partitions(spark, tmp_path):
    log_df = make_large_log(spark)
    table = ActionTable(spark, str(tmp_path))
    table.load_actions(log_df)
    delivery_df = log_df.filter("user_id % 400 = 0").union(
        make_df(spark, [make_action("late")])
    )
    backlog_df = delivery_df.withColumn("delivery_no", F.lit(1))
    assert (
        0
        < count_shuffled_rows(spark, lambda: table.merge_backlog(backlog_df))
        < LOG_ROWS / 4
    )
    assert table.actions().count() == LOG_ROWS + 1
