"""Shuffle volume tests for detecting redelivered actions."""

from pyspark.sql import functions as F

from shoptrail.sources.action_table import new_actions
from tests.costs import LOG_ROWS, make_large_log, count_shuffled_rows
from tests.helpers import make_action, assert_rows_equal, make_df


def test_log_is_not_shuffled_when_delivery_cannot_be_broadcast(spark):
    log_df = make_large_log(spark)
    new_row = make_action("late")
    late_df = (
        log_df.filter("user_id < 10")
        .union(make_df(spark, [new_row]))
        .withColumn("delivery_no", F.lit(1))
    )
    expected = [(*new_row.values(), 1)]
    shuffled_rows = count_shuffled_rows(
        spark, lambda: assert_rows_equal(new_actions(late_df, log_df), expected)
    )
    assert 0 < shuffled_rows < LOG_ROWS / 4
