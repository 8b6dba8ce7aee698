"""Shuffle volume tests for finding the actions adjacent to late-arriving ones."""

from shoptrail.operators.moves import MOVE_COLUMNS
from shoptrail.operators.restatement import get_surrounding_actions
from tests.costs import LOG_ROWS, make_large_log, count_shuffled_rows
from tests.helpers import make_action, assert_rows_equal, make_df


def test_unaffected_sessions_are_not_shuffled(spark):
    log_df = make_large_log(spark)
    late_df = make_df(spark, [make_action("0", time=15)])
    expected = log_df.filter("session_id = '0'").select(*MOVE_COLUMNS).collect()
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: assert_rows_equal(get_surrounding_actions(log_df, late_df), expected),
    )
    assert 0 < shuffled_rows < LOG_ROWS / 4
