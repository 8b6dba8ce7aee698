"""Task size of ``summarize_sessions`` on a large log."""

from shoptrail.operators.sessions import summarize_sessions
from tests.costs import assert_small_tasks, make_large_log


def test_summarize_sessions_has_bounded_task_size(spark):
    log_df = make_large_log(spark)
    assert_small_tasks(spark, lambda: summarize_sessions(log_df).collect())
