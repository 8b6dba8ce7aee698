"""Task size tests for ``frequent_page_paths`` on a large log."""

from shoptrail.operators.sequences import frequent_page_paths
from tests.costs import assert_small_tasks, make_large_log


def test_path_counting_has_bounded_task_size(spark):
    log_df = make_large_log(spark)
    assert_small_tasks(spark, lambda: frequent_page_paths(log_df).collect())
