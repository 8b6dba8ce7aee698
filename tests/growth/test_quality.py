"""Task size tests for ``compute_daily_quality_metrics`` on a large log."""

from shoptrail.operators.quality import compute_daily_quality_metrics
from tests.costs import assert_small_tasks, make_large_log


def test_duplicate_detection_has_bounded_task_size(spark):
    log_df = make_large_log(spark)
    assert_small_tasks(spark, lambda: compute_daily_quality_metrics(log_df).collect())
