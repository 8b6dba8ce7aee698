"""Task size of ``build_transition_matrix`` on a large log."""

from shoptrail.operators.moves import build_transition_matrix
from tests.costs import assert_small_tasks, make_large_log


def test_transition_matrix_has_bounded_task_size(spark):
    log_df = make_large_log(spark)
    assert_small_tasks(spark, lambda: build_transition_matrix(log_df).collect())
