"""Task size of ``get_top_routes_to_order`` on a large log."""

from shoptrail.operators.funnels import get_top_routes_to_order
from tests.costs import assert_small_tasks, make_large_log


def test_top_routes_to_order_has_bounded_task_size(spark):
    log_df = make_large_log(spark)
    assert_small_tasks(spark, lambda: get_top_routes_to_order(log_df).collect())
