"""Task size tests for ``build_traffic_cube`` on a large log."""

from shoptrail.operators.areas import build_traffic_cube
from tests.costs import assert_small_tasks, make_large_log
from tests.helpers import make_df


def test_cube_aggregation_has_bounded_task_size(spark):
    log_df = make_large_log(spark)
    cities_df = make_df(spark, [(1, "north")], "city_id BIGINT, area STRING")
    assert_small_tasks(spark, lambda: build_traffic_cube(log_df, cities_df).collect())
