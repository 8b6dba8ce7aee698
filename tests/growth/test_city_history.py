"""Shuffle volume tests for applying a delivery to the city history."""

from pyspark.sql import functions as F

from shoptrail.jobs.city_history import CityHistory
from tests.costs import LOG_ROWS, make_large_log, count_shuffled_rows
from tests.helpers import make_action, assert_rows_equal, time_at, make_df


def test_unsplit_period_is_not_reshuffled(spark, tmp_path):
    history = CityHistory(spark, str(tmp_path))
    end = 10 * LOG_ROWS
    history.apply(
        make_large_log(spark).withColumn("user_id", F.lit(1).cast("bigint")), 0
    )
    late_df = make_df(spark, [make_action(time=15), make_action(time=end, city_id=2)])
    assert (
        0 < count_shuffled_rows(spark, lambda: history.apply(late_df, 1)) < LOG_ROWS / 4
    )
    expected = [
        (1, 1, 1, time_at(0), time_at(end - 10), time_at(end)),
        (1, 2, 2, time_at(end), time_at(end), None),
    ]
    assert_rows_equal(history.current(), expected)
