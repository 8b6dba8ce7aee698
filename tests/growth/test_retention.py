"""Task size and shuffle volume of retention expiry on a large log."""

from datetime import date

import pytest

from shoptrail.jobs.retention import RetentionArchive
from tests.costs import (
    LOG_ROWS,
    assert_small_tasks,
    make_large_log,
    count_shuffled_rows,
)


def test_expire_has_bounded_task_size(spark, tmp_path):
    archive = RetentionArchive(spark, str(tmp_path))
    archive.initialize(make_large_log(spark))
    assert_small_tasks(spark, lambda: archive.expire(date(2025, 6, 2)))


@pytest.mark.parametrize("days", [[2], [2, 3]])
def test_expire_shuffles_log_once(spark, tmp_path, days):
    archive = RetentionArchive(spark, str(tmp_path))
    cutoffs = [date(2025, 6, day) for day in days]
    archive.initialize(make_large_log(spark))
    assert (
        LOG_ROWS
        <= count_shuffled_rows(spark, lambda: archive.expire(*cutoffs))
        < 1.4 * LOG_ROWS
    )
