"""Scalability of the streaming visits job with user count and history length."""

from shoptrail.functions.times import DAY
from shoptrail.sources.streams import watch_actions
from shoptrail.streaming.visits import UserVisits
from tests.helpers import assert_rows_equal, time_at, make_session, write_table


def test_state_operator_avoids_per_user_python_calls(spark, tmp_path):
    write_table(tmp_path / "inbox", "part", make_session("s", [1, 2]))
    job = UserVisits(spark, str(tmp_path / "job"))
    query = job.start(watch_actions(spark, str(tmp_path / "inbox")))
    query.awaitTermination()
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]


def test_long_running_visit_has_constant_cost_per_batch(spark, tmp_path):
    change_counts = []

    class CountingVisits(UserVisits):
        def store(self, changes_df, batch_id):
            change_counts.append(changes_df.count())
            super().store(changes_df, batch_id)

    job = CountingVisits(spark, str(tmp_path / "job"))
    for day in range(4):
        write_table(
            tmp_path / "inbox",
            f"part{day}",
            make_session("crawler", [1] * 48, day * DAY, 1800),
        )
        job.catch_up(watch_actions(spark, str(tmp_path / "inbox")))
    assert change_counts == [1, 2, 2, 2]
    assert_rows_equal(
        job.result(), [(1, time_at(0), time_at(4 * DAY - 1800), 4 * 48, 0)]
    )
