"""Streaming results must match batch results regardless of micro-batch boundaries or crashes."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from shoptrail.operators.page_path import PagePath
from shoptrail.queries import live
from shoptrail.sources.streams import watch_actions, watch_log_files
from shoptrail.storage.folder import Folder
from shoptrail.storage.tables import VersionedTable
from shoptrail.streaming.alerts import RobotAlerts, UnpaidOrders
from shoptrail.streaming.boards import (
    CategoryLeaderboard,
    SessionLeaderboard,
    SlidingCategoryLeaderboard,
)
from shoptrail.streaming.conversion import LiveConversion
from shoptrail.streaming.ingest import DistinctActions, LogIngest
from shoptrail.streaming.visits import UserVisits
from tests.helpers import (
    make_action,
    assert_rows_equal,
    time_at,
    log_line,
    run_sql,
    settings,
    make_session,
    write_table,
)

DAY = 86400


def crash_after_first_write(monkeypatch, job, stream):
    """Crash the job after its first table write, before Spark commits the micro-batch."""
    original_publish = VersionedTable.publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "publish", publish_and_fail)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up(stream)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes actions to the source directory and returns its stream."""

    def write_batch(rows):
        input_dir = tmp_path / "inbox"
        write_table(input_dir, f"part{len(list(input_dir.glob('*')))}", rows)
        return watch_actions(spark, str(input_dir))

    return write_batch


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(
            CategoryLeaderboard, live.STREAM_CATEGORY_TOP10_SQL, id="categories"
        ),
        pytest.param(
            SessionLeaderboard, live.STREAM_CATEGORY_TOP_SESSIONS_SQL, id="sessions"
        ),
        pytest.param(
            SlidingCategoryLeaderboard,
            live.STREAM_SLIDING_HOT_CATEGORIES_SQL,
            id="sliding",
        ),
        pytest.param(LiveConversion, live.STREAM_PAGE_CONVERSION_SQL, id="conversion"),
        pytest.param(UserVisits, live.STREAM_USER_VISITS_SQL, id="visits"),
        pytest.param(UnpaidOrders, live.STREAM_UNPAID_ORDERS_SQL, id="unpaid"),
        pytest.param(RobotAlerts, live.STREAM_ROBOT_ALERTS_SQL, id="robots"),
        pytest.param(
            DistinctActions, "SELECT DISTINCT * FROM visit_actions", id="distinct"
        ),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, odd_tables, tmp_path, monkeypatch, deliver, job_type, statement
):
    rows = pq.read_table(f"{odd_tables}/visit_actions.parquet").to_pylist()
    random.Random(1).shuffle(rows)

    def create_job():
        return job_type(spark, str(tmp_path / "job"))

    create_job().catch_up(deliver(rows[200:]))
    stream = deliver(rows[:200])
    crash_after_first_write(monkeypatch, create_job(), stream)
    assert_rows_equal(create_job().catch_up(stream), run_sql(odd_tables, statement))


def test_log_ingest_is_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    input_dir, row = tmp_path / "inbox", make_action()
    input_dir.mkdir()
    # The middle line of each file is deliberately malformed.
    for name in ("a.log", "b.log"):
        (input_dir / name).write_text(f"{log_line(row)}\nbroken\n{log_line(row)}\n")
    job = LogIngest(spark, str(tmp_path / "job"))
    file_per_batch_stream = watch_log_files(spark, str(input_dir), batch_bytes=1)

    crash_after_first_write(monkeypatch, job, file_per_batch_stream)
    assert job.result().count() == 2
    expected = [(name, *row.values()) for name in ("a.log", "b.log")] * 2
    assert_rows_equal(job.catch_up(file_per_batch_stream), expected)
    quarantined_df = job.table.quarantine().select("log_file", "line")
    assert_rows_equal(quarantined_df, [("a.log", "broken"), ("b.log", "broken")])


def test_deduplication_distinguishes_nulls_and_blanks(spark, tmp_path, deliver):
    # Synthetic near-duplicates, including a row that is null in every field.
    rows = [
        make_action(search_keyword=keyword)
        for keyword in (None, "", " ", "null", "NULL")
    ]
    rows += [
        make_action(user_id=None),
        make_action(city_id=None),
        dict.fromkeys(make_action()),
    ]
    rows += [make_action(order_category_ids=None), make_action(order_product_ids=None)]
    job = DistinctActions(spark, str(tmp_path / "job"))
    assert job.catch_up(deliver([])).isEmpty()
    job.catch_up(deliver(rows[::2] + rows[:3]))
    assert_rows_equal(job.catch_up(deliver(rows + rows[5:8])), rows)


def test_reads_new_file_with_old_modification_time(spark, tmp_path, deliver):
    job = CategoryLeaderboard(spark, str(tmp_path / "job"))
    job.catch_up(deliver([make_action(click_category_id=1)]))
    stream = deliver([make_action(click_category_id=1)])
    os.utime(tmp_path / "inbox" / "part1.parquet", (DAY, DAY))
    assert_rows_equal(job.catch_up(stream), [(1, "1", 2, 0, 0)])


def test_resume_requires_same_job_type_and_parameters(spark, tmp_path):
    for _ in range(2):
        CategoryLeaderboard(spark, str(tmp_path), n=3)
    for job_type, n in [(CategoryLeaderboard, 10), (SessionLeaderboard, 3)]:
        with pytest.raises(ValueError, match="use a new folder"):
            job_type(spark, str(tmp_path), n)


def test_late_action_retracts_multi_day_page_transition(spark, tmp_path, deliver):
    job = LiveConversion(spark, str(tmp_path / "job"))
    initial_rows = make_session("a", [9, 1, 2, 9], step=5 * DAY) + [
        make_action("b", 1, ""),
        make_action("b", 3, 9 * DAY),
    ]
    assert_rows_equal(
        job.catch_up(deliver(initial_rows)).select("flow", "flow_count"), [("1->2", 1)]
    )
    late_rows = [
        make_action("a", 9, 7 * DAY),
        make_action("b", 2, 3 * DAY),
        make_action("b", 4, "null"),
    ]
    result = job.catch_up(deliver(late_rows)).select("flow", "flow_count")
    assert_rows_equal(result, [("1->2", 1), ("2->3", 1), ("3->4", 1)])


def test_late_action_merges_two_visits_across_midnight(spark, tmp_path, deliver):
    job = UserVisits(spark, str(tmp_path / "job"))
    assert (
        job.catch_up(deliver(make_session("s", [1, 1], DAY - 1801, step=3600))).count()
        == 2
    )
    result = job.catch_up(deliver([make_action(time=DAY - 1, click_category_id=1)]))
    assert_rows_equal(result, [(1, time_at(DAY - 1801), time_at(DAY + 1799), 3, 1)])


def test_visits_of_any_length_extend_and_merge_across_batches(spark, tmp_path):
    rng = random.Random(1)
    batches = [[] for _ in range(4)]
    for user_id in range(60):
        offset_seconds = rng.randrange(DAY)
        for _ in range(12):
            # Each action sequence arrives in one batch. It may span days or overlap the previous one.
            offset_seconds += rng.choice([-DAY, 0, 1800, 1800, 1801])
            num_steps = rng.choice([0, 1, 11, 12, 13, 100])
            fields = dict(user_id=user_id, click_category_id=rng.choice([-1, 1]))
            rng.choice(batches).extend(
                make_session("s", [1] * (num_steps + 1), offset_seconds, 1800, **fields)
            )
            offset_seconds += num_steps * 1800
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path / "inbox", f"part{batch_id}", rows)
    write_table(
        tmp_path / "all", "visit_actions", [row for rows in batches for row in rows]
    )

    stream = watch_actions(spark, str(tmp_path / "inbox"), batch_bytes=1)
    result = UserVisits(spark, str(tmp_path / "job")).catch_up(stream)
    assert_rows_equal(result, run_sql(tmp_path / "all", live.STREAM_USER_VISITS_SQL))


def test_visits_count_duplicates_and_skip_invalid_timestamps(spark, tmp_path, deliver):
    job = UserVisits(spark, str(tmp_path / "job"))
    # Synthetic timestamps: invalid values first, then valid boundary values.
    invalid_rows = [
        make_action(action_time=ts) for ts in (None, "", "2025-06-01 25:00:00")
    ]
    assert job.catch_up(deliver(invalid_rows)).isEmpty()
    user_id = 2**63 - 1
    timestamps = ["0001-01-01 00:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"]
    result = job.catch_up(
        deliver([make_action(time=ts, user_id=user_id) for ts in timestamps] * 2)
    )
    assert_rows_equal(result, [(user_id, ts, ts, 2, 0) for ts in timestamps])


@pytest.mark.parametrize("field", ["user_id", "click_category_id"])
def test_visits_fail_on_null_id(spark, tmp_path, deliver, field):
    stream = deliver([make_action(), make_action(**{field: None})])
    with pytest.raises(PySparkException):
        UserVisits(spark, str(tmp_path / "job")).catch_up(stream).collect()


def test_late_payment_retracts_previous_day_unpaid_order(spark, tmp_path, deliver):
    def make_order(session_id):
        return make_action(
            session_id, 5, DAY - 1, order_category_ids="1", order_product_ids="8"
        )

    def make_payment(session_id, delay_seconds):
        return make_action(
            session_id,
            7,
            DAY - 1 + delay_seconds,
            pay_category_ids="1",
            pay_product_ids="8",
        )

    job = UnpaidOrders(spark, str(tmp_path / "job"))
    assert (
        job.catch_up(
            deliver([make_order("a"), make_order("b"), make_payment("c", 1800)])
        ).count()
        == 2
    )
    result = job.catch_up(
        deliver([make_payment("a", 1800), make_payment("b", 1801), make_order("c")])
    )
    assert_rows_equal(result, [("b", 1, time_at(DAY - 1), "8")])


def test_path_with_self_transition_counts_duplicates(spark, tmp_path, deliver):
    job = LiveConversion(spark, str(tmp_path / "job"), PagePath.parse("1,1,2"))
    job.catch_up(deliver(make_session("s", [1, 2], step=DAY) * 2))
    result = job.catch_up(deliver(make_session("s", [1, 1], step=5)))
    assert_rows_equal(
        result.select("flow", "flow_count", "page_count"),
        [("1->1", 3, 4), ("1->2", 1, 4)],
    )


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(LiveConversion, live.STREAM_PAGE_CONVERSION_SQL, id="conversion"),
        pytest.param(UserVisits, live.STREAM_USER_VISITS_SQL, id="visits"),
        pytest.param(UnpaidOrders, live.STREAM_UNPAID_ORDERS_SQL, id="unpaid"),
        pytest.param(
            DistinctActions, "SELECT DISTINCT * FROM visit_actions", id="distinct"
        ),
    ],
)
def test_batch_cost_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_type, statement
):
    def make_batch(batch_id):
        order_fields = dict(order_category_ids="1", order_product_ids="8")
        payment_fields = dict(pay_category_ids="1", pay_product_ids="8")
        rows = make_session("crawler", [1, 2, 3], batch_id * DAY, **order_fields)
        late_rows = make_session(
            "crawler", [4], batch_id // 2 * DAY + 1, **payment_fields
        )
        return [
            *rows,
            *late_rows,
            make_action("crawler", batch_id % 3, "null"),
            make_action(str(batch_id), 1, ""),
        ]

    for batch_id in range(20):
        write_table(tmp_path / "inbox", f"part{batch_id}", make_batch(batch_id))
        os.utime(
            tmp_path / "inbox" / f"part{batch_id}.parquet",
            (DAY + batch_id, DAY + batch_id),
        )
    write_table(
        tmp_path / "all",
        "visit_actions",
        [row for n in range(20) for row in make_batch(n)],
    )

    # Stored history is only accessed through directory listings and table version reads.
    accessed = []
    original_read = VersionedTable.read
    original_names = Folder.names
    job = job_type(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        patch.setattr(
            VersionedTable,
            "read",
            lambda t, v: accessed.extend(v) or original_read(t, v),
        )
        patch.setattr(
            Folder,
            "names",
            lambda f: accessed.extend(original_names(f)) or original_names(f),
        )
        query = job.start(watch_actions(spark, str(tmp_path / "inbox"), batch_bytes=1))
        query.awaitTermination()

    state_updates = [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ]
    assert (
        len(state_updates) == 20
        and max(state_updates[10:]) <= max(state_updates[:10])
        and len(accessed) < 20
    )
    assert_rows_equal(job.result(), run_sql(tmp_path / "all", statement))
