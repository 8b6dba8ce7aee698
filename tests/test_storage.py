"""Test idempotency and crash recovery of persisted tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shoptrail.jobs.city_history import CityHistory
from shoptrail.jobs.deliveries import CategoryCountsTable, ConversionTable
from shoptrail.jobs.retention import RetentionArchive
from shoptrail.jobs.sales import SalesTable
from shoptrail.operators.page_path import CHECKOUT_PATH
from shoptrail.sources.action_table import ActionTable
from shoptrail.sources.schema import ACTION_SCHEMA
from shoptrail.sources.textlog import MalformedLineError
from shoptrail.storage.folder import Folder
from shoptrail.storage.scratch import (
    ScratchFolder,
    IterationState,
    materialize,
    materialize_and_clean_up,
    get_checkpoint_location,
)
from shoptrail.storage.tables import KeyedTable, VersionedTable
from tests.helpers import (
    make_action,
    assert_rows_equal,
    time_at,
    make_df,
    log_line,
    make_session,
)


def test_scratch_cleanup_removes_only_its_checkpoint_subdirectory(spark):
    checkpoint_dir = Path(get_checkpoint_location(spark).removeprefix("file:"))
    with ScratchFolder(spark) as scratch:
        scratch_dir = Path(scratch.location.removeprefix("file:"))
        stored_df = materialize(spark.range(3))
        assert stored_df.count() == 3 and all(
            scratch_dir.name in path for path in stored_df.inputFiles()
        )
        assert scratch_dir.parent == checkpoint_dir
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir.exists() and not scratch_dir.exists()


def test_iteration_keeps_at_most_two_checkpoints_and_retains_only_final_result(
    spark, monkeypatch
):
    original_keep = ScratchFolder.keep
    table_counts = []

    def count_stored_tables():
        return len({file.parent for file in scratch_dir.rglob("*.parquet")})

    def keep_and_count(folder, df):
        stored_df = original_keep(folder, df)
        table_counts.append(count_stored_tables())
        return stored_df

    def iterate():
        state, df = IterationState(), spark.range(1)
        for _ in range(4):
            df = state.keep(df.select((F.col("id") + 1).alias("id")))
        return df

    monkeypatch.setattr(ScratchFolder, "keep", keep_and_count)
    with ScratchFolder(spark) as scratch:
        scratch_dir = Path(scratch.location.removeprefix("file:"))
        assert_rows_equal(materialize_and_clean_up(spark, iterate), [(4,)])
        assert table_counts == [1, 2, 2, 2, 2] and count_stored_tables() == 1


def test_publish_is_atomic_and_writes_each_version_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(SparkRuntimeException):
        table.publish(2, spark.range(8).select(failing_col.alias("id")))
    assert table.versions() == [] and table.latest().isEmpty()

    assert table.publish(2, spark.range(2)) and table.publish(10, spark.range(1))
    assert not table.publish(2, spark.range(5))
    assert_rows_equal(table.latest(), [(0,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0, 2), (1, 2), (0, 10)])


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    schema = "key STRING, value BIGINT"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    updates = [{"a": 1, "b": 1, "c": 1}, {"a": 2, "b": None}, {"b": 3, "c": None}]
    for version, values in enumerate(updates):
        changes = make_df(spark, values.items(), schema)
        table.update(version, changes.withColumn("withdrawn", F.col("value").isNull()))
    assert_rows_equal(table.current(), [("a", 2), ("b", 3)])
    assert not any("changes/version=0" in path for path in table.current().inputFiles())
    assert_rows_equal(table.current(before=1), updates[0].items())


def test_strict_load_writes_nothing_if_any_line_is_malformed(spark, tmp_path):
    table = ActionTable(spark, str(tmp_path))
    # The second line is deliberately malformed.
    rows = [("f", log_line(make_action())), ("f", "cut_off")]
    lines = make_df(spark, rows, "log_file STRING, line STRING")
    with pytest.raises(MalformedLineError):
        table.load_lines(lines, strict=True)
    assert table.actions().isEmpty()

    assert table.load_lines(lines)
    assert_rows_equal(table.actions(), [(*make_action().values(), "f", None)])
    assert_rows_equal(table.quarantine(), [(0, "f", "cut_off", "short", None)])


def test_replayed_delivery_is_deduplicated_regardless_of_delivery_number(
    spark, tmp_path
):
    table = ActionTable(spark, str(tmp_path))
    table.load_actions(make_df(spark, [make_action(page=1)] * 2))
    delivery = make_df(
        spark,
        [make_action(page=1), make_action(page=2), make_action(page=3, time="")] * 2,
    )
    assert [table.merge(delivery, delivery_no) for delivery_no in (4, 4, 5)] == [
        True,
        False,
        True,
    ]
    stored_df = table.actions().select("page_id", "delivery_no")
    assert_rows_equal(stored_df, [(1, None), (1, None), (2, 4), (3, 4)])


def test_backlog_merge_can_be_retried_after_crash(spark, tmp_path, monkeypatch):
    table = ActionTable(spark, str(tmp_path))
    table.load_actions(make_df(spark, [make_action(page=1)]))
    delivery_pages = [(10, 2), (10, 3), (2, 1), (2, 2), (11, 3), (12, 4)]
    rows = [
        make_action(page=page, delivery_no=delivery_no)
        for delivery_no, page in delivery_pages
    ]
    backlog_df = make_df(spark, rows, f"{ACTION_SCHEMA}, delivery_no INT")
    crash_after_first_write(monkeypatch, lambda: table.merge_backlog(backlog_df))
    assert_rows_equal(
        table.actions().select("page_id", "delivery_no"), [(1, None), (2, 2)]
    )
    for _ in range(2):
        table.merge_backlog(backlog_df)
    stored_df = table.actions().select("page_id", "delivery_no")
    assert_rows_equal(stored_df, [(1, None), (2, 2), (3, 10), (4, 12)])


def test_upsert_is_idempotent_and_rejects_out_of_order_delivery(spark, tmp_path):
    table = CategoryCountsTable(spark, str(tmp_path))
    table.initialize(make_df(spark, [make_action(order_category_ids="1,2")]))
    delivery = make_df(spark, [make_action(pay_category_ids="2,3")])
    for _ in range(2):
        table.upsert(delivery, 4)
    assert_rows_equal(
        table.current(), [("1", 0, 1, 0, None), ("2", 0, 1, 1, 4), ("3", 0, 0, 1, 4)]
    )
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(delivery, 3)


def test_restatement_can_decrease_flow_count(spark, tmp_path):
    existing_df = make_df(spark, make_session("s", [9, 1, 2, 9], step=5 * 3600))
    table = ConversionTable(spark, str(tmp_path), CHECKOUT_PATH)
    table.initialize(existing_df)
    for _ in range(2):
        table.restate(
            existing_df,
            make_df(spark, make_session("s", [3, 4], start=7 * 3600, step=3600)),
            1,
        )
    assert_rows_equal(
        table.corrections(),
        [("1->2", 0, 1, 0.0, 1, 1, 1.0), ("3->4", 1, 1, 1.0, 0, 0, None)],
    )


def crash_after_first_write(monkeypatch, operation):
    original_rename = Folder.rename_to

    def rename_and_fail(*args):
        original_rename(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "rename_to", rename_and_fail)
        operation()


def test_expiry_can_be_retried_after_crash(spark, tmp_path, monkeypatch):
    archive = RetentionArchive(spark, str(tmp_path))
    cutoff = date(2025, 6, 2)
    archive.initialize(make_df(spark, make_session("s", [1, 2, 1], step=86400)))
    crash_after_first_write(monkeypatch, lambda: archive.expire(cutoff))
    for _ in range(2):
        archive.expire(cutoff)
    pages = [("page", "1", 1, 1), ("page", "2", 0, 1)]
    assert_rows_equal(
        archive.totals(), [*pages, ("flow", "1->2", 1, 0), ("flow", "2->1", 0, 1)]
    )
    assert_rows_equal(
        archive.actions().select("date"), [("2025-06-02",), ("2025-06-03",)]
    )


def test_expiry_with_multiple_cutoffs_handles_edge_case_rows_after_crash(
    spark, tmp_path, monkeypatch
):
    archive = RetentionArchive(spark, str(tmp_path))
    cutoffs = [date(2025, 6, 3), date(2025, 6, 2)]
    # Synthetic edge cases: duplicates and rows missing a timestamp, session ID or page ID.
    missing_time_rows = [make_action("t", 3, "", click_category_id=7)] * 2 + [
        make_action("t", 3, "null")
    ]
    null_id_rows = make_session(None, [4, None, 4], step=86400, order_category_ids=None)
    archive.initialize(
        make_df(
            spark,
            make_session("s", [1, 2, 1], step=86400) + missing_time_rows + null_id_rows,
        )
    )
    crash_after_first_write(monkeypatch, lambda: archive.expire(*cutoffs))
    archive.expire(*cutoffs, *cutoffs)
    pages = [
        ("page", "1", 1, 1),
        ("page", "2", 1, 0),
        ("page", "3", 2, 1),
        ("page", "4", 1, 1),
    ]
    flows = [("flow", "1->2", 1, 0), ("flow", "2->1", 1, 0), ("flow", "3->3", 2, 0)]
    assert_rows_equal(
        archive.totals(), [*pages, *flows, ("flow", "4", 1, 0), ("click", "7", 2, 0)]
    )
    assert_rows_equal(archive.actions().select("page_id"), [(1,), (3,), (4,)])


def test_expiry_aborts_if_any_action_would_be_lost(spark, tmp_path):
    archive = RetentionArchive(spark, str(tmp_path))
    archive.initialize(make_df(spark, [make_action(), make_action(action_time=None)]))
    with pytest.raises(RuntimeError, match="2 counts would change"):
        archive.expire(date(2025, 6, 2))
    assert archive.actions().count() == 2


def test_expiring_empty_log_produces_empty_archive(spark, tmp_path):
    archive = RetentionArchive(spark, str(tmp_path))
    archive.initialize(make_df(spark, []))
    archive.expire(date(2025, 6, 2))
    assert archive.totals().isEmpty()


def test_late_event_merges_city_history_periods_after_crash(
    spark, tmp_path, monkeypatch
):
    history = CityHistory(spark, str(tmp_path))
    initial_rows = [
        make_action(time=second, city_id=city) for second, city in enumerate([1, 2, 1])
    ]
    history.apply(make_df(spark, initial_rows), 0)
    late_df = make_df(spark, [make_action(time=1, city_id=1)])
    crash_after_first_write(monkeypatch, lambda: history.apply(late_df, 1))
    for _ in range(2):
        history.apply(late_df, 1)
    assert_rows_equal(history.current(), [(1, 1, 1, time_at(0), time_at(2), None)])


def test_invalid_baskets_are_quarantined_once_with_reason(spark, tmp_path):
    id_lists = [
        ("1,1", "5,5"),
        ("1,1", "5,5"),
        ("1", "5,6"),
        (",", ","),
        ("01", "5"),
        ("1", "-5"),
    ]
    actions = make_df(
        spark, [make_action(pay_category_ids=c, pay_product_ids=p) for c, p in id_lists]
    )
    lookups = (
        make_df(spark, [(5, "Lamp")] * 2, "product_id BIGINT, product_name STRING"),
        make_df(spark, [(1, None)], "category_id BIGINT, parent_id BIGINT"),
        make_df(spark, [], "city_id BIGINT, area STRING"),
    )
    table = SalesTable(spark, str(tmp_path))
    assert [table.load(actions, *lookups) for _ in range(2)] == [(1, 1, 4)] * 2
    assert_rows_equal(
        table.lines(), [("pay", 1, "s", time_at(0), 1, 1, 5, 2, "Lamp", 1, None)]
    )
    reasons = ["unequal lists", "empty lists", "bad category id", "bad product id"]
    assert_rows_equal(table.quarantine().select("reason"), zip(reasons))
