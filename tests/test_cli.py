"""End-to-end tests for the CLI commands."""

import pytest

from shoptrail.cli import main
from shoptrail.jobs.report import read_result
from shoptrail.sources.action_table import ActionTable
from tests.helpers import (
    make_action,
    assert_rows_equal,
    log_line,
    make_session,
    write_table,
)

ROWS = make_session("s", [1, 2, 1], click_category_id=5)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def log(tmp_path):
    # The second line is intentionally malformed.
    lines = [log_line(row) for row in ROWS]
    path = tmp_path / "actions.log"
    path.write_text("\n".join([lines[0], "cut_off", *lines[1:]]))
    return path


def run(*args):
    return main([str(arg) for arg in args])


def test_report_rerun_writes_only_missing_or_changed_results(
    spark, log, tmp_path, capsys
):
    output = tmp_path / "report"
    report_args = ("report", "--log", log, "--output", output)
    assert run(*report_args, "--analyses", "categories", "conversion") == 0
    assert "read 4 lines, skipped 1 malformed" in capsys.readouterr().out

    assert run(*report_args, "--path", "2,1") == 0
    assert sorted(str(path.relative_to(output)) for path in output.glob("*/*")) == [
        "categories/version=0",
        "conversion/version=0",
        "conversion/version=1",
        "sessions/version=0",
    ]
    assert_rows_equal(read_result(spark, output, "sessions"), [(5, 1, "s", 3)])
    assert_rows_equal(
        read_result(spark, output, "conversion"), [("2->1", 1, 1, 1.0, "100.00%")]
    )


def test_strict_report_fails_before_writing_output(log, tmp_path, capsys):
    assert run("report", "--log", log, "--output", tmp_path / "report", "--strict") == 1
    assert "cut_off" in capsys.readouterr().err
    assert not (tmp_path / "report").exists()


def test_conversion_prints_rates(log, capsys):
    assert run("conversion", "--log", log, "--path", "1,2") == 0
    assert "50.00%" in capsys.readouterr().out


def test_conversion_prints_and_writes_all_flows_for_long_path(spark, tmp_path, capsys):
    log = tmp_path / "long.log"
    output = tmp_path / "rates"
    pages = range(1, 151)
    log.write_text("\n".join(map(log_line, make_session("s", pages))))
    path = ",".join(map(str, pages))
    assert run("conversion", "--log", log, "--path", path, "--output", output) == 0
    assert capsys.readouterr().out.count("100.00%") == 149
    assert read_result(spark, output, "conversion").count() == 149


def test_rejects_include_file_and_line_number(spark, log, tmp_path):
    assert run("rejects", "--log", log, "--output", tmp_path / "rejects") == 0
    [row] = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert row.log_file.endswith("/actions.log") and row[1:] == (
        2,
        "cut_off",
        2,
        "short",
        None,
    )


def test_load_then_merge_then_query(spark, log, tmp_path, capsys):
    table = tmp_path / "actions"
    delivery = tmp_path / "delivery"
    write_table(delivery, "late", [ROWS[0], make_action(page=9)])
    for _ in range(2):
        assert run("load", "--log", log, "--table", table, "--number", 1) == 0
    assert "was already done, 1 lines quarantined" in capsys.readouterr().out
    assert run("merge", "--delivery", delivery, "--table", table, "--number", 1) == 0
    assert_rows_equal(
        ActionTable(spark, table).actions().select("page_id"), [(1,), (2,), (1,), (9,)]
    )
    assert (
        run(
            "query",
            "page_view_counts",
            "--tables",
            tmp_path,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(1, 2), (2, 1)])


def test_refresh_prints_results_for_loaded_data(log, tmp_path, capsys):
    table = tmp_path / "actions"
    assert run("load", "--log", log, "--table", table, "--number", 1) == 0
    assert (
        run(
            "refresh",
            "--table",
            table,
            "--output",
            tmp_path / "results",
            "--path",
            "1,2",
        )
        == 0
    )
    assert "50.00%" in capsys.readouterr().out


def test_query_accepts_only_supported_options(spark, tmp_path):
    write_table(tmp_path, "visit_actions", ROWS)
    query_args = ("query", "target_flow_counts", "--tables", tmp_path)
    assert run(*query_args, "--path", "2,1", "--output", tmp_path / "out") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("2->1", 1)])
    with pytest.raises(SystemExit, match="takes no cutoff"):
        run(*query_args, "--cutoff", "2025-06-01")


def test_stream_and_query(spark, tmp_path, capsys):
    tables = tmp_path / "tables"
    write_table(tables, "visit_actions", ROWS)
    assert (
        run("stream", "categories", "--input", tables, "--output", tmp_path / "job")
        == 0
    )
    assert "|1  |5 " in capsys.readouterr().out
    assert (
        run(
            "query", "category_counts", "--tables", tables, "--output", tmp_path / "out"
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("5", 3, 0, 0)])
