"""Tests for reading raw logs from text files. The malformed lines are synthetic."""

import gzip

import pytest

from shoptrail.sources.textlog import MalformedLineError, read_log, read_numbered_lines
from tests.helpers import (
    make_action,
    assert_rows_equal,
    log_line,
    settings,
    make_session,
)


def test_preserves_text_fields(spark, tmp_path):
    rows = [
        make_action(search_keyword=keyword)
        for keyword in ("", "null", ' "a" ', "\\N", "x\ty", "茶🙂")
    ]
    (tmp_path / "a.log").write_text("\n".join(map(log_line, rows)), encoding="utf-8")
    log = read_log(spark, str(tmp_path), strict=True)
    assert_rows_equal(log.actions, rows)
    assert (log.line_count, log.skipped_count) == (len(rows), 0)


def test_skips_and_counts_malformed_lines_in_crlf_and_gzip_files(
    spark, tmp_path, caplog
):
    rows = make_session("s", [1, 2])
    (tmp_path / "windows.log").write_bytes(f"{log_line(rows[0])}\r\n\r\n".encode())
    compressed = gzip.compress(f"cut_off\n{log_line(rows[1])}_x".encode())
    (tmp_path / "packed.log.gz").write_bytes(compressed)
    log = read_log(spark, str(tmp_path), ["page_id"])
    assert_rows_equal(log.actions, [(1,), (2,)])
    assert (log.line_count, log.skipped_count) == (4, 2)
    assert "skipped 2 of 4 lines" in caplog.text


@pytest.mark.parametrize(
    ("line", "fault"),
    [("", "short"), (log_line(make_action(city_id="4.0")), "city_id")],
)
def test_strict_mode_fails_even_on_unselected_column(spark, tmp_path, line, fault):
    (tmp_path / "a.log").write_text(f"{log_line(make_action())}\n{line}\n")
    with pytest.raises(MalformedLineError, match=f"{fault}.*a.log"):
        read_log(spark, str(tmp_path), ["session_id"], strict=True)


def test_empty_file_returns_empty_log(spark, tmp_path):
    (tmp_path / "a.log").touch()
    log = read_log(spark, str(tmp_path))
    assert (log.actions.count(), log.line_count, log.skipped_count) == (0, 0, 0)


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 501))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1000
    assert all(line == f"{log_file[-1]} {line_no}" for log_file, line_no, line in lines)
