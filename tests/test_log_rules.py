"""Test log value parsing and semantics against hand-computed results."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shoptrail.functions.text import list_entries, percent_text, strict_integer
from shoptrail.functions.times import epoch_seconds, format_time, is_valid_time
from shoptrail.operators.categories import get_top_categories
from shoptrail.operators.conversion import compute_conversion_rates
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.operators.top_sessions import hot_category_top_sessions
from tests.helpers import make_action, assert_rows_equal, make_df, make_session

EDGE_CASE_LOG = [
    make_action("s1", 1, 1, click_category_id=5),
    make_action("s1", 2, 2, click_category_id=5),
    make_action("s1", 9, 3, search_keyword="phone"),
    make_action("s1", 3, 4, order_category_ids="5,7,7"),
    make_action("s1", 4, 5, pay_category_ids="5,7"),
    make_action(
        "s2", 1, 10, click_category_id=7, order_category_ids="5", pay_category_ids="5"
    ),
    make_action("s2", 1, 9, click_category_id=7),
    make_action("s3", 1, 20, click_category_id=5),
]
MALFORMED_LIST_ACTIONS = [
    make_action("s2", 2, 11, order_category_ids="1,,2,", pay_category_ids="9"),
    make_action("s4", 7, 30, pay_category_ids=","),
    make_action("s4", 6, 31, pay_category_ids=" 7"),
]


def check_mapping(spark, column_fn, expected, sql_type="STRING"):
    df = make_df(spark, [(value,) for value in expected], f"value {sql_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_list_entries_drops_only_trailing_empty_entries(spark):
    expected = {
        "1,,2,": ["1", "", "2"],
        ",": [],
        ",,": [],
        "": [""],
        ", 7": ["", " 7"],
        "3": ["3"],
    }
    check_mapping(spark, list_entries, expected)


def test_strict_integer_accepts_only_sign_and_ascii_digits_in_bigint_range(spark):
    valid = {"+5": 5, "007": 7, "-0001": -1, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    invalid = [" 5", "5 ", "5\n", "5.0", "5L", "1e3", "", "-", "--1", "٥", str(2**63)]
    check_mapping(spark, strict_integer, valid | dict.fromkeys(invalid))


def test_percent_text_rounds_half_even_and_omits_leading_zero(spark):
    expected = {
        0.0: ".00%",
        0.005: ".50%",
        0.00125: ".12%",
        0.00375: ".38%",
        1.0: "100.00%",
    }
    check_mapping(spark, percent_text, expected, "DOUBLE")


def test_is_valid_time_requires_valid_datetime_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "0001-01-01 00:00:00", "2025-03-09 02:30:00"]
    invalid = [
        "2025-02-29 00:00:00",
        "2025-06-01 24:00:00",
        "2025-06-01 00:00:60",
        "null",
        "",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2025-6-1 00:00:00",
        "2025-06-01 00:00:00\n",
        "2025-06-01",
    ]
    check_mapping(
        spark, is_valid_time, {time: time in valid for time in valid + invalid}
    )


def test_epoch_seconds_round_trip_is_time_zone_independent(spark):
    seconds = {
        "1969-12-31 23:59:59": -1,
        "2025-03-09 02:30:00": 1741487400,
        "0001-01-01 00:00:00": -62135596800,
        "9999-12-31 23:59:59": 253402300799,
    }
    check_mapping(spark, epoch_seconds, seconds)
    check_mapping(
        spark, format_time, {second: time for time, second in seconds.items()}, "BIGINT"
    )


@pytest.mark.parametrize(
    ("text", "flows"),
    [
        ("1,2,4,5,4,5,7,,", [(1, 2), (2, 4), (4, 5), (5, 4), (5, 7)]),
        ("01,2,3, 4,-5,-5", [(2, 3), (-5, -5)]),
        (f"1,,2,{2**63},home", []),
        ("1", []),
        ("", []),
    ],
)
def test_path_has_one_flow_per_distinct_adjacent_page_pair(text, flows):
    assert PagePath.parse(text).flows == flows


def test_action_counts_as_one_type_and_keeps_duplicate_entries(spark):
    assert_rows_equal(
        get_top_categories(make_df(spark, EDGE_CASE_LOG + MALFORMED_LIST_ACTIONS)),
        [
            (1, "5", 3, 1, 1),
            (2, "7", 2, 2, 1),
            (3, "", 0, 1, 0),
            (4, "1", 0, 1, 0),
            (5, "2", 0, 1, 0),
            (6, " 7", 0, 0, 1),
        ],
    )


def test_page_outside_path_breaks_flow(spark):
    assert_rows_equal(
        compute_conversion_rates(
            make_df(spark, EDGE_CASE_LOG + MALFORMED_LIST_ACTIONS), CHECKOUT_PATH
        ),
        [("1->2", 2, 4, 0.5, "50.00%"), ("3->4", 1, 1, 1.0, "100.00%")],
    )


def test_path_allows_self_loops_and_multiple_outgoing_flows(spark):
    rows = [make_action("s", 3, 0)] * 3 + make_session("s", [4, 3, 5], start=1)
    assert_rows_equal(
        compute_conversion_rates(
            make_df(spark, rows), PagePath.parse("3,3,4,3,5")
        ).drop("rate", "rate_text"),
        [("3->3", 2, 4), ("3->4", 1, 4), ("3->5", 1, 4), ("4->3", 1, 1)],
    )


def test_path_without_flows_returns_no_rates(spark):
    assert compute_conversion_rates(
        make_df(spark, EDGE_CASE_LOG), PagePath.parse("1")
    ).isEmpty()


def test_top_sessions_excludes_top_category_without_clicks(spark):
    rows = [*EDGE_CASE_LOG, make_action(order_category_ids="8,07")]
    assert_rows_equal(
        hot_category_top_sessions(make_df(spark, rows)),
        [(5, 1, "s1", 2), (5, 2, "s3", 1), (7, 1, "s2", 2)],
    )


def test_top_category_minus_one_matches_all_non_click_rows(spark):
    rows = [
        make_action("a", order_category_ids="-1"),
        make_action("b"),
        make_action("b"),
    ]
    assert_rows_equal(
        hot_category_top_sessions(make_df(spark, rows)),
        [(-1, 1, "b", 2), (-1, 2, "a", 1)],
    )


def test_top_sessions_raises_only_when_top_category_id_is_malformed(spark):
    actions = make_df(spark, EDGE_CASE_LOG + MALFORMED_LIST_ACTIONS)
    assert hot_category_top_sessions(actions, categories=2).count() == 3
    with pytest.raises(SparkRuntimeException, match="is not an integer"):
        hot_category_top_sessions(actions).collect()
