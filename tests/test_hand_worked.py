"""Test named queries against hand-computed results on a small dataset."""

import math

import pytest

from shoptrail.queries import QUERIES
from tests.helpers import make_action, assert_rows_equal, make_session, write_table

ROWS = [
    # Session a (North): 1 -> 2 -> 3, with two clicks on category 3 and an order.
    make_action("a", 1, 0, click_category_id=3),
    make_action("a", 2, 1, click_category_id=3),
    make_action("a", 3, 2, order_category_ids="3,4,4,"),
    # Session b (South): 1 -> 2 -> 1. The order_category_ids on its first click are ignored.
    make_action("b", 1, 0, click_category_id=3, order_category_ids="9", city_id=2),
    make_action("b", 2, 0, click_category_id=5, city_id=2),
    make_action("b", 1, 9, pay_category_ids="5", city_id=2),
]
# Exceeds the bot detection threshold: 31 views of page 1 within a minute.
ROBOT_SESSION = make_session("robot", [1] * 31, city_id=-1)

EXPECTED_NESTED_SESSIONS = [(3, [(1, "a", 2), (2, "b", 1)]), (5, [(1, "b", 1)])]

CASES = {
    "category_action_events": (
        "session_id action entry_no category_id",
        [("a", "click", 1, "3")] * 2
        + [("a", "order", 1, "3"), ("a", "order", 2, "4"), ("a", "order", 3, "4")]
        + [("b", "click", 1, "3"), ("b", "click", 1, "5"), ("b", "pay", 1, "5")],
    ),
    "category_action_counts": (
        "category_id action cnt",
        [("3", "click", 3), ("3", "order", 1), ("4", "order", 2)]
        + [("5", "click", 1), ("5", "pay", 1)],
    ),
    "top_category_clicks": (
        "session_id page_id",
        [("a", 1), ("a", 2), ("b", 1), ("b", 2)],
    ),
    "category_session_counts": (
        "*",
        [(3, "a", 2, 2 / 3), (3, "b", 1, 1 / 3), (5, "b", 1, 1.0)],
    ),
    "single_category_top_sessions": ("rk session_id cnt", [(1, "a", 2), (2, "b", 1)]),
    "category_top_sessions_nested": ("category_id sessions", EXPECTED_NESTED_SESSIONS),
    "category_session_top10_nested": ("category_id sessions", EXPECTED_NESTED_SESSIONS),
    "category_click_concentration": ("*", [(3, 3, 2, 9 / 5, 1.0), (5, 1, 1, 1.0, 1.0)]),
    "session_page_transitions": (
        "session_id step_no flow",
        [("a", 1, "1->2"), ("a", 2, "2->3"), ("b", 1, "1->2"), ("b", 2, "2->1")]
        + [("robot", step, "1->1") for step in range(1, 31)],
    ),
    "multi_path_conversion": (
        "path_id flow flow_count page_count rate_text",
        [
            (1, "1->2", 2, 34, "5.88%"),
            (1, "2->1", 1, 2, "50.00%"),
            (2, "1->1", 30, 34, "88.24%"),
        ],
    ),
    "area_page_conversion": (
        "area flow rate",
        [("North", "1->2", 1.0), ("North", "2->3", 1.0), ("South", "1->2", 0.5)],
    ),
    "page_conversion_without_robots": (
        "flow rate unfiltered_rate",
        [("1->2", 2 / 3, 2 / 34), ("2->3", 0.5, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    write_table(data_dir, "visit_actions", ROWS + ROBOT_SESSION)
    cities = [(1, "Ash", "North"), (2, "Elm", "South")]
    write_table(
        data_dir, "cities", cities, "city_id BIGINT, city_name STRING, area STRING"
    )
    paths = [(1, None, "1,2,1,2"), (2, None, "1,1,3"), (3, None, "01,2")]
    write_table(
        data_dir,
        "page_paths",
        paths,
        "path_id BIGINT, path_name STRING, page_list STRING",
    )
    return str(data_dir)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, shop, name):
    columns, expected = CASES[name]
    assert_rows_equal(QUERIES[name](spark, shop).select(columns.split()), expected)


def test_margins_of_error_reflect_between_session_variance(spark, shop):
    # Per-session residuals (observed minus expected flows): 16/17, 15/17, -31/17, and 1/2, -1/2.
    std_errors = (
        math.hypot(16, 15, 31) / 17 * 1.5**0.5 / 34,
        math.hypot(0.5, 0.5) * 2**0.5 / 2,
    )
    result = QUERIES["page_conversion_intervals"](spark, shop).orderBy("flow").collect()
    assert [row.margin for row in result] == pytest.approx(
        [1.96 * e for e in std_errors], rel=1e-3
    )


def test_search_refinement_requires_no_intervening_click(spark, tmp_path):
    def make_searches(session, *keywords):
        return [
            make_action(session, 1, 2 * n, search_keyword=word)
            for n, word in enumerate(keywords)
        ]

    rows = make_searches("a", "lmap", "lamp") + make_searches(
        "b", " LMAP", "lmap", "lamp", "rug"
    )
    rows += [
        *make_searches("c", "lmap", "rug"),
        make_action("c", 1, 1, click_category_id=1),
    ]
    write_table(tmp_path, "visit_actions", rows)
    result = QUERIES["search_keyword_refinements"](spark, str(tmp_path))
    assert_rows_equal(result, [("lmap", 1, "lamp", 2), ("lamp", 1, "rug", 1)])


def test_search_terms_match_product_name_tokens(spark, tmp_path):
    names = ["Red lamp", "red oak lamp", "Oak LAMP, red", "red rug", "oak desk", None]
    products = [(product_id, 1, name) for product_id, name in enumerate(names)] * 2
    schema = "product_id BIGINT, category_id BIGINT, product_name STRING"
    write_table(tmp_path, "products", products, schema)
    keywords = [
        "red",
        "lamp RED red",
        "oak lamp red",
        "oak rug",
        "blue desk",
        "blue",
        "?",
    ]
    write_table(
        tmp_path,
        "visit_actions",
        [make_action(search_keyword=word) for word in keywords],
    )
    result = QUERIES["search_catalog_gaps"](spark, str(tmp_path)).drop(
        "search_count", "user_count"
    )
    expected = [("red", 4, 0, 0), ("lamp red", 3, 0, 0), ("lamp oak red", 2, 0, 1)]
    expected += [("oak rug", 0, 0, 1), ("blue desk", 0, 1, 4), ("blue", 0, 1, None)]
    assert_rows_equal(result, expected)
