"""Test frequent pattern mining on worst-case inputs: large baskets and long sessions."""

import random
from collections import Counter
from itertools import combinations

from shoptrail.operators.baskets import find_frequent_product_pairs
from shoptrail.operators.funnels import compute_strict_funnel, compute_timed_funnel
from shoptrail.operators.page_path import PagePath
from shoptrail.operators.sequences import (
    frequent_category_sequences,
    frequent_page_paths,
)
from shoptrail.operators.support import MinSupport
from tests.helpers import make_action, assert_rows_equal, make_df, make_session


def make_orders(baskets):
    return [
        make_action(
            time=i, order_category_ids="1", order_product_ids=",".join(map(str, basket))
        )
        for i, basket in enumerate(baskets)
    ]


def test_support_thresholds_are_exact():
    assert [MinSupport(0.07, 1).min_count(total) for total in (0, 100, 101)] == [
        1,
        7,
        8,
    ]


def test_product_pairs_in_large_baskets_match_brute_force(spark):
    rng = random.Random(1)
    small_baskets = [rng.sample(range(12), 3) for _ in range(150)]
    large_baskets = [[*range(3), *rng.sample(range(3, 150), 25)] for _ in range(10)]
    similar_baskets = [rng.sample(range(200, 230), 28) for _ in range(4)]
    baskets = [
        *small_baskets,
        *large_baskets,
        *similar_baskets,
        large_baskets[0],
        [20, 21],
        [21, 40, 205],
    ]
    pair_counts = Counter(
        pair for ids in baskets for pair in combinations(sorted(map(str, ids)), 2)
    )
    result = find_frequent_product_pairs(
        make_df(spark, make_orders(baskets)), short_basket=4
    )
    assert_rows_equal(
        result.select("product_a", "product_b", "pair_count"),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )


def test_huge_basket_avoids_pair_explosion(spark):
    # Enumerating all 200 million pairs in this basket would not finish.
    size = 20_000
    baskets = [range(size), *[(n, n + 1) for n in range(0, size, 2)]]
    assert (
        find_frequent_product_pairs(make_df(spark, make_orders(baskets))).count()
        == size // 2
    )


def test_path_is_found_at_any_offset_in_long_session(spark):
    path = [1, 2, 2, 3, 4, 5]
    offsets = {"a": 1019, "b": 1022, "c": 0}
    rows = [
        r
        for s, n in offsets.items()
        for r in make_session(s, [ord(s)] * n + path, step=7)
    ]
    result = frequent_page_paths(make_df(spark, rows), MinSupport(1.0, at_least=3))
    subpaths = {
        ",".join(map(str, path[i : j + 1]))
        for i, j in combinations(range(len(path)), 2)
    }
    assert_rows_equal(
        result.select("path", "session_count"), [(subpath, 3) for subpath in subpaths]
    )


def test_looping_sessions_count_once_per_path_length(spark):
    rows = (
        make_session("a", [3] * 21)
        + make_session("b", [3] * 19)
        + [make_action("copies", 3)] * 1500
    )
    result = frequent_page_paths(make_df(spark, rows), MinSupport(0.0, at_least=2))
    expected = [(length, 3 if length <= 19 else 2) for length in range(2, 22)]
    assert_rows_equal(result.select("path_length", "session_count"), expected)


def test_crawler_session_adds_one_to_support_of_each_sequence(spark):
    def make_clicks(session_id, categories):
        return [
            make_action(session_id, time=i, click_category_id=c)
            for i, c in enumerate(categories)
        ]

    sequences = [range(first, first + 4) for first in range(0, 200, 4)]
    rows = [row for i, seq in enumerate(sequences) for row in make_clicks(str(i), seq)]
    rows += make_clicks("crawler", [*reversed(range(200))] * 4)
    result = frequent_category_sequences(
        make_df(spark, rows), MinSupport(0.0, at_least=2)
    )
    subsequences = [
        subseq
        for seq in sequences
        for n in (2, 3, 4)
        for subseq in combinations(map(str, seq), n)
    ]
    assert_rows_equal(
        result.select("category_sequence", "session_count"),
        [("->".join(s), 2) for s in subsequences],
    )


def test_strict_funnel_counts_every_start_among_duplicate_rows(spark):
    rows = (
        [make_action("a", 3, 3599)] * 5
        + [make_action("a", 4, 3600)]
        + make_session("b", [3, 4])
    )
    assert_rows_equal(
        compute_strict_funnel(make_df(spark, rows), PagePath.parse("3,3,4,x")),
        [
            (1, 3, 6, 2, None),
            (2, 3, 4, 1, 0.5),
            (3, 4, 1, 1, 1.0),
            (4, None, 0, 0, 0.0),
        ],
    )


def test_timed_funnel_enforces_time_limit_at_every_offset(spark):
    rows = []
    for start in range(100):
        rows += make_session("in time", [1, 2, 3], start, step=5, user_id=start)
        rows += make_session("too slow", [1, 2, 3], start, step=6, user_id=1000 + start)
    assert_rows_equal(
        compute_timed_funnel(make_df(spark, rows), PagePath.parse("1,2,3"), limit=10),
        [(1, 1, 200, 1.0), (2, 2, 200, 1.0), (3, 3, 100, 0.5)],
    )
