"""Test approximate queries against exact results."""

import math
from itertools import combinations

import pytest

from shoptrail.jobs.active_users import ActiveUsersTable
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.operators.sampling import estimate_conversion_from_sample
from shoptrail.queries import estimates
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.visitors import SESSION_SUMMARY_SQL
from shoptrail.sources.tables import read_actions
from tests.helpers import make_action, assert_rows_equal, make_df, run_sql, make_session


@pytest.fixture(params=["odd_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def near(exact, scale=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (scale or exact)))


def index_by_first_column(rows):
    return {key: values for key, *values in rows}


def test_category_reach(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT click_category_id, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
            FROM visit_actions WHERE {sql.IS_CLICK} GROUP BY 1""",
    )
    assert index_by_first_column(
        estimates.category_reach_approx(spark, tables).collect()
    ) == {
        category: [clicks, near(users), near(sessions)]
        for category, clicks, users, sessions in exact
    }


def test_audience_overlap(spark, tables):
    query = f"""SELECT click_category_id, list(user_id)
                FROM visit_actions WHERE {sql.IS_CLICK} GROUP BY 1"""
    users = {category: set(ids) for category, ids in run_sql(tables, query)}
    result = estimates.category_audience_overlap_approx(spark, tables).collect()
    assert sorted(row[:2] for row in result) == list(combinations(sorted(users), 2))
    for a, b, union, overlap in result:
        exact_union = len(users[a] | users[b])
        assert union == near(exact_union) and overlap == near(
            len(users[a] & users[b]), exact_union
        )
        assert 0 <= overlap <= union


def test_rolling_active_users(spark, tables):
    exact = run_sql(
        tables,
        f"""WITH days AS (SELECT CAST(ts AS DATE) AS d, user_id, count(*) AS n
                          FROM {sql.TIMED_ACTIONS} GROUP BY ALL)
            SELECT CAST(today AS VARCHAR), sum(n) FILTER (d = today),
                   count(DISTINCT user_id) FILTER (d = today),
                   count(DISTINCT user_id) FILTER (d > today - 7), count(DISTINCT user_id)
            FROM (SELECT DISTINCT d AS today FROM days) JOIN days ON d BETWEEN today - 27 AND today
            GROUP BY today""",
    )
    assert index_by_first_column(
        estimates.rolling_active_users_approx(spark, tables).collect()
    ) == {day: [actions, *map(near, users)] for day, actions, *users in exact}


def test_late_batch_is_idempotent_and_deduplicates_users(spark, tmp_path):
    table = ActiveUsersTable(spark, str(tmp_path))
    table.add(
        make_df(
            spark, [make_action(user_id=1), make_action(user_id=2, time=7 * 86400)]
        ),
        0,
    )
    for _ in range(2):
        table.add(make_df(spark, [make_action(user_id=1), make_action(user_id=3)]), 1)
    assert_rows_equal(
        table.estimates(), [("2025-06-01", 3, 2, 2, 2), ("2025-06-08", 1, 1, 1, 3)]
    )


def test_duration_quantiles(spark, tables):
    durations = dict(
        run_sql(
            tables,
            f"""SELECT entry_page_id, list(duration_seconds ORDER BY duration_seconds)
                FROM ({SESSION_SUMMARY_SQL}) WHERE entry_page_id IS NOT NULL GROUP BY 1""",
        )
    )
    result = index_by_first_column(
        estimates.session_duration_quantiles_approx(spark, tables).collect()
    )
    assert result.keys() == durations.keys()
    for page, (count, *quantiles) in result.items():
        assert count == len(durations[page])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranked = enumerate(durations[page], start=1)
            assert estimate in {
                d for rank, d in ranked if abs(rank - q * count) <= 0.005 * count + 1
            }


def test_heavy_hitter_products(spark, tables):
    count_sql = f"SELECT click_product_id, count(*) FROM visit_actions WHERE {sql.IS_PRODUCT_CLICK}"
    exact = dict(run_sql(tables, f"{count_sql} GROUP BY 1"))
    total = sum(exact.values())
    result = index_by_first_column(
        estimates.heavy_products_approx(spark, tables).collect()
    )
    assert {
        product for product, clicks in exact.items() if clicks >= total / 1000
    } <= result.keys()
    for product, (estimate, reported_total) in result.items():
        assert reported_total == total and exact[product] >= total / 2000
        assert 0 <= estimate - exact[product] <= total / 2000


def test_sampled_conversion(spark, tables):
    exact = index_by_first_column(
        run_sql(tables, f"SELECT * FROM {sql.flow_counts(sql.PAGE_TRANSITIONS)}")
    )
    [(sessions,)] = run_sql(
        tables, "SELECT count(DISTINCT session_id) FROM visit_actions"
    )
    result = index_by_first_column(
        estimates.page_conversion_sampled(spark, tables).collect()
    )
    assert result.keys() == exact.keys()
    for flow, (page_count, rate, sample_size) in result.items():
        assert page_count == exact[flow][1]
        assert abs(rate - exact[flow][2]) <= 0.01 + 8 / math.sqrt(page_count)
        assert sessions < 1000 or 0.05 <= sample_size / sessions <= 0.15


def test_sampled_conversion_is_robust_to_session_skew(spark):
    rows = make_session("crawler", [1, 2] * 3000) + [
        r for n in range(3000) for r in make_session(str(n), [1, 9])
    ]
    [row] = estimate_conversion_from_sample(
        make_df(spark, rows), PagePath.parse("1,2")
    ).collect()
    assert row.approx_rate == pytest.approx(0.5, abs=0.05)


def test_full_sample_returns_exact_rates(spark, odd_tables):
    query = f"""SELECT flow, page_count, rate,
                       (SELECT count(DISTINCT session_id) FROM visit_actions)
                FROM {sql.flow_counts(sql.PAGE_TRANSITIONS)}"""
    result = estimate_conversion_from_sample(
        read_actions(spark, odd_tables), CHECKOUT_PATH, fraction=1.0
    )
    assert_rows_equal(result, run_sql(odd_tables, query))


def test_sample_counts_duplicate_rows_and_transitions_across_time_buckets(spark):
    actions = make_df(spark, make_session("s", [1, 1, 2], step=3600) * 2)
    result = estimate_conversion_from_sample(
        actions, PagePath.parse("1,1,2,9,1"), fraction=1.0
    )
    assert_rows_equal(
        result, [("1->1", 4, 0.75, 1), ("1->2", 4, 0.25, 1), ("2->9", 2, 0.0, 1)]
    )
