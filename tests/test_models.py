"""Models must beat a simple baseline on the holdout period, without data leakage from it."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from shoptrail.models import (
    forecast,
    keywords,
    next_page,
    payment,
    recommendations,
    returning,
)
from shoptrail.models.anomalies import score_sessions
from shoptrail.models.holdout import Cutoff
from shoptrail.models.store import load_model, save_model
from shoptrail.plans.hot_keys import HOT_KEY_ROWS
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.live import STREAM_ROBOT_ALERTS_SQL
from shoptrail.sources.tables import read_actions
from tests import odd_shop
from tests.helpers import (
    make_action,
    area_under_roc,
    assert_rows_equal,
    make_df,
    group_by_key,
    run_sql,
    settings,
    make_session,
)

ODD_SHOP_CUTOFF = Cutoff(date(2025, 6, 10))
AFTER_CUTOFF_SECONDS = 10 * 86400


def most_common(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


@pytest.fixture(scope="module")
def product_categories(medium_tables):
    query = f"""SELECT click_product_id, mode(click_category_id)
                FROM visit_actions WHERE {sql.IS_CLICK} GROUP BY 1"""
    return dict(run_sql(medium_tables, query))


def test_misspelled_keyword_is_matched_by_ngrams(spark):
    searches = [
        ("teapot", 1, 0),
        ("lantern", 2, 0),
        ("lantern", 2, 9),
        (" TEAPOTS!", 1, AFTER_CUTOFF_SECONDS),
    ]
    rows = []
    for i, (keyword, category, time) in enumerate(
        [*searches, ("???", 1, AFTER_CUTOFF_SECONDS)]
    ):
        rows += [make_action(str(i), 1, time, search_keyword=keyword)]
        rows += [make_action(str(i), 1, time + 1, click_category_id=category)]
    result = keywords.backtest(make_df(spark, rows), ODD_SHOP_CUTOFF)
    assert_rows_equal(result, [(" TEAPOTS!", 1, 1, 1), ("???", 1, 2, 0)])


def search(session_id, category, time, keyword="teapot"):
    search_action = make_action(session_id, 1, time, search_keyword=keyword)
    return [
        search_action,
        make_action(session_id, 1, time + 1, click_category_id=category),
    ]


def test_frequent_phrase_outweighs_individual_tokens(spark):
    rows = search("later", 3, AFTER_CUTOFF_SECONDS, "tea towel")
    for keyword, category, num_sessions in [
        ("tea", 1, 400),
        ("towel", 1, 400),
        ("tea towel", 3, 40),
    ]:
        rows += [
            r
            for n in range(num_sessions)
            for r in search(f"{keyword}{n}", category, 0, keyword)
        ]
    assert_rows_equal(
        keywords.backtest(make_df(spark, rows), ODD_SHOP_CUTOFF),
        [("tea towel", 1, 3, 1)],
    )


def test_repeated_searches_in_one_session_do_not_bias_keyword_model(spark):
    rows = search("a", 1, 0) + search("b", 1, 0) + search("script", 2, 0) * 50
    result = keywords.backtest(
        make_df(spark, rows + search("c", 1, AFTER_CUTOFF_SECONDS)), ODD_SHOP_CUTOFF
    )
    assert_rows_equal(result, [("teapot", 1, 1, 1)])


def check_recommendations(result, tables, cutoff):
    """Validate the recommendation lists and return (model hits, popularity baseline hits)."""
    clicks = run_sql(
        tables,
        f"""SELECT DISTINCT user_id, click_product_id, ts < '{cutoff.day}'
            FROM {sql.TIMED_ACTIONS} WHERE {sql.IS_PRODUCT_CLICK}""",
    )
    seen_by_user = {
        u: set(ids)
        for u, ids in group_by_key(
            (u, p) for u, p, is_train in clicks if is_train
        ).items()
    }
    holdout_clicks = {
        (user, product) for user, product, is_train in clicks if not is_train
    }
    user_counts = Counter(product for _, product, is_train in clicks if is_train)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))

    recs_by_user = group_by_key((row.user_id, row) for row in sorted(result))
    assert recs_by_user.keys() <= seen_by_user.keys()
    baseline_hits = 0
    for user, seen in seen_by_user.items():
        unseen = [
            product for product in popular[: len(seen) + 10] if product not in seen
        ][:10]
        baseline_hits += sum((user, product) in holdout_clicks for product in unseen)
        rows = recs_by_user[user]
        assert [row.rk for row in rows] == list(range(1, len(unseen) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product_id))
        assert len(
            {row.product_id for row in rows if row.product_id in user_counts} - seen
        ) == len(rows)
        assert all(
            row.hit == ((user, row.product_id) in holdout_clicks) for row in rows
        )
    return sum(row.hit for row in result), baseline_hits


@pytest.mark.parametrize(
    ("model", "key", "prediction"),
    [
        (payment, ["session_id"], "score"),
        (returning, ["user_id"], "score"),
        (next_page, ["previous_page_id", "page_id"], "predicted_page_id"),
        (keywords, ["search_keyword"], "predicted_category_id"),
        (forecast, ["category_id", "day"], "forecast"),
        (recommendations, ["user_id", "rk"], "product_id"),
    ],
)
def test_holdout_actions_do_not_leak_into_predictions(spark, model, key, prediction):
    rows = odd_shop.actions()
    june_rows = [row for row in rows if row["action_time"].startswith("2025-06")]
    user_by_session = {row["session_id"]: row["user_id"] for row in june_rows}
    holdout_rows = []
    for session_id, user_id in user_by_session.items():
        start = 15 * 86400
        click = dict(click_category_id=13, click_product_id=15)
        search_and_pay = dict(search_keyword="lamp", pay_category_ids="1")
        holdout_rows += make_session(
            session_id, [1], start, user_id=user_id, **search_and_pay
        )
        holdout_rows += make_session(
            session_id, [2, 11, 1] * 5, start + 1, user_id=user_id, **click
        )

    def predict(actions):
        result = model.backtest(make_df(spark, actions), ODD_SHOP_CUTOFF).select(
            *key, prediction
        )
        return {row[:-1]: row[-1] for row in result.collect()}

    before = predict(rows)
    after = predict(rows + holdout_rows)
    assert before and None not in before.values()
    assert {row_key: after[row_key] for row_key in before} == before


@pytest.mark.parametrize(
    ("model_type", "examples_of", "apply"),
    [
        (payment.PaymentModel, payment.session_openings, payment.PaymentModel.score),
        (
            next_page.NextPageModel,
            next_page.page_cases,
            next_page.NextPageModel.predict,
        ),
    ],
)
def test_save_and_load_preserves_predictions(
    spark, tmp_path, model_type, examples_of, apply
):
    examples = examples_of(make_df(spark, odd_shop.actions()), ODD_SHOP_CUTOFF)
    model = model_type.fit(examples)
    save_model(spark, model, str(tmp_path))
    loaded_model = load_model(spark, model_type, str(tmp_path))
    assert_rows_equal(apply(loaded_model, examples), apply(model, examples))


def test_anomaly_scores_are_independent_of_hot_key_threshold(spark):
    actions = make_df(spark, odd_shop.actions())
    expected = score_sessions(actions).collect()
    with settings(spark, {HOT_KEY_ROWS: 20}):
        assert_rows_equal(score_sessions(actions), expected)


def test_anomaly_scores_detect_bots_and_script_below_rate_threshold(
    spark, medium_tables
):
    # Synthetic click script with a human-like dwell time on each page.
    script_rows = make_session(
        "script", [3, 27] * 20, step=20, click_category_id=9, click_product_id=9
    )
    invalid_time_rows = [
        row
        | {"session_id": "untimed", "action_time": row["action_time"].replace("-", "/")}
        for row in script_rows
    ]
    actions = read_actions(spark, medium_tables).union(
        make_df(spark, script_rows + invalid_time_rows)
    )
    result = score_sessions(actions).toPandas()
    assert_rows_equal(
        zip(result.session_id, result.action_count),
        actions.groupBy("session_id").count(),
    )
    bot_session_ids = {
        row[0] for row in run_sql(medium_tables, STREAM_ROBOT_ALERTS_SQL)
    }
    assert result.session_id.is_unique and np.isfinite(result.score).all()
    assert area_under_roc(result.session_id.isin(bot_session_ids), result.score) > 0.98
    assert {"script", "untimed"} <= set(
        result.nlargest(len(result) // 100, "score").session_id
    )


def test_forecast_handles_stale_history_and_weights_recent_days_higher(spark):
    def make_clicks(category, days, count):
        return [
            make_action(time=day * 86400, click_category_id=category) for day in days
        ] * count

    rows = (
        make_clicks(1, range(100), 2)
        + make_clicks(2, range(60), 1)
        + make_clicks(3, range(60, 100), 1)
    )
    result = forecast.backtest(make_df(spark, rows), Cutoff(date(2026, 6, 1))).collect()
    forecasts = {row.category_id: row.forecast for row in result}
    assert forecasts[1] == pytest.approx(2) and 0 < forecasts[2] < forecasts[3]
