"""Compare the random-walk analyses with NumPy reference solutions."""

import numpy as np
import pytest

from shoptrail.operators.page_graph import PageGraph
from tests import odd_shop
from tests.helpers import assert_rows_equal, make_df, group_by_key, make_session

GOAL_PAGE = 7

# Extend odd_shop with a disconnected component, a dangling node and a cycle with a very low exit probability.
ROWS = [
    *odd_shop.actions(),
    *make_session("island", [40, 41, 40]),
    *make_session("dead end", [1, 42]),
    *make_session("loop", [50, 51] * 2000 + [GOAL_PAGE]),
]
PAGES = sorted({row["page_id"] for row in ROWS})


@pytest.fixture(scope="module")
def graph(spark):
    return PageGraph.of(make_df(spark, ROWS), block_size=len(PAGES) // 4)


@pytest.fixture(scope="module")
def counts():
    """Return the transition count matrix and the per-page action and session start counts."""
    num_pages = len(PAGES)
    transitions = np.zeros((num_pages, num_pages))
    views = np.zeros(num_pages)
    starts = np.zeros(num_pages)
    sessions = group_by_key(
        (r["session_id"], (r["action_time"], r["page_id"])) for r in ROWS
    )
    for actions in sessions.values():
        path = [PAGES.index(page) for _, page in sorted(actions)]
        np.add.at(transitions, (path[:-1], path[1:]), 1)
        np.add.at(views, path, 1)
        starts[path[0]] += 1
    return transitions, views, starts


def reference_goal_probabilities(transitions, views, removed_page=GOAL_PAGE):
    transition_probs = transitions / views[:, None]
    transition_probs[[PAGES.index(GOAL_PAGE), PAGES.index(removed_page)]] = 0
    return np.linalg.solve(
        np.eye(len(PAGES)) - transition_probs, np.equal(PAGES, GOAL_PAGE).astype(float)
    )


def test_importance_matches_stationary_distribution(graph, counts):
    transitions, n = counts[0], len(PAGES)
    out_degree = transitions.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_degree > 0, 0.85 * transitions / np.maximum(out_degree, 1) + 0.15 / n, 1 / n
    )
    stationary_probs = np.linalg.matrix_power(transition_probs, 1024)[0]
    assert_rows_equal(
        graph.importance(),
        zip(PAGES, stationary_probs, map(int, transitions.sum(axis=0))),
    )


def test_goal_probability_is_exact_at_zero_and_one(graph, counts):
    transitions, views, _ = counts
    result = graph.goal_probability(GOAL_PAGE).collect()
    assert_rows_equal(
        result,
        zip(PAGES, map(int, views), reference_goal_probabilities(transitions, views)),
    )
    probs = {row.page_id: row.goal_probability for row in result}
    assert (probs[GOAL_PAGE], probs[40], probs[41], probs[42]) == (1.0, 0.0, 0.0, 0.0)


def test_removal_effect_matches_recomputing_without_each_page(graph, counts):
    transitions, views, starts = counts
    probs = {
        page: reference_goal_probabilities(transitions, views, page)
        @ starts
        / starts.sum()
        for page in PAGES
    }
    assert_rows_equal(
        graph.removal_effect(GOAL_PAGE),
        [(page, probs[GOAL_PAGE], probs[page]) for page in PAGES if page != GOAL_PAGE],
    )


def test_unknown_page_is_unreachable(graph):
    assert {row.goal_probability for row in graph.goal_probability(999).collect()} == {
        0.0
    }
    assert_rows_equal(graph.removal_effect(999), [(page, 0.0, 0.0) for page in PAGES])
    assert_rows_equal(graph.click_depth(999), [(page, None, None) for page in PAGES])
