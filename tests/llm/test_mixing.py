"""Test data mixing against an iterative reference allocation and for proportional interleaving."""

from collections import Counter
from itertools import cycle

import pytest

from shoptrail.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.helpers import assert_rows_equal, group_by_key, settings
from tests.llm.corpus import make_documents, make_text, with_clashing_columns

SOURCES = {"big": 400, "B": 30, "a": 150, "é": 120, "small": 5, None: 100}
MAX_DOC_WORDS = 12
ROWS = [
    (1000 * source_index + n, make_text(1 + n * 7 % MAX_DOC_WORDS, n), "en", source)
    for source_index, (source, count) in enumerate(SOURCES.items())
    for n in range(count)
]
RECIPE = MixConfig((5, 2, 1), scale=1.5, epochs=2)


def allocate_targets(sizes, config):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(config.weights)))
    targets = {}
    while True:
        words_per_weight = (
            config.scale * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped = [
            s
            for s, weight in weights.items()
            if weight * words_per_weight > config.epochs * sizes[s]
        ]
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = config.epochs * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return plan_mix(
            with_clashing_columns(make_documents(spark, ROWS), "target"), RECIPE
        ).collect()


def test_each_source_is_within_tolerance_of_target(plan):
    by_source = group_by_key((row.source, row) for row in plan)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    assert_rows_equal(
        [row[:2] for row in plan], [(row[0], len(row[1].split())) for row in ROWS]
    )
    for source, target in allocate_targets(sizes, RECIPE).items():
        rows = by_source[source]
        source_stats = {(row.source_size, row.target) for row in rows}
        assert list(source_stats) == [(sizes[source], pytest.approx(target))]
        assert sum(row.taken for row in rows) == pytest.approx(
            target, abs=2 * MAX_DOC_WORDS
        )
        repeat_counts = {row.taken / row.size for row in rows}
        assert repeat_counts <= {0, 1} or repeat_counts <= {1, 2}
    assert (
        0 <= 1.5 * sum(sizes.values()) - sum(row.taken for row in plan) < MAX_DOC_WORDS
    )


def test_mix_matches_plan_and_interleaves_sources_proportionally(spark, plan):
    docs = with_clashing_columns(make_documents(spark, ROWS[::-1]))
    mixed_df = mix_documents(docs, RECIPE)
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.collect()
    targets = {row.source: row.target for row in plan}
    expected_counts = Counter({row.doc_id: row.taken // row.size for row in plan})
    assert Counter(row.doc_id for row in rows) == expected_counts
    emitted_words = Counter()
    for row in rows:
        emitted_words[row.source] += len(row.text.split())
        progress = emitted_words.total() / sum(targets.values())
        assert all(
            abs(emitted_words[s] - progress * target) <= 3 * MAX_DOC_WORDS
            for s, target in targets.items()
        )


def test_handles_named_weights_and_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \n", None, "empty"),
        (3, "x y", None, "unnamed"),
    ]
    rows += [(None, "x\ty", None, "a")] * 2 + [(4, make_text(30_000, 1), None, None)]
    config = MixConfig({"a": 1, None: 1, "empty": 1, "absent": 1}, scale=9, epochs=3)
    expected = [
        (1, 0, 4, 12.0, 0, "a"),
        (2, 0, 0, 0.0, 0, "empty"),
        (3, 2, 2, 0.0, 0, "unnamed"),
    ]
    expected += [(None, 2, 4, 12.0, 6, "a")] * 2 + [
        (4, 30_000, 30_000, 90_000.0, 90_000, None)
    ]
    assert_rows_equal(plan_mix(make_documents(spark, rows), config), expected)


def test_empty_input_returns_empty_mix(spark):
    assert_rows_equal(mix_documents(make_documents(spark, []), RECIPE), [])
