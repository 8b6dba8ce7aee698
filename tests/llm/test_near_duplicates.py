"""Test near-duplicate detection against brute force, and SetSketch's theoretical properties."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm import near_duplicates, setsketch
from shoptrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    reference_components,
    count_tiled_rows,
    make_documents,
    make_text,
    with_clashing_columns,
    words,
)


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force(texts, shingle_size, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in reference_components(shingle_sets, edges).items()
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(1)

    def substitute_words(base_words, num_edits):
        replacements = dict(
            zip(
                rng.sample(range(len(base_words)), num_edits),
                words(num_edits, rng.random()),
            )
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(base_words))

    base_words = words(100, 1)
    chain_words = words(160, 2)
    boundary_words = words(22, 3)
    # A large cluster with similarities on both sides of the threshold, and a transitive chain.
    texts = [substitute_words(base_words, rng.randint(1, 4)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 80, 5)]
    # Non-duplicates that share a long passage, and boundary cases sharing 17 and 16 of 20 shingles.
    texts += [f"{make_text(60, 4)} {make_text(12, seed)}" for seed in range(100, 150)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    texts += [None, "", " \t\n", "One", "one\x0b", "one two", "ONE\r\nTWO"]
    texts += ["É", "é", "a\xa0b", "a b"]
    texts += [
        "a a a",
        "a a a a a",
        make_text(30_000, 5),
        make_text(30_000, 5) + " more",
    ] + [texts[0]] * 40
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(texts, start=-20))

    docs = with_clashing_columns(
        make_documents(spark, texts_by_id.items()), "kept", "component_id"
    )
    small_block_config = SimilarityConfig(
        shingle_words=3, threshold=0.85, block_shingles=40_000
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs, small_block_config),
        brute_force(texts_by_id, 3, 85),
    )


def test_skew_from_near_duplicates_and_shared_passages_scales_linearly(
    spark, monkeypatch
):
    duplicate_texts = [f"{make_text(100, 1)} copy{n}" for n in range(1500)]
    overlapping_texts = [
        f"{make_text(80, 2)} {make_text(20, -n)}" for n in range(10, 1510)
    ]
    texts = [*duplicate_texts, *overlapping_texts, f"{overlapping_texts[0]} more"]
    tiled_row_counts = count_tiled_rows(monkeypatch, near_duplicates)
    small_block_config = SimilarityConfig(
        shingle_words=3, threshold=0.85, block_shingles=32_768
    )
    result_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), small_block_config
    )
    expected = [0] * 1500 + list(range(1500, 3000)) + [1500]
    assert_rows_equal(result_df.select("doc_id", "component_id"), enumerate(expected))
    # Under one row per text per band. Pairing the skewed buckets' 16-text blocks would take a million.
    assert (
        sum(tiled_row_counts)
        < len(texts) * setsketch.NUM_REGISTERS // small_block_config.band_width
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text, other = make_text(200, 1), make_text(200, 2)
    rows = [
        (5, text),
        (3, f"{text} end"),
        (3, f"{text} end"),
        (7, other),
        (8, None),
        (9, None),
    ]
    rows += [(None, other), (None, other), (None, text)]
    docs = with_clashing_columns(make_documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (3, f"{text} end"),
        (7, other),
        (8, None),
        (9, None),
        (None, other),
        (None, text),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(make_documents(spark, [])), [])


def elements(count, seed):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("sizes", [(0, 1), (1, 2), (7, 3000), (5000, 5000)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    subsets = [elements(size, seed) for seed, size in enumerate(sizes)]
    merged = setsketch.merge(*map(setsketch.sketch, subsets))
    assert (merged == setsketch.sketch(np.concatenate(subsets))).all()


@pytest.mark.parametrize(
    ("common", "ours", "theirs"), [(170, 15, 15), (170, 0, 30), (60, 40, 100)]
)
def test_joint_estimate_approximates_true_jaccard_similarity(common, ours, theirs):
    union_size = common + ours + theirs
    unions = [elements(union_size, seed) for seed in range(200)]
    estimator = setsketch.JaccardEstimator(
        np.array([setsketch.sketch(union[: common + ours]) for union in unions]),
        np.array([setsketch.sketch(union[ours:]) for union in unions]),
        np.full(200, common + ours),
        np.full(200, common + theirs),
    )
    assert estimator.similarity().mean() == pytest.approx(common / union_size, abs=0.01)
    assert estimator.similarity().std() < 0.035
    assert (estimator.may_reach(0.85) == (common / union_size >= 0.85)).all()


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
    with pytest.raises(ValueError):
        setsketch.band_width(0.001, 1e-4)
