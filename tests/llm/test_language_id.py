"""Test language identification against exhaustive segmentation and on synthetic languages."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.language_id import LanguageModel, Vocabulary, compute_log_likelihoods
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents, make_text, with_clashing_columns

VOCABULARY = Vocabulary(
    [piece.encode() for piece in (" a", " ab", "ab", "ba", "abab", "é", "bé")]
)
ALPHABETS = {"xa": "abcde", "xb": "cdefg", "xc": "αβγδ"}


def segmentations(remaining):
    if not remaining:
        return [[]]
    prefixes = [
        (n, piece)
        for n, piece in enumerate(VOCABULARY.pieces)
        if remaining.startswith(piece)
    ]
    return [
        [n, *tail]
        for n, piece in prefixes
        for tail in segmentations(remaining[len(piece) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    texts = {
        "Ababab, bé! 42": ["ababab", "bé"],
        "茶 ab ab": ["茶", "ab", "ab"],
        "": [],
        None: [],
    }

    def compute_word_log_likelihood(word):
        return np.log(
            sum(probs[path].prod(axis=0) for path in segmentations(f" {word}".encode()))
        )

    expected = [
        sum(map(compute_word_log_likelihood, words), np.zeros(2))
        for words in texts.values()
    ]
    actual = compute_log_likelihoods(VOCABULARY, probs, pa.array(list(texts)))
    assert actual == pytest.approx(np.array(expected))


def test_em_iteration_weights_segmentations_by_probability(spark):
    vocab_size = len(VOCABULARY.pieces)
    expected_counts = np.zeros(len(VOCABULARY.pieces))
    for word in (b" abab", b" abab", b" ba"):
        paths = segmentations(word)
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                vocab_size ** -len(path)
                / sum(vocab_size ** -len(other) for other in paths),
            )
    docs = make_documents(spark, [(1, "abab ba abab", "xa")])
    model = LanguageModel.fit(docs, VOCABULARY, sweeps=1)
    assert model.chances[:, 0] == pytest.approx(
        expected_counts / expected_counts.sum(), rel=0.002, abs=1e-5
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text(40, n, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    edge_cases = [(1, None, "xa"), (2, "abc", None), (3, "", "xb")]
    return LanguageModel.fit(
        make_documents(spark, rows + edge_cases), VOCABULARY, texts_per_language=15
    )


def test_identifies_unseen_texts_and_handles_edge_cases(spark, model):
    # The long text switches language early on, and one word exceeds the maximum lattice length.
    mixed_text = f"{make_text(2000, 1, 'abcde')} {make_text(30_000, 2, 'cdefg')}"
    expected_langs = {None: "und", "": "und", "12 + 3 🙂": "und"}
    expected_langs |= {"ΑΒΓ": "xc", mixed_text: "xb", "ab" * 5000: "xa"}
    rows = [(None, text, "wrong label") for text in expected_langs] * 2
    docs = with_clashing_columns(make_documents(spark, rows), "score")
    result_df = model.identify(docs)
    assert result_df.columns == [*docs.columns, "lang_pred"]
    predictions = result_df.select("text", "lang_pred", "score").collect()
    assert_rows_equal(
        [row[:2] for row in predictions], list(expected_langs.items()) * 2
    )
    assert all(
        math.isclose(row.score, row.lang_pred != "und", abs_tol=0.01)
        for row in predictions
    )


def test_rejects_texts_without_confident_prediction(spark, model):
    docs = make_documents(
        spark, enumerate([None, "?", "zzz", make_text(9, 99, "abcde")])
    )
    assert_rows_equal(model.recognised(docs).select("doc_id"), [(3,)])


def test_unseen_script_is_not_accepted_as_majority_language(spark):
    train_df = make_documents(spark, [(1, make_text(200, 1, "abc"), "xa")])
    monolingual_model = LanguageModel.fit(train_df, VOCABULARY, sweeps=1)
    docs = make_documents(
        spark, enumerate([make_text(20, 2, "茶葉語"), make_text(20, 3, "abc")])
    )
    assert_rows_equal(monolingual_model.recognised(docs).select("doc_id"), [(1,)])


def test_model_fitted_without_labels_predicts_undetermined(spark, model):
    docs = make_documents(spark, [(1, "abc"), (2, None)])
    empty_model = LanguageModel.fit(docs, VOCABULARY)
    assert_rows_equal(
        empty_model.identify(docs).select("lang_pred", "score"), [("und", 0.0)] * 2
    )
    assert_rows_equal(empty_model.recognised(docs).select("doc_id"), [(1,)])
    assert_rows_equal(model.identify(make_documents(spark, [])), [])
