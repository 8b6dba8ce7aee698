"""Test cross-entropy difference scores against pure-Python reference n-gram models."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shoptrail.llm.lm_scoring import (
    NgramConfig,
    _ngrams,
    compute_cross_entropy_difference,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents, make_text, with_clashing_columns


def brute_force(rows, target_texts, config):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    word_counts = Counter(word for text in target_texts for word in tokenize(text))
    vocab = {w for w, n in word_counts.items() if n >= 2}

    def iter_ngrams(text):
        padded = ["<s>"] * 2 + [
            word if word in vocab else "<unk>" for word in tokenize(text)
        ]
        for i in range(2, len(padded)):
            yield [
                (tuple(padded[i - context_len : i]), padded[i])
                for context_len in range(config.order)
            ]

    def fit_model(texts):
        ngram_counts = Counter(
            ngram for text in texts for ngrams in iter_ngrams(text) for ngram in ngrams
        )
        context_counts = Counter(context for context, _ in ngram_counts.elements())

        def compute_surprisal(ngrams):
            prob = 1 / (len(vocab) + 1)
            for context, word in ngrams:
                if context_counts[context]:
                    frequency = ngram_counts[context, word] / context_counts[context]
                    prob = config.trust * frequency + (1 - config.trust) * prob
            return -math.log2(prob)

        return lambda text: sum(map(compute_surprisal, iter_ngrams(text))) / len(
            tokenize(text)
        )

    target_loss = fit_model(target_texts)
    corpus_loss = fit_model([text for _, text in rows])
    return [
        (
            (
                doc_id,
                len(tokenize(text)),
                target_loss(text),
                corpus_loss(text),
                target_loss(text) - corpus_loss(text),
            )
            if tokenize(text)
            else (doc_id, 0, None, None, None)
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_models(spark, order):
    target_texts = [make_text(300, seed, "ab") for seed in range(8)] + [
        None,
        "Éa, éa; ÉA!",
    ]
    rows = [
        (n, make_text(10 + 7 * n, 50 + n, "ab" if n % 2 else "abc")) for n in range(40)
    ]
    rows += [(50, None), (51, ""), (52, "?!"), (None, "“Éa” aab"), rows[3]]
    rows += [(53, make_text(5000, 9, "ab"))]
    config = NgramConfig(order, chunk_bytes=4000, shard_words=1500)
    docs = with_clashing_columns(make_documents(spark, rows), "score")
    scores_df = compute_cross_entropy_difference(
        docs, make_documents(spark, enumerate(target_texts)), config
    )
    assert_rows_equal(scores_df, brute_force(rows, target_texts, config))


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    target_df = make_documents(
        spark, enumerate(["a " * 100_000] * 30 + ["twice twice once"])
    )
    docs = make_documents(spark, [(1, "twice"), (2, "once")])
    scores_df = compute_cross_entropy_difference(docs, target_df, NgramConfig(order=1))
    known_loss, unknown_loss = (
        -math.log2(0.7 * count / 3_000_003 + 0.3 / 3) for count in (2, 1)
    )
    losses = dict(scores_df.select("doc_id", "target_loss").collect())
    assert losses == pytest.approx({1: known_loss, 2: unknown_loss}, rel=1e-12)


@pytest.mark.parametrize("base", [1 << 21, 1 << 22, 1 << 40])
def test_ngram_keys_do_not_collide_in_large_vocabularies(base):
    token_ids = np.array(list(product([4, 5, 4 + base // 2, base - 1], repeat=3)))
    ngrams = _ngrams(token_ids.ravel(), np.full(len(token_ids), 3), 3, base)
    assert len(np.unique(ngrams[:, 0, 2::3])) == 4 + 4**2 + 4**3


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(spark):
    docs = make_documents(spark, [(1, "a b"), (2, None)])
    empty_df = make_documents(spark, [])
    expected = [(1, 2, 0.0, 0.0, 0.0), (2, 0, None, None, None)]
    assert_rows_equal(compute_cross_entropy_difference(docs, empty_df), expected)
    assert_rows_equal(compute_cross_entropy_difference(empty_df, docs), [])
