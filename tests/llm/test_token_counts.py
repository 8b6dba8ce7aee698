"""Test that chunked token counts match encoding each text in a single pass."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shoptrail.llm.token_counts import TokenCounter
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents, make_text, with_clashing_columns

# Synthetic fragments that tokenize differently when split or taken out of context.
FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> it's 'll '''s ?! 123 İİ ΟΔΟΣ 茶葉 🙂🙂 한".split(),
    *["é", "a" + "̣" * 40 + "̂", " ", " ", "   ", "\r\n", "\xa0", " word", " and "],
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_token_counts_are_independent_of_chunking(spark, name, by_word):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(600))) for _ in range(80)]
    texts += [
        "".join(rng.choices([*FRAGMENTS, *"\t\v\f\x1c\0\u0301"], k=12))
        for _ in range(500)
    ]
    texts += [
        make_text(200, 2)[:length] for length in (199, 200, 201, 320, 321, 400, 401)
    ]
    # In these texts, an overlap has no boundary until it is wider than the word or whitespace run.
    texts += [
        f"{make_text(90, 3)} {'ab' * 300} {make_text(900, 4)}",
        "x" * 3000,
        f"a{' ' * 900}b",
    ]
    rows = [
        *enumerate([*texts, None, ""]),
        (None, texts[0]),
        (1, texts[1]),
        (1, texts[2]),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "n_tokens")

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (n, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for n, text in rows
    ]
    options = dict(chunk_chars=200, overlap_chars=120, drops_white_space=by_word)
    counter = TokenCounter.from_file(tokenizer_file(name), **options)
    result = counter.count(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "n_tokens"), expected)


def test_rejects_per_word_counting_when_tokenizer_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TokenCounter.from_file(
            tokenizer_file("byte_bpe_50k.json"), drops_white_space=True
        )


def test_empty_input_returns_no_rows(spark):
    counter = TokenCounter.from_file(tokenizer_file("word_bpe_49k.json"))
    assert_rows_equal(counter.count(make_documents(spark, [])), [])
