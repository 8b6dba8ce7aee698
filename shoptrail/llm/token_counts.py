"""Exact token counts, including for texts too long to encode in a single call.

Long texts are split into overlapping chunks that are encoded independently, with offsets. Tokens
near a chunk's edges may differ from those of the full text, but the tokenizer resynchronizes: it
splits words from left to right and encodes each independently. Once two chunks start a word at the
same offset, away from both edges, their subsequent tokens match. Adjacent chunks are merged at the
first such boundary where the whole word and its tokens are identical in both. If any overlap has no
common boundary, the text is retried with larger overlaps.
"""

import os
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from shoptrail.llm.arrays import Words, iter_text_slices
from shoptrail.llm.rows import join_results, build_row_key
from shoptrail.plans.ranges import repartition_evenly
from shoptrail.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    materialize_and_clean_up,
)

# Bytes of text encoded per call. The encodings use about 100 times as much memory.
_SLICE_BYTES = 1 << 18

# Bytes of text per slice when deduplicating words before encoding.
_WORD_SLICE_BYTES = 16 << 20

_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a ``tokenizers`` tokenizer, given as its JSON ``definition``.

    No special tokens are added, and truncation and padding are disabled. Texts longer than
    ``chunk_chars`` are split into chunks of that length, extended ``overlap_chars`` into the next.

    Set ``drops_white_space`` if the tokenizer splits on whitespace and emits no tokens for it.
    For single-chunk texts, each distinct word is then encoded only once per slice.
    """

    definition: str
    chunk_chars: int = 32_768
    overlap_chars: int = 512
    drops_white_space: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars <= self.chunk_chars:
            raise ValueError("the overlap must be positive and no longer than a chunk")
        whitespace = pa.array([string.whitespace])
        if (
            self.drops_white_space
            and _counts(_load_tokenizer(self.definition), whitespace).any()
        ):
            raise ValueError("this tokenizer does not drop white space")

    @classmethod
    def from_file(cls, path: str, **options: int) -> "TokenCounter":
        """Read the definition eagerly on the driver so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), **options)

    def count(self, docs: DataFrame) -> DataFrame:
        """Add an ``n_tokens`` column to ``docs``, replacing any existing one.

        Null or empty ``text`` counts as 0. Each row is counted from its own text, even if
        ``doc_id`` is null or duplicated. Empty input produces empty output.
        """
        text = F.col("text")
        is_long = F.length(text) > self.chunk_chars
        long_texts = (
            docs.filter(is_long)
            .select(build_row_key("text").alias("key"), text)
            .distinct()
        )
        counts = materialize_and_clean_up(
            docs.sparkSession, lambda: self._spliced(materialize(long_texts))
        )
        short_text_count = self._whole(F.when(~is_long, text))
        return join_results(
            docs, build_row_key("text"), counts, {"n_tokens": short_text_count}
        )

    def _whole(self, text: Column) -> Column:
        """Count tokens in a single-chunk text, which needs no merging or offsets."""
        definition = self.definition
        count_fn = _count_tokens_by_word if self.drops_white_space else _counts

        @F.arrow_udf("BIGINT")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _load_tokenizer(definition)
            for texts in batches:
                yield pa.array(count_fn(tokenizer, texts))

        return count_tokens(text)

    def _spliced(self, texts: DataFrame) -> DataFrame:
        """Compute ``n_tokens`` per ``key`` from chunks. At worst, a text is retried unsplit."""
        results, overlap = [], self.overlap_chars
        while True:
            chunks = _split_into_chunks(texts, max(self.chunk_chars, overlap), overlap)
            encoded = materialize(self._encoded(repartition_evenly(chunks), overlap))
            counts, num_failed = materialize_with_aggregate(
                _merge_chunk_counts(encoded), F.count_if(F.isnull("n_tokens"))
            )
            results.append(counts.dropna())
            if not num_failed:
                return reduce(DataFrame.union, results)
            texts = materialize(
                texts.join(counts.filter(F.isnull("n_tokens")), "key", "semi")
            )
            overlap *= _GROWTH_FACTOR

    def _encoded(self, chunks: DataFrame, overlap: int) -> DataFrame:
        """Return each chunk's ``n_tokens`` and its ``head`` and ``tail`` overlap boundaries."""
        definition = self.definition
        boundaries = "ARRAY<STRUCT<word BIGINT, tokens_before BIGINT>>"
        arrow_boundaries = pa.list_(
            pa.struct({"word": pa.int64(), "tokens_before": pa.int64()})
        )
        fields = {
            "n_tokens": pa.int64(),
            "head": arrow_boundaries,
            "tail": arrow_boundaries,
        }

        @F.arrow_udf(f"n_tokens BIGINT, head {boundaries}, tail {boundaries}")
        def encode_chunks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            tokenizer = _load_tokenizer(definition)
            # A chunk edge can split a special token, and a word's end can depend on lookahead.
            added_tokens = tokenizer.get_added_tokens_decoder().values()
            margin = 4 + max((len(token.content) for token in added_tokens), default=0)
            for bodies, tails in batches:
                results = []
                for body, tail in zip(bodies, tails):
                    body, tail = body.as_py(), tail.as_py()
                    chunk = body + tail
                    words = _words(tokenizer.encode(chunk, add_special_tokens=False))
                    head_boundaries = _find_overlap_boundaries(
                        chunk, words, 0, min(overlap, len(body)), margin
                    )
                    tail_boundaries = _find_overlap_boundaries(
                        chunk, words, len(body), len(chunk), margin
                    )
                    results.append(
                        (
                            sum(len(word[-1]) for word in words),
                            head_boundaries,
                            tail_boundaries,
                        )
                    )
                yield pa.array(results, pa.struct(fields))

        return chunks.select(
            "key", "chunk", encode_chunks("body", "tail").alias("encoded")
        ).select("key", "chunk", "encoded.*")


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark allocates one core per task, but the library uses all available cores by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _counts(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for part in iter_text_slices(texts, _SLICE_BYTES):
        strings = texts[part].fill_null("").to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        counts[part] = list(map(len, encodings))
    return counts


def _count_tokens_by_word(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for part in iter_text_slices(texts, _WORD_SLICE_BYTES):
        words = Words.of(texts[part])
        tokens_per_word = _counts(tokenizer, words.distinct).take(words.indices)
        counts[part] = np.bincount(words.owners(), tokens_per_word, len(words.counts))
    return counts


def _split_into_chunks(texts: DataFrame, length: int, overlap: int) -> DataFrame:
    """Split texts into one ``body`` per ``chunk``, with the start of the next body as its ``tail``.

    A remainder too short for a full overlap is appended to the last body.
    """
    pattern = rf"(?s).{{1,{length}}}+(?:.{{0,{overlap}}}+\z)?"
    split_texts = texts.select(
        "key", F.regexp_extract_all("text", F.lit(pattern), 0).alias("bodies")
    )

    def build_chunk(body: Column, index: Column) -> Column:
        tail = F.coalesce(
            F.substring(F.get("bodies", index + 1), 1, overlap), F.lit("")
        )
        return F.struct(index.alias("chunk"), body.alias("body"), tail.alias("tail"))

    return split_texts.select("key", F.inline(F.transform("bodies", build_chunk)))


def _words(encoding: Encoding) -> list[tuple[int, int, int, list[int]]]:
    """Return ``(start, end, preceding token count, token ids)`` for each word."""
    ids = encoding.ids
    offsets = encoding.offsets
    words = []
    start = 0
    for _, tokens in groupby(encoding.word_ids):
        stop = start + sum(1 for _ in tokens)
        words.append((offsets[start][0], offsets[stop - 1][1], start, ids[start:stop]))
        start = stop
    return words


def _find_overlap_boundaries(
    chunk: str, words: list, overlap_start: int, overlap_end: int, margin: int
) -> list[tuple[int, int]]:
    """Return ``(hash, preceding token count)`` for words at least ``margin`` inside an overlap.

    The hash covers the word's relative offsets and token ids. Words that start with a combining
    mark or mid-character are skipped because Unicode normalization can cross that boundary.
    """
    return [
        (
            xxhash.xxh3_64_intdigest(
                repr((start - overlap_start, end - overlap_start, ids)).encode()
            )
            >> 1,
            tokens_before,
        )
        for previous, (start, end, tokens_before, ids) in pairwise(words)
        if overlap_start + margin <= start < end <= overlap_end - margin
        and previous[1] <= start
        and not unicodedata.category(chunk[start]).startswith("M")
    ]


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Return ``n_tokens`` per ``key``, or null if any of its overlaps has no common boundary."""
    next_head = F.lead("head").over(Window.partitionBy("key").orderBy("chunk"))
    overlaps = encoded.withColumn("next", next_head).withColumn(
        "common", F.get(F.array_intersect("tail.word", "next.word"), 0)
    )

    def get_tokens_before(column: str) -> Column:
        return F.get(F.filter(column, lambda b: b["word"] == F.col("common")), 0)[
            "tokens_before"
        ]

    # Count up to the boundary, minus the next chunk's tokens before it, to avoid double counting.
    net_count = F.when(F.isnull("next"), F.col("n_tokens")).otherwise(
        get_tokens_before("tail") - get_tokens_before("next")
    )
    total = F.when(F.count(net_count) == F.count("*"), F.sum(net_count))
    return overlaps.groupBy("key").agg(total.alias("n_tokens"))
