"""Score texts by how much better a target language model predicts them than a background model.

Implements the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model
Training Data", 2010. Both n-gram models use the same order, smoothing and vocabulary, which is
built from the target texts.

The n-gram counts cover all texts and grow with the corpus, so they are sharded by n-gram hash and
never broadcast. Texts are processed in chunks: each chunk requests the counts of its distinct
n-grams from the shards and is joined with the responses. An n-gram is therefore shuffled once per
chunk regardless of its frequency, and in compressed arrays rather than as a row. The vocabulary
grows with the target, so it is also sharded, and chunks first look up their word IDs in it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    Words,
    concat_ranges,
    mix_hash64,
    iter_text_slices,
    normalize_texts,
)
from shoptrail.plans.hot_keys import get_shuffle_partitions
from shoptrail.storage.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_aggregate,
    materialize_and_clean_up,
)

# An n-gram is encoded as an integer whose digits are word IDs, in a base that fits the vocabulary.
# Three IDs are reserved: a wildcard for counting contexts, start of text, and unknown word.
_ANY, _START, _UNKNOWN = 1, 2, 3

# Words that occur only once in the target are used to estimate its unknown-word probability.
_MIN_WORD_COUNT = 2

_TEXTS_SCHEMA = "ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
_REQUESTS_SCHEMA = "shard BIGINT, chunk BIGINT, gaps BINARY"
_SCORES_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, target_loss DOUBLE, background_loss DOUBLE"
)


@dataclass(frozen=True)
class NgramConfig:
    """Configuration shared by the target and background models.

    The vocabulary contains every word that occurs at least twice in the target texts, with no size
    limit. All other words map to a single unknown token. Smoothing uses linear interpolation: at
    each order up to ``order``, the relative frequency given a known context has weight ``trust``
    and the next lower order has the remainder, down to a uniform distribution.

    Each chunk holds ``chunk_bytes`` of text, and there is one shard per ``shard_words`` words.
    """

    order: int = 2
    trust: float = 0.7
    chunk_bytes: int = 4 << 20
    shard_words: int = 4 << 20

    def __post_init__(self) -> None:
        if not (1 <= self.order <= 3 and 0 < self.trust < 1):
            raise ValueError("need an order of 1 to 3 and a trust in (0, 1)")


def compute_cross_entropy_difference(
    docs: DataFrame, target: DataFrame, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Score every row of ``docs`` against the texts of ``target``, with ``docs`` as background.

    Returns ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss`` in mean bits per word,
    and their difference, ``score``. Lower scores are closer to the target. Case and punctuation are
    ignored, and texts are never truncated.

    Only ``doc_id`` and ``text`` are read. A text that is null or has no words gets null losses and
    a null score. Duplicate rows and rows with a null ID are each counted and returned. With no
    target text, all words are unknown and every score is 0. Empty input returns no rows.
    """

    def compute_scores() -> DataFrame:
        outer_scratch = ScratchFolder(docs.sparkSession)
        with ScratchFolder(docs.sparkSession):
            tokenized, total_words = _build_chunks(docs, target, config)
            num_shards = max(
                get_shuffle_partitions(docs),
                math.ceil(total_words / config.shard_words),
            )
            vocabulary, vocab_size, max_shard_size = _build_vocabulary(
                tokenized.where("is_target"), num_shards
            )
            chunks = outer_scratch.keep(
                _encode_chunks(
                    tokenized, _lookup_word_ids(tokenized, vocabulary, num_shards)
                )
            )
        base = _UNKNOWN + 1 + max_shard_size * num_shards
        responses = _build_shard_responses(
            _build_shard_requests(chunks, config.order, base, num_shards)
        )

        def score_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
            return _compute_losses(
                chunk, chunk_responses, vocab_size + 1, base, num_shards, config
            )

        cogrouped = (
            chunks.where("NOT is_target")
            .groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
        )
        difference = F.col("target_loss") - F.col("background_loss")
        return cogrouped.applyInArrow(score_chunk, _SCORES_SCHEMA).withColumn(
            "score", difference
        )

    return materialize_and_clean_up(docs.sparkSession, compute_scores)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with Zstandard after grouping their bytes by significance."""
    byte_planes = np.ascontiguousarray(values, "<i8").reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<i8").ravel()


def _build_chunks(
    docs: DataFrame, target: DataFrame, config: NgramConfig
) -> tuple[DataFrame, int]:
    """Tokenize both corpora and return one materialized row per ``chunk``, plus the word count.

    ``words`` holds a chunk's sorted distinct word hashes, and ``places`` each token's index in it.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], config.chunk_bytes):
                words = Words.of(normalize_texts(batch["text"][text_slice]))
                hashes, hash_indices = np.unique(
                    words.distinct_hashes(), return_inverse=True
                )
                doc_ids = pa.ListArray.from_arrays(
                    [0, len(words.counts)], batch["doc_id"][text_slice]
                )
                yield pa.record_batch(
                    {
                        "ids": doc_ids,
                        "lengths": [words.counts],
                        "words": [_compress_ints(hashes.view(np.int64))],
                        "places": [_compress_ints(hash_indices.take(words.indices))],
                    }
                )

    def chunk_corpus(df: DataFrame, is_target: bool) -> DataFrame:
        texts = df.select(F.col("doc_id").cast("bigint"), "text")
        chunks = texts.mapInArrow(
            tokenize, f"{_TEXTS_SCHEMA}, words BINARY, places BINARY"
        )
        return chunks.withColumn("is_target", F.lit(is_target))

    all_chunks = chunk_corpus(docs, False).union(
        chunk_corpus(target.withColumn("doc_id", F.lit(0)), True)
    )
    total_words = F.sum(
        F.aggregate("lengths", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    )
    chunks_with_ids = all_chunks.withColumn("chunk", F.monotonically_increasing_id())
    return materialize_with_aggregate(
        chunks_with_ids, F.coalesce(total_words, F.lit(0))
    )


def _assign_word_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign shards by hash range, so words sorted by hash are also sorted by shard."""
    return ((hashes.view(np.uint64) >> 32) * num_shards >> 32).view(np.int64)


def _build_vocabulary(
    target_chunks: DataFrame, num_shards: int
) -> tuple[DataFrame, int, int]:
    """Materialize each shard's ``known`` words in descending order of frequency.

    Returns the vocabulary, its total size and the size of its largest shard.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            hashes = _decompress_ints(row["words"])
            counts = np.bincount(_decompress_ints(row["places"]))
            shard_ids = _assign_word_shards(hashes, num_shards)
            yield pa.record_batch({"shard": shard_ids, "word": hashes, "n": counts})

    schema = "shard BIGINT, word BIGINT, n BIGINT"
    partial_counts = target_chunks.select("words", "places").mapInArrow(
        count_words, schema
    )
    word_counts = partial_counts.groupBy("shard", "word").agg(F.sum("n").alias("n"))
    ranked_words = F.sort_array(F.collect_list(F.struct("n", "word")), asc=False)[
        "word"
    ]
    shard_vocabs = (
        word_counts.where(F.col("n") >= _MIN_WORD_COUNT)
        .groupBy("shard")
        .agg(ranked_words.alias("known"))
    )
    vocabulary = materialize(shard_vocabs)
    shard_size = F.array_size("known")
    vocab_size, max_shard_size = vocabulary.agg(
        F.sum(shard_size), F.max(shard_size)
    ).first()
    return vocabulary, vocab_size or 0, max_shard_size or 0


def _lookup_word_ids(
    chunks: DataFrame, vocabulary: DataFrame, num_shards: int
) -> DataFrame:
    """Look up the IDs (``digits``) of each chunk's distinct words, one row per chunk and shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            hashes = _decompress_ints(row["words"])
            shard_ids, offsets = np.unique(
                _assign_word_shards(hashes, num_shards), return_index=True
            )
            if len(shard_ids):
                deltas = [
                    _compress_ints(np.diff(part, prepend=0))
                    for part in np.split(hashes, offsets[1:])
                ]
                chunk_ids = np.full(len(shard_ids), row["chunk"])
                yield pa.record_batch(
                    {"shard": shard_ids, "chunk": chunk_ids, "gaps": deltas}
                )

    def build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in groupby(_iter_rows(batches), lambda row: row["shard"]):
            vocab_index = pd.Index([], np.int64)
            for row in rows:
                if row["chunk"] is None:
                    vocab_index = pd.Index(row["known"], np.int64)
                    continue
                ranks = vocab_index.get_indexer(_decompress_ints(row["gaps"]).cumsum())
                word_ids = np.where(
                    ranks < 0, _UNKNOWN, _UNKNOWN + 1 + ranks * num_shards + shard_id
                )
                response = [row["chunk"]], [shard_id], [_compress_ints(word_ids)]
                yield pa.record_batch(dict(zip(("chunk", "shard", "digits"), response)))

    requests = chunks.select("chunk", "words").mapInArrow(
        build_requests, _REQUESTS_SCHEMA
    )
    partitioned = _repartition_by_shard(
        requests.unionByName(vocabulary, allowMissingColumns=True)
    )
    ordered = partitioned.sortWithinPartitions("shard", F.asc_nulls_first("chunk"))
    return ordered.mapInArrow(
        build_responses, "chunk BIGINT, shard BIGINT, digits BINARY"
    )


def _encode_chunks(chunks: DataFrame, word_ids: DataFrame) -> DataFrame:
    """Replace chunk-local word indices with global word IDs (``digits``)."""

    def encode_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        ids_by_shard = map(
            _decompress_ints, responses.sort_by("shard")["digits"].to_pylist()
        )
        id_lookup = np.concatenate([np.empty(0, np.int64), *ids_by_shard])
        encoded = _compress_ints(
            id_lookup.take(_decompress_ints(chunk["places"][0].as_py()))
        )
        return chunk.drop_columns("places").append_column("digits", pa.array([encoded]))

    cogrouped = chunks.drop("words").groupBy("chunk").cogroup(word_ids.groupBy("chunk"))
    schema = f"{_TEXTS_SCHEMA}, is_target BOOLEAN, chunk BIGINT, digits BINARY"
    return cogrouped.applyInArrow(encode_chunk, schema)


def _ngrams(
    word_ids: np.ndarray, lengths: np.ndarray, order: int, base: int
) -> np.ndarray:
    """Encode the n-gram ending at each word and its context, with shape (order, 2, words).

    An n-gram whose encoding would overflow int64 is identified by a 64-bit hash, as words are.
    """
    positions = concat_ranges(lengths)
    ngrams = np.empty((order, 2, len(word_ids)), np.int64)
    context = np.zeros_like(word_ids)
    for lag in range(order):
        if lag:
            lagged_ids = np.where(positions >= lag, np.roll(word_ids, lag), _START)
            if base ** (lag + 1) <= 1 << 63:
                context += lagged_ids * base**lag
            else:
                context = mix_hash64((context + lagged_ids).view(np.uint64)).view(
                    np.int64
                )
        ngrams[lag] = context + word_ids, context + _ANY
    return ngrams


def _argsort_by_shard(
    ngrams: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably reorder sorted n-grams by shard, and the sorted shard IDs."""
    shard_ids = (mix_hash64(ngrams.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    sort_indices = shard_ids.argsort(kind="stable")
    return sort_indices, shard_ids[sort_indices]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 16):
            yield from batch[start : start + 16].to_pylist()


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    """Assign shards to partitions round-robin. Hashing would give some four and others none."""
    return df.repartitionById(get_shuffle_partitions(df), F.col("shard").cast("int"))


def _build_shard_requests(
    chunks: DataFrame, order: int, base: int, num_shards: int
) -> DataFrame:
    """Build one request per chunk and shard, with delta-encoded n-grams and their counts."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            all_ngrams = _ngrams(
                _decompress_ints(row["digits"]), np.array(row["lengths"]), order, base
            )
            ngrams, counts = np.unique(all_ngrams, return_counts=True)
            sort_indices, ngram_shards = _argsort_by_shard(ngrams, num_shards)
            shard_ids, offsets = np.unique(ngram_shards, return_index=True)
            indices_by_shard = np.split(sort_indices, offsets[1:])
            if len(shard_ids):
                yield pa.record_batch(
                    {
                        "shard": shard_ids.astype(np.int64),
                        "chunk": np.full(len(shard_ids), row["chunk"]),
                        "gaps": [
                            _compress_ints(np.diff(ngrams[indices], prepend=0))
                            for indices in indices_by_shard
                        ],
                        "counts": [
                            _compress_ints(counts[indices])
                            for indices in indices_by_shard
                        ],
                        "is_target": np.full(len(shard_ids), row["is_target"]),
                    }
                )

    return chunks.drop("ids").mapInArrow(
        build_requests, f"{_REQUESTS_SCHEMA}, counts BINARY, is_target BOOLEAN"
    )


class _ShardCounts:
    """Incrementally aggregates the target and background n-gram counts of one shard."""

    def __init__(self) -> None:
        self._ngrams = [np.empty(0, np.int64)]
        self._counts = [np.empty((2, 0), np.int64)]
        self._waiting = 0

    def add(self, ngrams: np.ndarray, counts: np.ndarray, is_target: bool) -> None:
        self._ngrams.append(ngrams)
        self._counts.append(np.outer([is_target, not is_target], counts))
        self._waiting += len(ngrams)
        if self._waiting > max(len(self._ngrams[0]), 1 << 20):
            self._sum()

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        if self._waiting:
            self._sum()
        return self._counts[0].take(self._ngrams[0].searchsorted(ngrams), axis=1)

    def _sum(self) -> None:
        ngrams, ngram_indices = np.unique(
            np.concatenate(self._ngrams), return_inverse=True
        )
        sums = [
            np.bincount(ngram_indices, counts)
            for counts in np.concatenate(self._counts, axis=1)
        ]
        self._ngrams, self._counts, self._waiting = (
            [ngrams],
            [np.array(sums, np.int64)],
            0,
        )


def _build_shard_responses(requests: DataFrame) -> DataFrame:
    """Aggregate n-gram counts per shard and return the totals each background chunk requested."""

    def build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in groupby(_iter_rows(batches), lambda row: row["shard"]):
            shard_counts = _ShardCounts()
            pending_requests = []
            for row in rows:
                shard_counts.add(
                    _decompress_ints(row["gaps"]).cumsum(),
                    _decompress_ints(row["counts"]),
                    row["is_target"],
                )
                if not row["is_target"]:
                    pending_requests.append((row["chunk"], row["gaps"]))
            for chunk_id, deltas in pending_requests:
                response = (
                    [chunk_id],
                    [shard_id],
                    [
                        _compress_ints(
                            shard_counts.look_up(_decompress_ints(deltas).cumsum())
                        )
                    ],
                )
                yield pa.record_batch(dict(zip(("chunk", "shard", "counts"), response)))

    ordered = _repartition_by_shard(requests).sortWithinPartitions("shard")
    return ordered.mapInArrow(
        build_responses, "chunk BIGINT, shard BIGINT, counts BINARY"
    )


def _compute_losses(
    chunk: pa.Table,
    responses: pa.Table,
    num_symbols: int,
    base: int,
    num_shards: int,
    config: NgramConfig,
) -> pa.Table:
    """Compute the mean loss of each text in a chunk under both models."""
    lengths = chunk["lengths"][0].values.to_numpy()
    ngrams = _ngrams(
        _decompress_ints(chunk["digits"][0].as_py()), lengths, config.order, base
    )
    ngram_indices, distinct_ngrams = pd.factorize(
        ngrams.ravel(), sort=True, size_hint=1 << 16
    )
    counts = np.zeros((2, len(distinct_ngrams)))
    if len(distinct_ngrams):
        packed_counts = responses.sort_by("shard")["counts"].to_pylist()
        shard_counts = np.concatenate(
            [_decompress_ints(packed).reshape(2, -1) for packed in packed_counts],
            axis=1,
        )
        counts[:, _argsort_by_shard(distinct_ngrams, num_shards)[0]] = shard_counts

    columns = {"doc_id": chunk["ids"][0].values, "n_words": lengths}
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    for loss_col, model_counts in zip(("target_loss", "background_loss"), counts):
        probs = np.full(len(doc_indices), 1 / num_symbols)
        for ngram_counts, context_counts in model_counts.take(ngram_indices).reshape(
            ngrams.shape
        ):
            interpolated = (
                config.trust * ngram_counts / np.maximum(context_counts, 1)
                + (1 - config.trust) * probs
            )
            probs = np.where(context_counts > 0, interpolated, probs)
        total_bits = np.bincount(doc_indices, -np.log2(probs), len(lengths))
        columns[loss_col] = pa.array(
            total_bits / np.maximum(lengths, 1), mask=lengths == 0
        )
    return pa.table(columns)
