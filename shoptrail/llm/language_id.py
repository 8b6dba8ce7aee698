"""Language identification using subword unigram models, marginalised over all segmentations.

All languages share the fixed vocabulary of a public SentencePiece model and differ only in their
piece probabilities (Kudo, "Subword Regularization", 2018). Instead of choosing one segmentation,
the forward algorithm sums over all segmentations of a word, and training estimates the
probabilities by expectation-maximisation (EM) over the same lattices. Pieces never cross word
boundaries, so a task scores each distinct word only once per slice.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    Words,
    concat_ranges,
    get_bytes_and_offsets,
    iter_text_slices,
    normalize_texts,
)
from shoptrail.llm.rows import with_struct_fields
from shoptrail.plans.ranges import repartition_evenly
from shoptrail.storage.scratch import ScratchFolder, materialize

UNDETERMINED = "und"

# Longer words are split into chunks so that their probabilities cannot underflow.
_MAX_WORD_BYTES = 30

# Smoothing weights of the shared background distribution in each language, and of the uniform
# distribution within that background. A piece gets the same penalty in every language where it
# was unseen in training.
_SHARED, _EVEN = 0.01, 0.1

# An extra class models text in none of the known languages. These are its prior and its piece
# probability, the latter as a multiple of the probability of a piece unseen in all languages.
_FOREIGN_PRIOR, _FOREIGN_LIFT = 0.001, 4

# Target lattice size (words times languages), chosen so that its arrays fit in the CPU cache.
_LATTICE_CELLS = 1 << 15

# Larger slices mean fewer words are scored repeatedly across slices.
_SLICE_BYTES = 4 << 20


class Vocabulary:
    """Subword pieces stored in a UTF-8 byte trie. A space marks the start of a word.

    Every single byte is also a piece (byte fallback), so any text can be segmented.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def of_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load the non-special pieces of a SentencePiece model. The file is read eagerly."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = [model.id_to_piece(i).replace("▁", " ") for i in ids]
        return cls(
            [piece.encode() for piece in pieces if re.fullmatch(" ?[^ ]+", piece)]
        )

    def arcs(self, word_bytes: np.ndarray, lengths: np.ndarray) -> list[tuple]:
        """Find all piece occurrences in ``word_bytes`` (one word per column, longest first).

        Returns ``(start, end, word_ids, piece_ids)`` tuples ordered by ``start``.
        """
        matches = []
        for start in range(len(word_bytes)):
            word_ids = np.arange(np.count_nonzero(lengths > start))
            nodes = np.full(len(word_ids), -1)
            for end in range(start + 1, len(word_bytes) + 1):
                num_active = word_ids.searchsorted(np.count_nonzero(lengths >= end))
                transitions = 256 * nodes[:num_active] + word_bytes[end - 1].take(
                    word_ids[:num_active]
                )
                nodes = self._steps.get_indexer(transitions)
                matched = np.flatnonzero(nodes >= 0)
                if not len(matched):
                    break
                word_ids = word_ids.take(matched)
                nodes = nodes.take(matched)
                piece_ids = self._piece_at.take(nodes)
                terminal = np.flatnonzero(piece_ids >= 0)
                matches.append(
                    (start, end, word_ids.take(terminal), piece_ids.take(terminal))
                )
        return matches


class _Lattice:
    """Segmentation lattice for a batch of words; ``words`` holds their indices."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        words: np.ndarray,
        word_bytes: np.ndarray,
        lengths: np.ndarray,
    ):
        self.words = words
        self._arcs = vocabulary.arcs(word_bytes, lengths)
        self._ends = lengths, np.arange(len(words))
        self._shape = len(word_bytes) + 1, len(words)

    @classmethod
    def over(
        cls, vocabulary: Vocabulary, word_strings: pa.Array, batch_size: int
    ) -> Iterator["_Lattice"]:
        """Yield lattices for ``word_strings``, in batches of ``batch_size`` similar-length words."""
        data, offsets = get_bytes_and_offsets(word_strings)
        chunk_counts = -(-np.diff(offsets) // _MAX_WORD_BYTES)
        word_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = offsets[word_ids] + _MAX_WORD_BYTES * concat_ranges(chunk_counts)
        lengths = (
            np.minimum(offsets[word_ids + 1] - starts, _MAX_WORD_BYTES).astype(np.int8)
            + 1
        )
        order = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(order), batch_size):
            batch = order[batch_start : batch_start + batch_size]
            positions = starts[batch] + np.arange(-1, lengths[batch[0]] - 1)[:, None]
            word_bytes = data.take(positions, mode="clip")
            word_bytes[0] = ord(" ")
            yield cls(vocabulary, word_ids[batch], word_bytes, lengths[batch])

    def _forward(self, piece_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((*self._shape, *piece_probs.shape[1:]))
        forward[0] = 1
        for start, end, word_ids, piece_ids in self._arcs:
            prefix_probs = forward[start].take(word_ids, axis=0) * piece_probs.take(
                piece_ids, axis=0
            )
            forward[end][word_ids] = forward[end].take(word_ids, axis=0) + prefix_probs
        return forward

    def likelihoods(self, piece_probs: np.ndarray) -> np.ndarray:
        """Return each word's likelihood under each column of ``piece_probs``."""
        return self._forward(piece_probs)[self._ends]

    def expected_uses(
        self, piece_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        forward = self._forward(piece_probs)
        backward = np.zeros(self._shape)
        backward[self._ends] = word_counts / forward[self._ends]
        expected_counts = np.zeros(len(piece_probs))
        for start, end, word_ids, piece_ids in reversed(self._arcs):
            suffix_probs = piece_probs.take(piece_ids) * backward[end].take(word_ids)
            backward[start][word_ids] += suffix_probs
            np.add.at(
                expected_counts, piece_ids, forward[start].take(word_ids) * suffix_probs
            )
        return expected_counts


def _words(texts: pa.Array) -> Words:
    return Words.of(normalize_texts(texts, keep_digits=False))


def compute_log_likelihoods(
    vocabulary: Vocabulary, piece_probs: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return log-likelihoods with one row per text and one column per column of ``piece_probs``."""
    num_languages = piece_probs.shape[1]
    totals = np.zeros((len(texts), num_languages))
    batch_size = max(256, _LATTICE_CELLS // num_languages)
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        words = _words(texts[text_slice])
        word_log_probs = np.zeros((num_languages, len(words.distinct)))
        for lattice in _Lattice.over(vocabulary, words.distinct, batch_size):
            for row, values in zip(
                word_log_probs, np.log(lattice.likelihoods(piece_probs)).T
            ):
                np.add.at(row, lattice.words, values)
        text_ids = words.owners()
        for language, row in enumerate(word_log_probs):
            totals[text_slice, language] = np.bincount(
                text_ids, row.take(words.indices), len(words.counts)
            )
    return totals


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one subword unigram model per language.

    ``chances`` is a probability matrix of shape (pieces, languages), and ``priors`` has one value
    per language. Only the lowercased letters of a text are scored, and texts are never truncated.
    """

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        vocabulary: Vocabulary,
        texts_per_language: int = 5_000,
        sweeps: int = 3,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, ignoring rows where either is null.

        Languages with more than ``texts_per_language`` rows are downsampled to roughly that many
        by text hash. If there is no labelled text, the model has no languages.
        """
        valid_df = labelled_df.select("lang", "text").dropna()
        text_counts = dict(sorted(valid_df.groupBy("lang").count().collect()))
        languages = list(text_counts)
        num_pieces = len(vocabulary.pieces)
        priors = np.array(
            [count / sum(text_counts.values()) for count in text_counts.values()]
        )
        piece_probs = np.full((num_pieces, len(languages)), 1 / num_pieces)
        if languages:
            language_id = (
                F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
            )
            bucket = F.pmod(
                F.xxhash64("text"),
                F.get(F.lit(list(text_counts.values())), language_id),
            )
            sample_df = valid_df.where(bucket < texts_per_language).select(
                language_id.alias("language"), "text"
            )
            with ScratchFolder(valid_df.sparkSession):
                word_counts_df = materialize(
                    repartition_evenly(_count_words_by_language(sample_df))
                )
                for _ in range(sweeps):
                    piece_probs = _estimate_smoothed_probabilities(
                        _compute_expected_counts(
                            word_counts_df, vocabulary, piece_probs
                        )
                    )
        return cls(vocabulary, languages, priors, piece_probs)

    def prediction(self, text: Column) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its posterior, ``score``.

        Ties are broken by language sort order. The result is ``und`` with score 0 if the text is
        null or has no letters, or if the model has no languages. Text in a script that was unseen
        in training scores near 0.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        vocabulary = self.vocabulary
        languages = self.languages
        unknown_probs = np.full(
            len(self.chances), _FOREIGN_LIFT * _SHARED * _EVEN / len(self.chances)
        )
        piece_probs = np.column_stack([self.chances, unknown_probs])
        log_priors = np.log([*self.priors, _FOREIGN_PRIOR])

        @F.arrow_udf("lang_pred STRING, score DOUBLE")
        def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            log_joint = (
                compute_log_likelihoods(vocabulary, piece_probs, texts) + log_priors
            )
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            scores = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
            predictions = pa.array(languages).take(log_joint[:, :-1].argmax(axis=1))
            fields = pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
                has_letter, scores, 0.0
            )
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict(text, _has_letter(text))

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns."""
        return with_struct_fields(docs_df, self.prediction(F.col("text")))

    def recognised(self, docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose language score is at least ``min_score``, without modifying them.

        If the model has no languages, only texts without letters are dropped.
        """
        has_letter = _has_letter(F.col("text"))
        if not self.languages:
            return docs_df.where(has_letter)
        return docs_df.where(
            has_letter & (self.prediction(F.col("text"))["score"] >= min_score)
        )


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _count_words_by_language(sample_df: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` per ``language``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for text_slice in iter_text_slices(texts):
                    words = _words(texts[text_slice])
                    word_strings = words.distinct.cast(pa.string())
                    counts = np.bincount(words.indices)
                    columns = [pa.repeat(language, len(counts)), word_strings, counts]
                    yield pa.record_batch(columns, ["language", "word", "n"])

    partial_df = sample_df.mapInArrow(
        count_words, "language INT, word STRING, n BIGINT"
    )
    return partial_df.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, piece_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting at most one row per language and piece to the driver."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros_like(piece_probs)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                language_probs = piece_probs[:, language].copy()
                word_counts = language_batch["n"].to_numpy()
                for lattice in _Lattice.over(
                    vocabulary, language_batch["word"], _LATTICE_CELLS
                ):
                    expected_counts[:, language] += lattice.expected_uses(
                        language_probs, word_counts[lattice.words]
                    )
        cells = np.flatnonzero(expected_counts)
        yield pa.record_batch({"cell": cells, "uses": expected_counts.flat[cells]})

    partial_df = word_counts_df.mapInArrow(
        compute_partial_counts, "cell BIGINT, uses DOUBLE"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.zeros_like(piece_probs)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts


def _estimate_smoothed_probabilities(expected_counts: np.ndarray) -> np.ndarray:
    """Run the M-step: normalise the counts and interpolate with the background distribution."""
    language_probs = (expected_counts + 1e-12) / (expected_counts + 1e-12).sum(axis=0)
    background_probs = (1 - _EVEN) * language_probs.mean(
        axis=1, keepdims=True
    ) + _EVEN / len(language_probs)
    return (1 - _SHARED) * language_probs + _SHARED * background_probs
