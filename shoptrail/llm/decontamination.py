"""Detect benchmark contamination in training texts, tolerating word substitutions.

A text overlaps a benchmark item if the two can be aligned so that at least 13 of 16 consecutive
words match. Candidate matches are found with spaced seeds (Kucherov, Noé and
Roytberg, "Multiseed Lossless Filtration", 2005): a seed hashes only the words selected by a fixed
mask. Both sides are joined on the seed, and each candidate is verified by comparing its context.

A Bloom filter of the benchmark seeds discards almost all training seeds before the shuffle. The
remaining seeds include their context, so the full texts are never shuffled or tokenized again.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    mix_hash64,
    iter_text_slices,
    normalize_texts,
)
from shoptrail.llm.rows import join_results, build_row_key, get_unique_column_name
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize, materialize_and_clean_up

WINDOW, MATCHES = 16, 13

# For any three substitutions in a window, at least one mask fits in the window and avoids them all.
SEED_MASKS = ("1111111", "1100101111", "1110011011", "1110010100011")

# An item shorter than the shortest mask has a single seed: the hash of all its words.
_MIN_MASK_LENGTH = min(map(len, SEED_MASKS))

# Matches one character, plus combining marks, in scripts written without spaces between words. The
# two explicit code points are the kana long-vowel marks, which belong to no specific Unicode script.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}"
    r"\p{Myanmar}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\p{M}*"
)

# A window containing a seed starts at most this many words before the seed.
_LEFT_CONTEXT_WORDS = WINDOW - _MIN_MASK_LENGTH
_CONTEXT_WORDS = _LEFT_CONTEXT_WORDS + WINDOW

# Cap the Bloom filter at 2^22 64-bit blocks (32 MB). More seeds only raise the false positive rate.
_MAX_FILTER_BITS = 22


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and ``matched_words`` to every row of ``docs``.

    ``item_ids`` is the sorted list of all overlapping ``benchmark`` items, including those that
    share a passage. ``matched_words`` counts the words in the text that are part of an overlap.
    Matching covers the full text and ignores case and punctuation. In scripts without spaces, such
    as Chinese, Japanese and Thai, each character counts as a word. Items shorter than 13 words must
    match in full, with no minimum length.

    Texts that are null or have no words never match on either side, and an empty benchmark flags
    nothing. An item with a null ID still flags texts but is omitted from ``item_ids``. Each row is
    evaluated on its own text, even if ``doc_id`` is null or duplicated. The three output columns
    are overwritten if they already exist.
    """
    defaults = {
        "contaminated": F.lit(False),
        "item_ids": F.array().cast("array<bigint>"),
        "matched_words": F.lit(0).cast("bigint"),
    }

    def compute_contamination() -> DataFrame:
        benchmark_seeds = _build_benchmark_seeds(benchmark)
        matches = materialize(_find_passage_matches(docs, benchmark_seeds))
        return _merge_matches_by_text(matches).join(
            _collect_item_ids(matches, benchmark_seeds), "key", "left"
        )

    return join_results(
        docs,
        build_row_key("text"),
        materialize_and_clean_up(docs.sparkSession, compute_contamination),
        defaults,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`flag_contamination` would not flag, unchanged."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _find_passage_matches(docs, _build_benchmark_seeds(benchmark))
            .select("key")
            .distinct()
        )

    flag_col = get_unique_column_name(docs, "contaminated")
    contaminated_keys = materialize_and_clean_up(
        docs.sparkSession, find_contaminated_keys
    ).withColumn(flag_col, F.lit(True))
    return (
        join_results(
            docs, build_row_key("text"), contaminated_keys, {flag_col: F.lit(False)}
        )
        .filter(~F.col(flag_col))
        .drop(flag_col)
    )


def _build_benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Materialize the seeds of all items. Seeds that match the same texts share a ``passage``."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("key"), "text")
    required_matches = F.least("n_words", F.lit(MATCHES))
    seeds = _extract_seeds(items, range(1, _MIN_MASK_LENGTH)).select(
        "seed",
        F.col("key").alias("item_id"),
        F.col("context").alias("item_context"),
        required_matches.alias("needed"),
        F.xxhash64("context", required_matches).alias("passage"),
    )
    return materialize(seeds)


def _find_passage_matches(docs: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Find where each text (``key``) overlaps a ``passage``, deduplicated across items."""
    short_lengths_agg = F.collect_set(
        F.when(F.col("needed") < _MIN_MASK_LENGTH, F.col("needed"))
    )
    distinct_seeds = materialize(benchmark_seeds.drop("item_id").distinct())
    seed_count, short_lengths = distinct_seeds.agg(
        F.count("*"), short_lengths_agg
    ).first()
    texts = docs.select(build_row_key("text").alias("key"), "text")
    candidates = skew_join(
        _extract_seeds(
            texts, short_lengths, _SeedBloomFilter(distinct_seeds, seed_count)
        ),
        distinct_seeds,
        ["seed"],
    )
    return _verify_matches(candidates).select("key", "passage", "start", "matched")


def _collect_item_ids(matches: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """For each ``key``, collect the sorted IDs of all items that contain a matched passage."""
    passage_items = materialize(benchmark_seeds.select("passage", "item_id").distinct())
    matched_items = skew_join(
        matches.select("key", "passage").distinct(), passage_items, ["passage"]
    )
    return matched_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


class _SeedBloomFilter:
    """Blocked Bloom filter: a seed's high bits select a block, its low 12 bits two bits in it."""

    def __init__(self, seeds: DataFrame, size: int):
        index_bits = min(max(math.ceil(math.log2(4 * size + 1)), 10), _MAX_FILTER_BITS)
        self._shift = 64 - index_bits
        block_index = F.shiftrightunsigned("seed", self._shift).alias("place")
        bitmask = F.expr(
            "shiftleft(1L, seed & 63) | shiftleft(1L, shiftright(seed, 6) & 63)"
        )
        populated_blocks = (
            seeds.groupBy(block_index).agg(F.bit_or(bitmask).alias("marks")).toArrow()
        )
        self._words = np.zeros(1 << index_bits, np.uint64)
        self._words[populated_blocks["place"].to_numpy()] = (
            populated_blocks["marks"].to_numpy().view(np.uint64)
        )

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be present in the benchmark."""
        blocks = self._words.take((seeds >> self._shift).view(np.int64))
        return np.flatnonzero(
            (blocks >> (seeds & 63)) & (blocks >> (seeds >> 6 & 63)) & 1
        )


def _extract_seeds(
    texts: DataFrame,
    short_lengths: Sequence[int],
    bloom_filter: _SeedBloomFilter | None = None,
) -> DataFrame:
    """Extract each text's seeds with their ``context``, the word hashes beginning at ``start``.

    Positions outside the text are padded with 0. N-grams with a length in ``short_lengths`` are
    also seeds. With a ``bloom_filter`` (training texts) they may occur anywhere; without one
    (benchmark items) they must span the entire text.
    """
    masks = [*SEED_MASKS, *("1" * length for length in range(1, _MIN_MASK_LENGTH))]
    hash_weights = (
        mix_hash64(
            GOLDEN_RATIO_64 * np.arange(1, len(masks) * WINDOW + 1, dtype=np.uint64)
        )
        | 1
    )

    def extract_from_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        normalized = normalize_texts(batch["text"])
        words = Words.of(
            pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
        hashes = words.hashes()
        text_ends = np.cumsum(words.counts)
        for mask, weights in zip(masks, hash_weights.reshape(len(masks), -1)):
            is_short = len(mask) < _MIN_MASK_LENGTH
            if is_short and len(mask) not in short_lengths:
                continue
            seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
            for offset in (i for i, bit in enumerate(mask) if bit == "1"):
                seeds += weights[offset] * hashes[offset : offset + len(seeds)]
            positions = (
                bloom_filter.passing(seeds) if bloom_filter else np.arange(len(seeds))
            )
            row_indices = text_ends.searchsorted(positions, "right")
            is_valid = positions + len(mask) <= text_ends[row_indices]
            if is_short and not bloom_filter:
                is_valid &= words.counts[row_indices] == len(mask)
            positions = positions[is_valid]
            row_indices = row_indices[is_valid]
            word_counts = words.counts[row_indices]
            text_starts = (text_ends - words.counts)[row_indices]
            context_positions = positions[:, None] + np.arange(
                -_LEFT_CONTEXT_WORDS, WINDOW
            )
            in_bounds = (context_positions >= text_starts[:, None]) & (
                context_positions < text_ends[row_indices, None]
            )
            context = np.zeros(context_positions.shape, np.int64)
            context[in_bounds] = hashes.view(np.int64)[context_positions[in_bounds]]
            list_offsets = np.arange(0, context.size + 1, _CONTEXT_WORDS, np.int32)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "n_words": word_counts,
                    "seed": seeds[positions].view(np.int64),
                    "start": positions - text_starts - _LEFT_CONTEXT_WORDS,
                    "context": pa.ListArray.from_arrays(list_offsets, context.ravel()),
                }
            )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 1 << 20):
                yield from extract_from_slice(batch[row_slice])

    key_type = texts.schema["key"].dataType.simpleString()
    seed_schema = "n_words BIGINT, seed BIGINT, start BIGINT, context ARRAY<BIGINT>"
    return texts.mapInArrow(extract_from_batches, f"key {key_type}, {seed_schema}")


def _verify_matches(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that fall in a window with enough matching words.

    Bit i of ``matched`` corresponds to the word at ``start + i``.
    """
    text_context = F.col("context")
    item_context = F.col("item_context")
    equal_bits = sum(
        F.when(
            (text_context[i] == item_context[i]) & (text_context[i] != 0), 1 << i
        ).otherwise(0)
        for i in range(_CONTEXT_WORDS)
    )
    matched_bits = F.lit(0).cast("bigint")
    for window_start in range(_LEFT_CONTEXT_WORDS + 1):
        window_bits = F.col("equal").bitwiseAND(((1 << WINDOW) - 1) << window_start)
        meets_threshold = F.bit_count(window_bits) >= F.col("needed")
        matched_bits = matched_bits.bitwiseOR(
            F.when(meets_threshold, window_bits).otherwise(0)
        )
    # Using explode stops the optimizer from inlining the bitmap and recomputing it for each window.
    compared = candidates.withColumn("equal", F.explode(F.array(equal_bits)))
    return compared.withColumn("matched", matched_bits).filter(F.col("matched") != 0)


def _merge_matches_by_text(matches: DataFrame) -> DataFrame:
    """Count each text's matched words by merging its matches into bitmaps of 32 words each."""
    shifted_bits = F.expr("shiftleft(matched, pmod(start, 32))")
    block_index = F.floor(F.col("start") / 32)
    stacked_blocks = F.stack(
        F.lit(2),
        block_index,
        shifted_bits.bitwiseAND(0xFFFFFFFF),
        block_index + 1,
        F.shiftright(shifted_bits, 32),
    )
    block_bitmaps = (
        matches.select("key", stacked_blocks.alias("stretch", "bits"))
        .groupBy("key", "stretch")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return block_bitmaps.groupBy("key").agg(
        F.lit(True).alias("contaminated"),
        F.sum(F.bit_count("bits")).alias("matched_words"),
    )
