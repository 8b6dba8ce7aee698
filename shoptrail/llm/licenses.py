"""Detect licence texts and notices using the Dice coefficient over word bigrams.

A licence can be a whole text, a paragraph, a line, a sentence, or a span of sentences embedded in
other text, so each of these passages is compared with the templates. A coefficient of t requires
the overlap of two bigram sets to be at least t / (2 - t) of the larger set. This bound gives two
lossless filters. The length filter compares a passage only with templates of similar size. The
prefix filter splits a text into passages only if it contains one of a template's longest bigrams,
since every match must include at least one of them.

A notice can also be part of a longer sentence, so each template is also compared with sliding
windows of its own length. By the same bound, only windows with enough overlap are extracted.

The scan is a single projection of built-in functions, with no shuffle, join or Python UDF.
"""

import json
import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.license_templates import TEMPLATES
from shoptrail.llm.rows import with_struct_fields

_TEMPLATE_SCHEMA = (
    "STRUCT<license: STRING, size: INT, length: INT, bigrams: ARRAY<BIGINT>>"
)

# Maximum number of extra words in a window, to allow for insertions. A window is never shorter
# than its template, since it could then omit the words that identify a different licence.
_INSERTED_WORDS = 2

# A line with no letters or digits, such as a bare comment marker, separates paragraphs.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END_PATTERN = rf"[.!?]\s|{_PARAGRAPH_END_PATTERN}"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences in ``text``, adding or replacing ``license``, ``dice`` and ``licenses``.

    ``templates`` holds ``(license_id, text)`` pairs. Matching ignores case and punctuation and
    treats "licence" as "license". A passage matches the template with the highest Dice coefficient,
    provided it is at least ``threshold``. A window as long as a template, or up to two words
    longer, matches in the same way unless a better match already covers its words. ``licenses``
    lists the sorted ids of all matches, and ``license`` and ``dice`` describe the best match. Ties
    are broken by the smallest id.

    Texts with no match, including null and empty texts, yield two nulls and an empty list. Texts
    are scanned in full regardless of length. Rows are processed independently, so duplicates and
    null ids have no effect, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    prepared = _prepare_templates(docs_df.sparkSession, templates)
    min_ratio = threshold / (2 - threshold) - 1e-12
    template_array = F.from_json(
        F.lit(json.dumps(prepared)), f"ARRAY<{_TEMPLATE_SCHEMA}>"
    )
    template_bigrams = {
        bigram for template in prepared for bigram in template["bigrams"]
    }
    prefix_bigrams = {
        bigram
        for template in prepared
        for bigram in _get_prefix_signature(template["bigrams"], min_ratio)
    }

    def passes_prefix_filter(bigrams: Column) -> Column:
        return F.exists(bigrams, lambda bigram: bigram.isin(prefix_bigrams))

    def find_best_match(bigrams: Column) -> Column:
        size = F.array_size(bigrams)
        candidates = F.filter(
            template_array,
            lambda t: t["size"].between(size * min_ratio, size / min_ratio),
        )
        return F.array_min(
            F.transform(
                candidates, lambda template: _score_template_match(bigrams, template)
            )
        )

    def match_passage(passage: Column) -> Column:
        return _evaluate_once(
            _hash_bigrams(passage),
            lambda bigrams: F.when(
                passes_prefix_filter(bigrams),
                _evaluate_once(F.array_distinct(bigrams), find_best_match),
            ),
        )

    def find_all_matches(text: Column, bigrams: Column) -> Column:
        scored_passages = F.transform(
            _extract_passages(text, template_bigrams), match_passage
        )
        scored_windows = _find_matching_windows(
            bigrams, template_array, template_bigrams, min_ratio
        )
        passage_matches = F.filter(scored_passages, lambda m: -m["rank"] >= threshold)
        window_matches = _select_non_overlapping_windows(
            F.filter(scored_windows, lambda w: -w["match"]["rank"] >= threshold)
        )
        combined = _evaluate_once(
            passage_matches,
            lambda passages: F.concat(
                passages, _drop_subsumed_matches(window_matches["match"], passages)
            ),
        )
        return F.when(passes_prefix_filter(bigrams), combined).otherwise(F.array())

    def summarize_matches(matches: Column) -> Column:
        best = F.array_min(matches)
        return F.struct(
            best["license"].alias("license"),
            (-best["rank"]).alias("dice"),
            F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        )

    text = F.coalesce("text", F.lit(""))
    matches = _evaluate_once(
        _hash_bigrams(text), lambda bigrams: find_all_matches(text, bigrams)
    )
    return with_struct_fields(docs_df, _evaluate_once(matches, summarize_matches))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _get_prefix_signature(bigrams: list[int], min_ratio: float) -> list[int]:
    """Return the shortest prefix that intersects every subset covering ``min_ratio`` of the list."""
    return bigrams[: len(bigrams) - math.ceil(len(bigrams) * min_ratio) + 1]


def _score_template_match(bigrams: Column, template: Column) -> Column:
    """Score distinct bigrams against a template. ``rank`` is the negated Dice coefficient."""

    def build_match(intersection: Column) -> Column:
        dice = (
            2 * F.array_size(intersection) / (F.array_size(bigrams) + template["size"])
        )
        license_id = template["license"].alias("license")
        return F.struct((-dice).alias("rank"), license_id, intersection.alias("common"))

    return _evaluate_once(F.array_intersect(bigrams, template["bigrams"]), build_match)


def _find_matching_windows(
    bigrams: Column,
    template_array: Column,
    template_bigrams: set[int],
    min_ratio: float,
) -> Column:
    """Return ``match``, ``start`` and ``stop`` for windows covering ``min_ratio`` of a template."""

    def scan_template_hits(template: Column, hits: Column) -> Column:
        min_hits = F.greatest(F.ceil(template["size"] * min_ratio), F.lit(1)).cast(
            "int"
        )

        def scan_with_width(width: Column) -> Column:
            def get_candidate_starts(hit: Column, hit_index: Column) -> Column:
                last_hit = F.get(hits, hit_index + min_hits - 1)
                min_start = F.greatest(last_hit - width + 1, F.lit(0))
                max_start = F.least(hit, F.array_size(bigrams) - width)
                is_valid = last_hit.isNotNull() & (min_start <= max_start)
                return F.when(is_valid, F.sequence(min_start, max_start)).otherwise(
                    F.array()
                )

            def score_window(start: Column) -> Column:
                window_bigrams = F.array_distinct(F.slice(bigrams, start + 1, width))
                match = _evaluate_once(
                    window_bigrams,
                    lambda distinct: _score_template_match(distinct, template),
                ).alias("match")
                return F.struct(
                    match, start.alias("start"), (start + width).alias("stop")
                )

            starts = F.array_distinct(
                F.flatten(F.transform(hits, get_candidate_starts))
            )
            return F.transform(starts, score_window)

        widths = F.sequence(template["length"], template["length"] + _INSERTED_WORDS)
        windows = F.flatten(F.transform(widths, scan_with_width))
        return F.when(F.array_size(hits) >= min_hits, windows).otherwise(F.array())

    def scan_all_templates(positions: Column) -> Column:
        def scan_template(template: Column) -> Column:
            template_hits = F.filter(
                positions,
                lambda pos: F.array_contains(template["bigrams"], bigrams[pos]),
            )
            return _evaluate_once(
                template_hits, lambda hits: scan_template_hits(template, hits)
            )

        return F.flatten(F.transform(template_array, scan_template))

    hit_positions = F.transform(
        bigrams, lambda bigram, pos: F.when(bigram.isin(template_bigrams), pos)
    )
    return _evaluate_once(
        F.filter(hit_positions, lambda pos: pos.isNotNull()), scan_all_templates
    )


def _select_non_overlapping_windows(windows: Column) -> Column:
    """Greedily select windows, best match first, skipping any that overlap a selected window."""

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda w: (w["start"] < candidate["stop"])
            & (candidate["start"] < w["stop"]),
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(candidate)))

    def select_greedily(ranked: Column) -> Column:
        return F.aggregate(ranked, F.slice(ranked, 1, 0), append_if_disjoint)

    return _evaluate_once(F.sort_array(windows), select_greedily)


def _drop_subsumed_matches(matches: Column, others: Column) -> Column:
    """Drop matches whose matched bigrams are all contained in a better match from ``others``."""

    def subsumes(other: Column, match: Column) -> Column:
        uncovered = F.array_except(match["common"], other["common"])
        return (other["rank"] < match["rank"]) & (F.array_size(uncovered) == 0)

    return F.filter(
        matches, lambda match: ~F.exists(others, lambda other: subsumes(other, match))
    )


def _extract_passages(text: Column, template_bigrams: set[int]) -> Column:
    """Return the full text plus its paragraphs, lines, sentences and licence-like spans.

    A span is a run of sentences that each have at least half their bigrams in ``template_bigrams``.
    """

    def is_license_like(bigrams: Column) -> Column:
        matched = F.filter(bigrams, lambda bigram: bigram.isin(template_bigrams))
        return 2 * F.array_size(matched) >= F.array_size(bigrams)

    def mask_non_license_sentence(sentence: Column) -> Column:
        single_line = F.translate(sentence, "\n", " ")
        return F.when(
            _evaluate_once(_hash_bigrams(sentence), is_license_like), single_line
        ).otherwise("\n")

    paragraphs = F.split(text, _PARAGRAPH_END_PATTERN)
    lines = F.split(text, "\n")
    sentences = F.split(text, _SENTENCE_END_PATTERN)
    spans = F.split(
        F.array_join(F.transform(sentences, mask_non_license_sentence), " "), "\n"
    )
    return F.array_distinct(
        F.concat(F.array(text), paragraphs, lines, sentences, spans)
    )


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]++"), 0)


def _hash_bigrams(text: Column) -> Column:
    """Return a 64-bit hash of each word bigram in ``text``."""

    def hash_word_pairs(words: Column) -> Column:
        leading = F.slice(words, 1, F.greatest(F.array_size(words) - 1, F.lit(0)))
        return F.transform(leading, lambda word, pos: F.xxhash64(word, words[pos + 1]))

    return _evaluate_once(_words(text), hash_word_pairs)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigram set with the same Spark expressions used for passages.

    Bigrams are sorted longest first, because long bigrams are the rarest in other texts.
    """
    template_texts = F.lit([text for _, text in templates]).cast("array<string>")
    tokenized = F.transform(
        template_texts, lambda text: F.struct(_words(text), _hash_bigrams(text))
    )
    prepared = []
    for (license_id, _), (words, hashes) in zip(
        templates, spark.range(1).select(tokenized).first()[0]
    ):
        lengths = {
            bigram: len(a + b) for bigram, (a, b) in zip(hashes, pairwise(words))
        }
        bigrams = sorted(lengths, key=lengths.get, reverse=True)
        prepared.append(
            {
                "license": license_id,
                "size": len(bigrams),
                "length": len(hashes),
                "bigrams": bigrams,
            }
        )
    return prepared
