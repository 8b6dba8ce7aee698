"""Test spaced-seed matching against brute-force alignment of all texts and benchmark items."""

import random
import re
from itertools import combinations

from shoptrail.llm.decontamination import (
    SEED_MASKS,
    MATCHES,
    WINDOW,
    drop_contaminated,
    flag_contamination,
)
from tests.helpers import assert_rows_equal, make_df, group_by_key
from tests.llm.corpus import make_documents, make_text, with_clashing_columns, words

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
RESULT_COLUMNS = ("doc_id", "contaminated", "item_ids", "matched_words")


def matched_positions(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", raw.lower()) for raw in (text, item)
    )
    pairs = (
        (i - j, i)
        for i, a in enumerate(doc_words)
        for j, b in enumerate(item_words)
        if a == b
    )
    windows = (
        [i for i in positions if start <= i < start + WINDOW]
        for positions in group_by_key(pairs).values()
        for start in positions
    )
    return {
        i
        for window in windows
        if len(window) >= min(MATCHES, len(item_words))
        for i in window
    }


def test_seed_masks_cover_all_substitution_patterns():
    seeds = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substitutions in combinations(range(WINDOW), WINDOW - MATCHES):
        assert any(seed.isdisjoint(substitutions) for seed in seeds)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        words(length, seed) for seed, length in enumerate((7, 8, 12, 13, 16, 30, 90))
    ]
    texts = []
    for seed in range(100, 260):
        doc_words = words(rng.choice([0, 3, 40]), seed)
        for item in rng.sample(items, rng.choice([1, 1, 2])):
            substitution_rate = rng.choice([0, 0.1, 0.25])
            excerpt = item[rng.choice([0, 0, 4]) :]
            doc_words += [
                "other" if rng.random() < substitution_rate else word
                for word in excerpt
            ]
        texts.append(" ".join(doc_words + words(rng.choice([0, 25]), -seed)))
    items = [" ".join(item) for item in items]

    expected = []
    for doc_id, text in enumerate(texts):
        matches = {
            n: positions
            for n, item in enumerate(items)
            if (positions := matched_positions(text, item))
        }
        expected.append(
            (
                doc_id,
                bool(matches),
                sorted(matches),
                len(set().union(*matches.values())),
            )
        )
    assert 0.3 < sum(row[1] for row in expected) / len(expected) < 0.8
    docs = make_documents(spark, enumerate(texts))
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    assert_rows_equal(
        flag_contamination(docs, benchmark).select(*RESULT_COLUMNS), expected
    )


def test_edge_case_rows_are_flagged_independently(spark):
    item = make_text(20, 1)
    null_id_item = make_text(20, 2)
    items = [(9, item), (4, item), (None, null_id_item), (5, None), (6, "")]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    reformatted = "“" + ",\n".join(item.upper().split()) + "”"
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    clean = [(1, None), (2, ""), (3, halves[0]), (3, halves[1]), (None, "clean")]
    contaminated = [
        (3, reformatted),
        (3, reformatted),
        (None, f"{make_text(50_000, 3)} {item}"),
        (7, null_id_item),
    ]
    docs = with_clashing_columns(
        make_documents(spark, clean + contaminated), "contaminated"
    )

    expected = [(doc_id, False, [], 0) for doc_id, _ in clean]
    expected += [(doc_id, True, [4, 9], 20) for doc_id in (3, 3, None)] + [
        (7, True, [], 20)
    ]
    assert_rows_equal(
        flag_contamination(docs, benchmark).select(*RESULT_COLUMNS), expected
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), clean)


def test_lists_all_items_sharing_a_passage(spark):
    passage = words(80, 1)
    items = [(item_id, " ".join(passage + words(10, item_id))) for item_id in (7, 3, 5)]
    benchmark = make_df(spark, [*items, (1, make_text(30, 2))], BENCHMARK_SCHEMA)
    docs = make_documents(spark, [(1, " ".join(passage[30:50]))])
    assert_rows_equal(
        flag_contamination(docs, benchmark).select(*RESULT_COLUMNS),
        [(1, True, [3, 5, 7], 20)],
    )


def test_short_items_require_full_match(spark):
    items = {length: words(length, length) for length in range(1, 9)}
    benchmark = make_df(
        spark, [(n, " ".join(item)) for n, item in items.items()], BENCHMARK_SCHEMA
    )
    full_matches = [
        (n, " ".join([*words(n - 1, 20), *item])) for n, item in items.items()
    ]
    partial_matches = [
        (-n, " ".join([*item[:-1], "other"])) for n, item in items.items()
    ]
    docs = make_documents(spark, full_matches + partial_matches)
    expected = [(n, True, [n], n) for n in items] + [(-n, False, [], 0) for n in items]
    assert_rows_equal(
        flag_contamination(docs, benchmark).select(*RESULT_COLUMNS), expected
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark).select("doc_id", "text"), partial_matches
    )


def test_scripts_without_spaces_are_tokenized_by_character(spark):
    # These questions are synthetic test data.
    chinese = "小明有三个苹果又买了五个苹果现在一共有几个"
    japanese = "コーヒーはいくらですか"
    benchmark = make_df(
        spark, [(1, f"{chinese}？"), (2, japanese), (3, "ราคาเท่าไร")], BENCHMARK_SCHEMA
    )
    texts = [
        f"请问{chinese}呢",
        chinese.replace("五", "六"),
        f"この{japanese}と",
        "ชาราคาเท่าไรนะ",
    ]
    flagged_df = flag_contamination(
        make_documents(spark, enumerate([*texts, chinese[:12]])), benchmark
    )
    expected = [
        (0, True, [1], 21),
        (1, True, [1], 20),
        (2, True, [2], 11),
        (3, True, [3], 9),
    ]
    assert_rows_equal(
        flagged_df.select(*RESULT_COLUMNS), [*expected, (4, False, [], 0)]
    )


def test_empty_benchmark_or_corpus_flags_nothing(spark):
    docs = make_documents(spark, [(1, make_text(20, 1))])
    items = [(1, make_text(20, 1))]
    flagged_df = flag_contamination(docs, make_df(spark, [], BENCHMARK_SCHEMA))
    assert_rows_equal(flagged_df.select(*RESULT_COLUMNS), [(1, False, [], 0)])
    assert_rows_equal(
        flag_contamination(
            make_documents(spark, []), make_df(spark, items, BENCHMARK_SCHEMA)
        ),
        [],
    )
