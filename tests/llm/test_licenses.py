"""Test the license scan against brute-force Dice coefficients for every passage and template."""

import random
import re
import textwrap
from itertools import groupby, pairwise

from shoptrail.llm.license_templates import TEMPLATES
from shoptrail.llm.licenses import scan_licenses
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    make_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "license", "dice", "licenses")


def word_bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def all_passages(text, known_bigrams):
    paragraph_end = r"\n[^\w\n]*\n"
    sentences = re.split(rf"[.!?]\s|{paragraph_end}", text)

    def is_license_text(sentence):
        bigrams = word_bigrams(sentence)
        return 2 * sum(bigram in known_bigrams for bigram in bigrams) >= len(bigrams)

    license_spans = [
        " ".join(run)
        for is_license, run in groupby(sentences, is_license_text)
        if is_license
    ]
    return [
        text,
        *re.split(paragraph_end, text),
        *text.split("\n"),
        *sentences,
        *license_spans,
    ]


def score_template(bigrams, name, template):
    return (
        -2 * len(bigrams & template) / (len(bigrams) + len(template)),
        name,
        bigrams & template,
    )


def best_windows(text, threshold):
    bigrams = word_bigrams(text)
    windows = []
    covered = set()
    for name, template_text in TEMPLATES:
        template = word_bigrams(template_text)
        for width in range(len(template), len(template) + 3):
            for start in range(len(bigrams) - width + 1):
                match = score_template(
                    set(bigrams[start : start + width]), name, set(template)
                )
                if -match[0] >= threshold:
                    windows.append((match, range(start, start + width)))
    for match, positions in sorted(windows, key=lambda window: window[0][:2]):
        if covered.isdisjoint(positions):
            covered.update(positions)
            yield match


def brute_force(text, threshold):
    templates = [
        (name, set(word_bigrams(template_text))) for name, template_text in TEMPLATES
    ]
    known_bigrams = {bigram for _, bigrams in templates for bigram in bigrams}
    passages = [
        set(word_bigrams(passage)) for passage in all_passages(text, known_bigrams)
    ]
    best_matches = [
        min(score_template(p, name, t) for name, t in templates) for p in passages
    ]
    passage_matches = [match for match in best_matches if -match[0] >= threshold]
    window_matches = [
        (rank, name, overlap)
        for rank, name, overlap in best_windows(text, threshold)
        if not any(
            other_rank < rank and overlap <= other_overlap
            for other_rank, _, other_overlap in passage_matches
        )
    ]
    matches = sorted(match[:2] for match in passage_matches + window_matches)
    if not matches:
        return None, None, []
    return matches[0][1], -matches[0][0], sorted({name for _, name in matches})


def test_size_pruning_preserves_all_matches(spark):
    rng, texts = random.Random(1), []
    for doc_id, (_, template_text) in enumerate(TEMPLATES * 2):
        sampled_words = [word for word in template_text.split() if rng.random() > 0.05]
        truncated = " ".join(
            sampled_words[: round(len(sampled_words) * rng.uniform(0.6, 1.2))]
        )
        notice = textwrap.fill(
            f"{truncated} {make_text(rng.choice([0, 0, 2, 9]), doc_id)}", 70
        )
        texts.append(
            rng.choice(
                [notice, f"{make_text(30, doc_id)}\n#\n{notice}\n\n{make_text(5, 0)}"]
            )
        )
    result_df = scan_licenses(
        make_documents(spark, enumerate(texts)), threshold=0.75
    ).select(*RESULT_COLUMNS)
    expected = [(doc_id, *brute_force(text, 0.75)) for doc_id, text in enumerate(texts)]
    assert 0.3 < sum(row[1] is not None for row in expected) / len(expected) < 0.9
    assert_rows_equal(result_df, expected)


def test_detects_notices_at_any_position_and_handles_edge_cases(spark):
    two_notices = f"RELEASED UNDER THE MIT LICENCE\n{make_text(20_000, 1)}\nLicensed under CC BY-NC 4.0."
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "License"),
        (None, two_notices),
        (None, two_notices),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "dice")
    result_df = scan_licenses(docs)
    expected = [(None, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0", "MIT"])] * 2
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        expected + [(n, None, None, []) for n in (1, 2, 3, 4)],
    )
    assert result_df.columns == [*docs.columns, "license", "licenses"]
    assert not re.search("Exchange|Join|Python|Arrow", get_executed_plan(result_df))


def test_detects_licenses_within_a_line_and_across_paragraphs(spark):
    bsd = next(
        template_text for name, template_text in TEMPLATES if name == "BSD-2-Clause"
    )
    prefix = make_text(400, 1)
    suffix = make_text(400, 2)
    texts = [
        f"{prefix}. Copyright 2020 Somebody. All rights reserved. {suffix}",
        f"{prefix}. {bsd} {suffix}",
        "\n\n".join([prefix, *bsd.split(". "), suffix]),
        f"{prefix} were all rights reserved for {suffix}",
    ]
    result_df = scan_licenses(make_documents(spark, enumerate(texts))).select(
        "doc_id", "license", "dice"
    )
    expected = [(doc_id, "LicenseRef-All-Rights-Reserved", 1.0) for doc_id in (0, 3)]
    assert_rows_equal(
        result_df, [*expected, (1, "BSD-2-Clause", 1.0), (2, "BSD-2-Clause", 1.0)]
    )


def test_detects_notices_embedded_in_sentences(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    # These notices are synthetic test data.
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme, all rights reserved.": [reserved],
        "Code released under the ISC licence, for the logo all rights reserved": [
            "ISC",
            reserved,
        ],
        "This work is licensed under the GNU General Public License (GPL), version 3": [
            "GPL-3.0"
        ],
        "We hear that this work is licensed under the terms of a private deal": [],
        "Not all rights were reserved for the owner": [],
    }
    cases |= {
        f"{make_text(9, 1)} {text.rstrip('.')} {make_text(9, 2)}": [name]
        for name, text in TEMPLATES
    }
    result_df = scan_licenses(make_documents(spark, enumerate(cases))).select(
        "text", "licenses"
    )
    assert_rows_equal(result_df, list(cases.items()))


def test_detects_match_at_threshold_without_longest_bigrams(spark):
    templates = [("Made-Up", "a b c d e lengthy lengthier")]
    docs = make_documents(spark, [(1, "a b c d e"), (2, "a b c d")])
    result_df = scan_licenses(docs, templates).select(*RESULT_COLUMNS)
    assert_rows_equal(
        result_df, [(1, "Made-Up", 0.8, ["Made-Up"]), (2, None, None, [])]
    )


def test_empty_corpus_or_template_list_returns_no_matches(spark):
    assert_rows_equal(scan_licenses(make_documents(spark, [])), [])
    docs = make_documents(spark, [(1, "All rights reserved.")])
    assert_rows_equal(
        scan_licenses(docs, templates=[]).select(*RESULT_COLUMNS), [(1, None, None, [])]
    )
