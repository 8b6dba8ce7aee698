"""Test corpus queries on the sample tables against SQL, plain Python or held-out labels."""

import html
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.__main__ import main
from tests.helpers import area_under_roc, assert_rows_equal, group_by_key, run_sql


@pytest.fixture(scope="module")
def texts(medium_tables):
    return dict(run_sql(medium_tables, "SELECT doc_id, text FROM documents"))


def columns(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def test_text_near_duplicates(spark, small_tables):
    result = queries.text_near_duplicates(spark, small_tables)
    assert (
        columns(result)
        == "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    )
    assert_rows_equal(result, run_sql(small_tables, queries.TEXT_NEAR_DUPLICATES_SQL))


def test_embedding_near_duplicates(spark, small_tables):
    result = queries.embedding_near_duplicates(spark, small_tables)
    assert (
        columns(result)
        == "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    assert_rows_equal(
        result, run_sql(small_tables, queries.EMBEDDING_NEAR_DUPLICATES_SQL)
    )


def test_high_quality_documents_score_lower(spark, medium_tables, texts):
    scores = dict(
        queries.quality_scores(spark, medium_tables).select("doc_id", "score").collect()
    )
    labels = dict(run_sql(medium_tables, "SELECT doc_id, quality FROM labels"))
    assert scores.keys() == texts.keys()
    assert (
        area_under_roc(list(labels.values()), [-scores[doc_id] for doc_id in labels])
        > 0.8
    )


def test_detects_license_only_when_mentioned(spark, medium_tables, texts):
    result = queries.document_licenses(spark, medium_tables)
    expected = [
        (n, bool(re.search("Licens|rights reserved", text)))
        for n, text in texts.items()
    ]
    assert_rows_equal(result.selectExpr("doc_id", "license IS NOT NULL"), expected)


def test_extracts_main_text_from_article_element(spark, medium_tables):
    expected = []
    for page_id, url, page in run_sql(
        medium_tables, "SELECT page_id, url, html FROM pages"
    ):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    result = queries.page_main_texts(spark, medium_tables)
    assert columns(result) == "page_id bigint, url string, text string, n_chars bigint"
    assert_rows_equal(result, expected)


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    labels = dict(run_sql(medium_tables, "SELECT doc_id, lang FROM documents"))
    result = queries.document_languages(spark, medium_tables)
    assert (
        columns(result)
        == "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    rows = result.collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert_rows_equal([row[:2] for row in rows], expected_split)
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) > 0.97 * len(correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_token_counts(spark, medium_tables, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (n, len(texts[n].encode()), count, count > 2048)
        for n, count in zip(texts, counts)
    ]
    result = queries.document_token_counts(spark, medium_tables)
    assert (
        columns(result)
        == "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
    assert_rows_equal(result, expected)


def test_flags_documents_containing_full_benchmark_item(spark, medium_tables, texts):
    match_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    result = queries.benchmark_overlaps(spark, medium_tables).collect()
    flagged = {(row.doc_id,) for row in result if row.contaminated}
    assert set() < set(run_sql(medium_tables, match_sql)) <= flagged
    assert len(result) == len(texts) > 20 * len(flagged)


def test_source_mix_upsamples_to_150_percent_of_word_count(spark, medium_tables, texts):
    result = queries.source_mix(spark, medium_tables)
    base_schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    assert columns(result) == f"{base_schema}, source string"
    total_words, sampled_words = result.groupBy().sum("size", "taken").first()
    assert total_words == sum(len(text.encode().split()) for text in texts.values())
    assert sampled_words == pytest.approx(1.5 * total_words, rel=0.01)


def test_shards_contain_all_documents_and_are_balanced_by_size(
    spark, medium_tables, texts
):
    result = queries.document_shards(spark, medium_tables)
    assert columns(result) == (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    )
    rows = result.collect()
    data = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert_rows_equal(
        [r[:3] for r in rows], [(n, len(d) + 8, zlib.crc32(d)) for n, d in data.items()]
    )
    sizes = [
        sum(group)
        for group in group_by_key((row.shard, row.size) for row in rows).values()
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row.size for row in rows)
    )


def test_cli_writes_query_result(spark, small_tables, tmp_path, capsys):
    main(
        [
            "document_licenses",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path / "found"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "found")).select("doc_id")
    assert_rows_equal(output_df, run_sql(small_tables, "SELECT doc_id FROM documents"))
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "text_near_duplicates" in capsys.readouterr().out
