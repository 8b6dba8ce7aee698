"""Test the pipeline end to end on a corpus with a test case for every stage."""

from collections import Counter

import corpus_pipeline
from tests.helpers import write_table
from tests.llm.corpus import make_documents, make_text, with_clashing_columns


def write_tables(docs, items, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    write_table(
        data_dir, "benchmark", list(enumerate(items)), "item_id BIGINT, text STRING"
    )
    return str(data_dir)


def test_applies_every_stage(spark, tmp_path):
    benchmark_item = make_text(30, 1, "abcde")
    languages = [("abcde", "xa"), ("vwxyz", "xb")]
    doc_languages = enumerate(languages * 30)
    clean_rows = [
        (n, make_text(100, 10 + n, alphabet), lang, "web")
        for n, (alphabet, lang) in doc_languages
    ]
    clean_rows += [(60, make_text(100, 2, "abcde"), None, "books")]
    clean_rows += [(None, make_text(100, 3, "abcde"), "xa", None)]
    rows_to_drop = [
        (70, None, "xa", "web"),
        (71, "1234 5678", "xa", "web"),
        (72, clean_rows[0][1].upper(), "xa", "web"),
        (73, f"{clean_rows[2][1]} abc", "xa", "web"),
        (74, f"{make_text(5000, 4, 'abcde')} {benchmark_item}", "xa", "web"),
        clean_rows[4],
    ]
    docs = with_clashing_columns(
        make_documents(spark, clean_rows + rows_to_drop),
        "kept",
        "score",
        "contaminated",
    )
    result_df = corpus_pipeline.run(
        spark, write_tables(docs, [benchmark_item], tmp_path)
    )
    assert result_df.columns == [*docs.columns, "shard", "slot"]

    rows = result_df.collect()
    row_counts = Counter(row[:4] for row in rows)
    assert row_counts.keys() == set(clean_rows) and set(row_counts.values()) == {1, 2}
    assert row_counts[clean_rows[60]] == row_counts[
        clean_rows[61]
    ] == 2 and row_counts.total() == 1.5 * len(clean_rows)
    assert {row.shard for row in rows} == set(range(24))
    assert {value for row in rows for value in row[4:-2]} == {"extra"}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(make_documents(spark, []), [], tmp_path)
    ).isEmpty()
