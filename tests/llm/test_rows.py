"""Test joining results back to their source rows with broadcast and shuffled hash joins."""

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import rows
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents, get_executed_plan


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_broadcasts_results_only_within_row_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", limit)
    docs = make_documents(spark, [(1, "a"), (1, "bb"), (None, "a"), (None, None)])
    key = rows.build_row_key("text")
    results = docs.filter("text = 'a'").select(
        key.alias("key"), F.lit("yes").alias("lang")
    )
    joined = rows.join_results(docs, key, results, {"lang": F.lit("no")}).drop("source")
    assert join in get_executed_plan(joined)
    assert_rows_equal(
        joined,
        [(1, "a", "yes"), (1, "bb", "no"), (None, "a", "yes"), (None, None, "no")],
    )
