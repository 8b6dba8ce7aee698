"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key found result node group bucket block blocks place position chunk size count row queue "
    "listed_id _key_hash _range _metadata Digest".split()
)


def words(count, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate ``count`` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def make_text(count, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(words(count, seed, alphabet))


def make_documents(spark, rows):
    """Build a ``(doc_id, text, lang, source)`` DataFrame; omitted trailing values are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(3)


def with_clashing_columns(df, *extra_names):
    """Add columns that collide with the operators' internal names, plus ``extra_names``."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *extra_names], F.lit("extra"))
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node_id: {node_id} for node_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}


def count_tiled_rows(monkeypatch, module):
    """Spy on ``module.map_tiles`` and return a list that records each call's input row count."""
    counts, original = [], module.map_tiles

    def map_tiles_spy(tiled_df, *args):
        counts.append(tiled_df.count())
        return original(tiled_df, *args)

    monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    return counts
