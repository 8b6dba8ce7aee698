"""Test that tiling generates every cross-group pair within a bucket exactly once."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoptrail.llm.tiles import replicate_to_tiles, map_tiles, merge_groups, plan_blocks
from tests.helpers import make_df, settings
from tests.llm.corpus import reference_components


def test_generates_each_pair_once_when_blocks_are_empty_or_span_batches(spark):
    rows = [(0, node, max(node, 20)) for node in range(50)] + [
        (1, 7, 7),
        (2, 1, 1),
        (2, 2, 2),
    ]
    members = make_df(spark, rows, "bucket BIGINT, node BIGINT, group BIGINT")
    tiled = replicate_to_tiles(
        members, plan_blocks(members, ["bucket"], F.lit(1), 2), ["bucket"]
    )

    def emit_pairs(tiles):
        buckets = tiles.rows["bucket"].to_numpy()
        nodes = tiles.rows["node"].to_numpy()
        for left, right in tiles.pairs(limit=5):
            low, high = np.sort([nodes[left], nodes[right]], axis=0)
            yield pa.record_batch({"bucket": buckets[left], "a": low, "b": high})

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_tiles(
            tiled, ["bucket"], emit_pairs, "bucket BIGINT, a BIGINT, b BIGINT"
        ).collect()
    pairs = [
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert sorted(actual) == pairs


def test_merge_groups_matches_connected_components():
    edges = np.random.default_rng(1).integers(0, 300, (250, 2))
    groups = merge_groups(merge_groups(np.arange(300), *edges[:100].T), *edges[100:].T)
    assert dict(enumerate(groups)) == reference_components(range(300), edges.tolist())
