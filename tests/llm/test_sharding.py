"""Test resharding round trips and check the min-cost flow against a brute-force search."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shoptrail.llm.sharding import ShardManifest, plan_transfers, write_shards
from shoptrail.llm.transport import min_cost_flow
from tests.helpers import assert_rows_equal, group_by_key, write_table
from tests.llm.corpus import make_documents, make_text, with_clashing_columns


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 3, 5)
    sinks = rng.integers(0, 4, 6)
    supply = np.bincount(sources, minlength=3)
    capacity = np.bincount(sinks, minlength=4)
    costs = rng.integers(1, 9, (3, 4))
    flow = min_cost_flow(supply, capacity, costs)
    assert (
        flow.min() >= 0
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacity).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, dst].sum() for dst in permutations(sinks, 5)
    )


def test_transfers_move_only_surplus_and_minimize_cost():
    assert plan_transfers([10, 4, 6], [7, 7, 6]) == [(0, 1, 3)]
    assert plan_transfers([5, 5, 4], [7, 7]) == [(2, 0, 2), (2, 1, 2)]
    same_rack = np.equal.outer([0, 1, 1, 0], [0, 1, 1, 0])
    assert plan_transfers([8, 8], [4] * 4, np.where(same_rack, 1, 10)) == [
        (0, 3, 4),
        (1, 2, 4),
    ]
    with pytest.raises(ValueError, match="room"):
        plan_transfers([10], [4, 4])


def assert_contiguous_slots(rows):
    for slots in group_by_key((row.shard, row.slot) for row in rows).values():
        assert sorted(slots) == list(range(len(slots)))


def test_reshard_rewrites_only_files_that_lose_rows(spark, tmp_path):
    table_dir = tmp_path / "old shards"
    counts = {"a": 40_000, "b": 5_000, "c": 15_000}
    for name, count in counts.items():
        shard_rows = [(doc_id, name * 2) for doc_id in range(count)]
        write_table(table_dir, name, shard_rows, "doc_id BIGINT, text STRING")
    old = ShardManifest.of_table(spark, str(table_dir), at_most=4)
    new = old.reshard(4, str(tmp_path / "four"))
    assert old.files[0][0] not in sum(new.files, [])
    assert new.files[1][0] == old.files[1][0] and new.files[2] == old.files[2]

    rows = ShardManifest.load(spark, str(tmp_path / "four")).read().collect()
    assert_contiguous_slots(rows)
    assert len({(row.text, row.doc_id) for row in rows}) == 60_000
    split = {("aa", 0): 15_000, ("aa", 1): 10_000, ("aa", 3): 15_000}
    assert Counter((r.text, r.shard) for r in rows) == split | {
        ("bb", 1): 5_000,
        ("cc", 2): 15_000,
    }

    two_shard_df = new.reshard([200_000, 400_000], str(tmp_path / "two")).read()
    assert_rows_equal(two_shard_df.groupBy("shard").count(), [(0, 20_000), (1, 40_000)])


def test_edge_case_rows_round_trip_in_balanced_shards(spark, tmp_path):
    rows = [(n, make_text(n % 20, n, "aé")) for n in range(600)] + [
        (None, None),
        (1, ""),
    ] * 50
    docs = with_clashing_columns(
        make_documents(spark, rows + [(7, "copy")] * 400), "shard", "slot"
    )
    result = write_shards(docs, 5, str(tmp_path)).read()
    assert result.columns == docs.columns
    actual = result.collect()
    assert_contiguous_slots(actual)
    assert_rows_equal([row[:-2] for row in actual], docs.drop("shard", "slot"))
    sizes = group_by_key(
        (row.shard, len((row.text or "").encode()) + 8) for row in actual
    ).values()
    assert len(sizes) == 5 and np.ptp(list(map(sum, sizes))) <= 2 * max(map(max, sizes))


@pytest.mark.parametrize(
    "rows", [[], [(1, "long " * 200_000)]], ids=["no row", "one long row"]
)
def test_handles_fewer_rows_than_shards(spark, tmp_path, rows):
    result = write_shards(make_documents(spark, rows), 3, str(tmp_path)).read()
    assert_rows_equal(
        result.select("doc_id", "text", "slot"), [(*row, 0) for row in rows]
    )
