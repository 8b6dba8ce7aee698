"""Tiled pairwise comparison within buckets of arbitrary size.

Large buckets are split into blocks of bounded weight. A tile compares either one block with itself
or two blocks with each other. Each pair of members from different groups is therefore compared in
exactly one tile, within a single task, and pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import iter_bounded_slices, concat_ranges
from shoptrail.plans.hot_keys import get_shuffle_partitions
from shoptrail.plans.joins import skew_join

# Columns identifying a tile's two blocks and the block that a row belongs to.
TILE_KEY = ("first_block", "second_block")
BLOCK_COLUMN = "block"


def plan_blocks(
    members: DataFrame, bucket_cols: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Plan how to split each bucket with more than one ``group`` into blocks of ``capacity``.

    Members of the same group need no comparison. If a bucket's heaviest group exceeds one block,
    it becomes the ``main_group`` and gets dedicated ``main_blocks`` alongside the ``other_blocks``.
    """
    max_weight = F.max("weight")
    main_weight = F.when(max_weight > capacity, max_weight).otherwise(0)
    return (
        members.groupBy(*bucket_cols, "group")
        .agg(F.sum(F.least(weight, F.lit(capacity))).alias("weight"))
        .groupBy(*bucket_cols)
        .agg(
            F.count("*").alias("groups"),
            F.when(main_weight > 0, F.max_by("group", "weight")).alias("main_group"),
            F.ceil(main_weight / capacity).alias("main_blocks"),
            F.ceil((F.sum("weight") - main_weight) / capacity).alias("other_blocks"),
        )
        .filter(F.col("groups") > 1)
    )


def replicate_to_tiles(
    members: DataFrame, plans: DataFrame, bucket_cols: Sequence[str]
) -> DataFrame:
    """Hash members into blocks by ``node`` and replicate each to every tile of its block."""
    in_main_group = F.col("group") == F.col("main_group")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_main_group, other_blocks + F.pmod(node_hash, "main_blocks")
    ).otherwise(F.pmod(node_hash, other_blocks))
    num_tiles = other_blocks + F.when(in_main_group, 0).otherwise(F.col("main_blocks"))
    return (
        skew_join(members, plans, bucket_cols)
        .withColumn(BLOCK_COLUMN, block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            dict(
                zip(
                    TILE_KEY,
                    (F.least(BLOCK_COLUMN, "other"), F.greatest(BLOCK_COLUMN, "other")),
                )
            )
        )
        .select(*members.columns, *TILE_KEY, BLOCK_COLUMN)
    )


class TileBatch(NamedTuple):
    """A batch of complete, contiguous tiles, each spanning rows ``start`` to ``end``.

    The second block begins at ``split``, which equals ``start`` for a single-block tile.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    splits: np.ndarray
    ends: np.ndarray

    def sides(self) -> Iterator[tuple[slice, slice]]:
        """Yield the row slices of each tile's two blocks."""
        for start, split, end in zip(self.starts, self.splits, self.ends):
            if split < end:
                yield slice(start, end if split == start else split), slice(split, end)

    def pairs(self, limit: int = 1 << 13) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all candidate pairs in batches of about ``limit``."""
        sizes = self.ends - self.starts
        indices = np.arange(len(self.rows))
        start, split, end = (np.repeat(bound, sizes) for bound in self[1:])
        right_start = np.where(
            split == start, indices + 1, np.where(indices < split, split, end)
        )
        counts = end - right_start
        for part in iter_bounded_slices(counts, limit):
            right_indices = np.repeat(right_start[part], counts[part]) + concat_ranges(
                counts[part]
            )
            yield np.repeat(indices[part], counts[part]), right_indices


def map_tiles(
    tiled: DataFrame,
    bucket_cols: Sequence[str],
    func: Callable[[TileBatch], Iterable[pa.RecordBatch]],
    schema: object,
) -> DataFrame:
    """Repartition by tile and apply ``func``, batching small tiles together."""
    key_cols = [*bucket_cols, *TILE_KEY]

    def build_tile_batch(rows: pa.RecordBatch, starts: np.ndarray) -> TileBatch:
        first_block, second_block, block = (
            rows[name].to_numpy() for name in (*TILE_KEY, BLOCK_COLUMN)
        )
        ends = np.append(starts[1:], len(rows))
        splits = starts + np.add.reduceat(block != second_block, starts, dtype=np.int64)
        # A two-block tile with an empty first block must not be treated as a single-block tile.
        is_first_empty = (splits == starts) & (first_block != second_block)[starts]
        return TileBatch(rows, starts, np.where(is_first_empty, ends, splits), ends)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            changes = [
                pc.not_equal(rows[name][1:], rows[name][:-1]) for name in key_cols
            ]
            key_changed = np.any(
                [change.to_numpy(zero_copy_only=False) for change in changes], axis=0
            )
            starts = np.append(0, np.flatnonzero(key_changed) + 1)
            if len(starts) > 1:
                yield from func(build_tile_batch(rows[: starts[-1]], starts[:-1]))
            pending = [rows[starts[-1] :]]
        for rows in pending:
            yield from func(build_tile_batch(rows, np.zeros(1, np.int64)))

    # Set the partition count explicitly because cost scales with pair count, not input size.
    partitioned = tiled.repartition(get_shuffle_partitions(tiled), *key_cols)
    return partitioned.sortWithinPartitions(*key_cols, BLOCK_COLUMN).mapInArrow(
        process_partition, schema
    )


def merge_groups(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]`` and return the smallest member of each item's group."""
    groups = groups.copy()
    while (is_unmerged := groups[left] != groups[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        left_roots = groups[left]
        right_roots = groups[right]
        np.minimum.at(
            groups,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := groups[groups]) != groups).any():
            groups = grandparents
    return groups
