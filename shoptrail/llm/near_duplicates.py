"""Detect near-duplicate texts with SetSketch LSH banding and exact Jaccard verification.

1. Sketch all texts in one pass. Texts with identical shingle sets are processed once.
2. Assign sets that match on a band of registers to the same bucket.
3. Compare each set within a block of its neighbourhood. This connects even a very large group of
   near duplicates with work linear in its size.
4. In buckets that still contain multiple groups, compare all cross-group pairs. Bucket size is not
   capped, so no match found by banding is lost. Where a common passage causes an oversized bucket,
   first prune the sets that have too many unshared shingles.

Each comparison starts with a likelihood test on the sketches and fetches texts only for pairs that
may reach the threshold. Tasks emit spanning forests instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import setsketch
from shoptrail.llm.arrays import Words, to_byte_matrix, mix_hash64, iter_text_slices
from shoptrail.llm.rows import (
    with_lookup_join_hint,
    build_row_key,
    get_unique_column_name,
)
from shoptrail.llm.tiles import (
    BLOCK_COLUMN,
    TILE_KEY,
    TileBatch,
    replicate_to_tiles,
    map_tiles,
    merge_groups,
    plan_blocks,
)
from shoptrail.plans.graphs import connected_components
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    materialize_and_clean_up,
)

# Minimum weight of a set in a block, in shingles. Bounds the number of pairs in a tile.
_LEAST_WEIGHT = 4096

# Above this many blocks, counting a bucket's shingles is cheaper than comparing its sketches.
_CROWDED_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    A text's shingle set contains its distinct sequences of ``shingle_words`` consecutive words, or
    one shingle of all its words if it has fewer. Words are split on ASCII whitespace, A to Z are
    lowercased, and shingles are compared by 64-bit hash. Two sets match if their Jaccard similarity
    is at least ``threshold``. Banding has a false negative rate of at most ``miss_chance`` at the
    threshold, and far lower above it. A task compares blocks of about ``block_shingles`` at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-4
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for text_slice in iter_text_slices(texts):
            words = Words.of(pc.ascii_lower(texts[text_slice]))
            # Zero-pad each text so a short text's only shingle does not extend into the next text.
            pad_offsets = self.shingle_words * np.arange(len(words.counts) + 1)
            padded = np.zeros(len(words.indices) + pad_offsets[-1], np.uint64)
            padded[np.arange(len(words.indices)) + pad_offsets[words.owners()]] = (
                words.hashes()
            )
            shingle_hashes = padded
            for offset in range(1, self.shingle_words):
                shingle_hashes = mix_hash64(shingle_hashes[:-1]) + padded[offset:]
            starts = np.cumsum(words.counts) - words.counts + pad_offsets[:-1]
            sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
            for start, size in zip(starts, sizes):
                shingles = np.sort(shingle_hashes[start : start + size])
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    @property
    def band_width(self) -> int:
        """The number of registers in a band."""
        return setsketch.band_width(self.threshold, self.miss_chance)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` flags that document.
    Only ``doc_id`` and ``text`` are read, and texts are never truncated. A text that is null or has
    no words matches nothing. A row with a null ID also matches nothing and is kept with a null
    component. Rows that share an ID are each returned, but are treated as one document with the
    matches of all their texts. Empty input returns no rows.
    """
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _NearDuplicateSearch(docs, config).groups()
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicate_groups`, with all columns.

    Rows with the same ID and text are deduplicated.
    """
    groups = find_near_duplicate_groups(docs, config)
    lookup_id_col = get_unique_column_name(docs, "listed_id")
    join_condition = F.col("doc_id").eqNullSafe(F.col(lookup_id_col))
    dropped_ids = groups.filter(~F.col("kept")).select(
        F.col("doc_id").alias(lookup_id_col)
    )
    retained_docs = docs.join(
        with_lookup_join_hint(dropped_ids), join_condition, "anti"
    )
    rows_per_id = (
        groups.filter("kept").groupBy(F.col("doc_id").alias(lookup_id_col)).count()
    )
    duplicate_ids = materialize(
        rows_per_id.filter(F.col("count") > 1).select(lookup_id_col)
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    deduplicated = retained_docs.join(
        with_lookup_join_hint(duplicate_ids), join_condition, "semi"
    ).dropDuplicates(["doc_id", "text"])
    return retained_docs.join(
        with_lookup_join_hint(duplicate_ids), join_condition, "anti"
    ).union(deduplicated)


class _NearDuplicateSearch:
    """Holds the materialized tables of one search. A ``node`` is a distinct shingle set."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self._similarity = config
        docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        keyed_docs = docs.select(build_row_key("text").alias("key"), "text")
        self._sketches = materialize(_compute_sketches(keyed_docs, config))

        matchable = self._sketches.filter(F.col("digest").isNotNull())
        # Numeric columns allow hash aggregation; including the registers would force a sort.
        self._owners = materialize(
            matchable.groupBy("digest").agg(
                F.min("node").alias("node"), F.min("key.doc_id").alias("doc_id")
            )
        )
        nodes = matchable.join(self._owners.drop("digest").hint("shuffle_hash"), "node")
        node_buckets = _assign_lsh_buckets(nodes, config)
        bucket_stats = node_buckets.groupBy("bucket").agg(F.min("node"), F.count("*"))
        shared_buckets = materialize(
            bucket_stats.toDF("bucket", "pivot", "size").filter("size > 1").drop("size")
        )
        self._members = materialize(
            skew_join(node_buckets, with_lookup_join_hint(shared_buckets), ["bucket"])
        )

        pivots = self._members.groupBy("node").agg(F.min("pivot").alias("pivot"))
        self._nodes = materialize(
            nodes.drop("digest").join(pivots.hint("shuffle_hash"), "node")
        )
        texts = keyed_docs.join(
            with_lookup_join_hint(self._nodes.select("key", "node")), "key"
        )
        self._texts = materialize(texts.select("node", "text").distinct())

    def groups(self) -> DataFrame:
        """Compute the result of :func:`find_near_duplicate_groups`."""
        nodes = self._nodes.withColumn("group", F.col("doc_id"))
        local_components = connected_components(
            self._links(self._neighbourhood_tiles(nodes))
        )
        global_components = connected_components(
            self._links(self._open_tiles(_relabel_groups(nodes, local_components)))
        )
        digest_groups = self._owners.select("digest", F.col("doc_id").alias("group"))
        with_groups = skew_join(
            self._sketches,
            _relabel_groups(
                _relabel_groups(digest_groups, local_components), global_components
            ),
            ["digest"],
            "left",
        )
        doc_id = F.col("key.doc_id")
        component_id = F.coalesce("group", doc_id)
        return with_groups.select(
            doc_id,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(doc_id).alias("kept"),
        )

    def _neighbourhood_tiles(self, nodes: DataFrame) -> DataFrame:
        """Build tiles of the sets that share a pivot, the smallest node in any of their buckets.

        A large neighbourhood is hash-partitioned twice, each pass filling half of every block, so
        that its blocks overlap.
        """
        half_block_size = self._similarity.block_shingles / 2
        num_blocks = F.ceil(F.sum(self._weight()) / half_block_size).alias("blocks")
        large_neighbourhoods = materialize(
            nodes.groupBy("pivot").agg(num_blocks).filter(F.col("blocks") > 1)
        )
        with_block_counts = skew_join(
            nodes, large_neighbourhoods, ["pivot"], "left"
        ).fillna({"blocks": 1})
        block_ids = [
            F.pmod(F.xxhash64(F.lit(seed), "node"), "blocks") for seed in (1, 2)
        ]
        with_blocks = with_block_counts.withColumn(
            BLOCK_COLUMN, F.explode(F.array_distinct(F.array(*block_ids)))
        )
        tile_cols = dict.fromkeys(TILE_KEY, F.col(BLOCK_COLUMN))
        return with_blocks.withColumns(
            {"bucket": F.col("pivot"), "band": F.lit(-1), **tile_cols}
        )

    def _open_tiles(self, nodes: DataFrame) -> DataFrame:
        """Build tiles that cover the cross-group pairs in each bucket."""
        nodes = materialize(nodes.select("node", "group", "n_shingles", "registers"))
        members = self._members.select("bucket", "node").join(nodes, "node")
        plan_args = ["bucket"], self._weight(), self._similarity.block_shingles
        is_oversized = F.col("other_blocks") > _CROWDED_BLOCKS
        plans, num_oversized = materialize_with_aggregate(
            plan_blocks(members, *plan_args), F.count_if(is_oversized)
        )
        if num_oversized:
            oversized_buckets = plans.filter(is_oversized).select("bucket")
            candidates, other_members = (
                skew_join(members, oversized_buckets, ["bucket"], how)
                for how in ("semi", "anti")
            )
            members = other_members.unionByName(
                candidates.join(self._with_enough_shared(candidates), "node", "semi")
            )
            plans = materialize(plan_blocks(members, *plan_args))
        band = F.pmod("bucket", F.lit(setsketch.NUM_REGISTERS))
        return replicate_to_tiles(members, plans, ["bucket"]).withColumn("band", band)

    def _with_enough_shared(self, candidates: DataFrame) -> DataFrame:
        """Return the nodes that may have a near duplicate in another group of ``candidates``.

        A set's Jaccard similarity to any other is at most the fraction of its shingles it shares.
        """
        config = self._similarity

        def compute_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text_slice in iter_text_slices(batch["text"]):
                    shingle_sets = [
                        hashes.view(np.int64)
                        for hashes in config.sets(batch["text"][text_slice])
                    ]
                    yield batch[text_slice].drop_columns("text").append_column(
                        "set", pa.array(shingle_sets)
                    )

        texts = candidates.select("node", "group").distinct().join(self._texts, "node")
        shingle_sets = texts.mapInArrow(
            compute_shingle_sets, "node BIGINT, group BIGINT, set ARRAY<BIGINT>"
        )
        with_sizes = materialize(shingle_sets.withColumn("size", F.size("set")))
        shingles = with_sizes.withColumn("shingle", F.explode("set"))
        is_shared = (F.min("group") < F.max("group")).alias("is_shared")
        shared_shingles = materialize(
            shingles.groupBy("shingle").agg(is_shared).filter("is_shared")
        )
        shared_counts = (
            skew_join(shingles, with_lookup_join_hint(shared_shingles), ["shingle"])
            .groupBy("node", "size")
            .count()
        )
        return materialize(
            shared_counts.filter(F.col("count") / F.col("size") >= config.threshold)
        )

    def _weight(self) -> Column:
        """Return a set's shingle count, clamped between the minimum weight and the block size."""
        weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT))
        return F.least(weight, F.lit(self._similarity.block_shingles))

    def _links(self, tiled: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) connecting all groups with near duplicates in the same tile."""
        config = self._similarity
        sketch_cols = ("node", "group", "n_shingles", "registers")
        tiled = tiled.select("bucket", "band", *TILE_KEY, BLOCK_COLUMN, *sketch_cols)
        candidates = map_tiles(
            tiled,
            ["bucket"],
            lambda tiles: [_select_candidate_rows(tiles, config)],
            tiled.schema,
        )
        with_texts = skew_join(materialize(candidates), self._texts, ["node"])
        return map_tiles(
            with_texts,
            ["bucket"],
            lambda tiles: [_build_spanning_forest(tiles, config)],
            "a BIGINT, b BIGINT",
        )


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with the root of its connected component."""
    joined = skew_join(rows, components.toDF("group", "root"), ["group"], "left")
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, registers and set ``digest`` (null if it cannot match)."""

    @F.arrow_udf("n_shingles BIGINT, digest BINARY, registers BINARY")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sizes, digests, registers = [], [], []
        for shingles in config.sets(texts):
            sizes.append(len(shingles))
            digests.append(
                xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            )
            registers.append(setsketch.sketch(shingles).tobytes())
        columns = map(
            pa.array,
            (sizes, digests, registers),
            (pa.int64(), pa.binary(), pa.binary()),
        )
        return pa.StructArray.from_arrays(
            list(columns), ["n_shingles", "digest", "registers"]
        )

    return keyed_docs.select("key", sketch_texts("text").alias("set")).select(
        F.monotonically_increasing_id().alias("node"),
        "key",
        "set.n_shingles",
        F.when(F.col("key.doc_id").isNotNull(), F.col("set.digest")).alias("digest"),
        "set.registers",
    )


def _assign_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash each band of each ``node`` to a ``bucket``, with the band index in the low bits."""
    band_width = config.band_width
    band = F.col("band")
    bands = F.explode(
        F.sequence(F.lit(0), F.lit(setsketch.NUM_REGISTERS // band_width - 1))
    )
    band_hash = F.xxhash64(F.substring("registers", band * band_width + 1, band_width))
    bucket = band_hash.bitwiseAND(-setsketch.NUM_REGISTERS) + band
    return nodes.withColumn("band", bands).select(bucket.alias("bucket"), "node")


class _CandidatePairFilter:
    """Selects row pairs that share a band and may reach the threshold based on their sketches."""

    def __init__(self, rows: pa.RecordBatch, config: SimilarityConfig):
        self._threshold = config.threshold
        self._sizes = rows["n_shingles"].to_numpy()
        self._groups = rows["group"].to_numpy()
        self._registers = to_byte_matrix(rows["registers"])
        self._keys = setsketch.compute_band_keys(self._registers, config.band_width)
        self._bands = rows["band"].to_numpy()

    def __call__(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_cross_group = self._groups[left] != self._groups[right]
        left = left[is_cross_group]
        right = right[is_cross_group]
        band_matches = self._keys[left] == self._keys[right]
        # Compare a pair only in its first shared bucket. Neighbourhood tiles have no band (-1).
        band = self._bands[left]
        should_compare = np.where(
            band < 0, band_matches.any(axis=1), band_matches.argmax(axis=1) == band
        )
        left = left[should_compare]
        right = right[should_compare]
        estimator = setsketch.JaccardEstimator(
            self._registers[left],
            self._registers[right],
            self._sizes[left],
            self._sizes[right],
        )
        is_candidate = estimator.may_reach(self._threshold)
        return left[is_candidate], right[is_candidate]


def _select_candidate_rows(
    tiles: TileBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Return the rows that may have a near duplicate in their tile and need their text fetched."""
    pair_filter = _CandidatePairFilter(tiles.rows, config)
    is_candidate = np.zeros(len(tiles.rows), bool)
    for left, right in tiles.pairs():
        needs_check = ~(is_candidate[left] & is_candidate[right])
        is_candidate[
            np.concatenate(pair_filter(left[needs_check], right[needs_check]))
        ] = True
    return tiles.rows.filter(is_candidate)


def _build_spanning_forest(
    tiles: TileBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Return edges verified by exact Jaccard similarity, skipping already connected groups."""
    pair_filter = _CandidatePairFilter(tiles.rows, config)
    threshold = Fraction(str(config.threshold))
    _, first_indices, row_to_set = np.unique(
        tiles.rows["node"], return_index=True, return_inverse=True
    )
    shingle_sets = list(config.sets(tiles.rows["text"].take(first_indices)))
    group_ids, row_to_group = np.unique(tiles.rows["group"], return_inverse=True)

    def is_near_duplicate(left_row: int, right_row: int) -> bool:
        left_set = shingle_sets[row_to_set[left_row]]
        right_set = shingle_sets[row_to_set[right_row]]
        intersection_size = int(
            np.count_nonzero(
                right_set.take(right_set.searchsorted(left_set), mode="clip")
                == left_set
            )
        )
        union_size = len(left_set) + len(right_set) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    roots = np.arange(len(group_ids))
    for left, right in tiles.pairs():
        is_disconnected = roots[row_to_group[left]] != roots[row_to_group[right]]
        left, right = pair_filter(left[is_disconnected], right[is_disconnected])
        while len(left):
            # Check one pair per row at a time: the resulting merges make most other pairs redundant.
            checked = np.unique(right, return_index=True)[1]
            matched = checked[
                np.fromiter(map(is_near_duplicate, left[checked], right[checked]), bool)
            ]
            roots = merge_groups(
                roots, row_to_group[left[matched]], row_to_group[right[matched]]
            )
            remaining = roots[row_to_group[left]] != roots[row_to_group[right]]
            remaining[checked] = False
            left, right = left[remaining], right[remaining]
    is_merged = roots != np.arange(len(group_ids))
    return pa.record_batch(
        {"a": group_ids[is_merged], "b": group_ids[roots[is_merged]]}
    )
