"""Find near-duplicate embeddings by filtering on binary codes and verifying the exact cosine.

Identical vectors are deduplicated first. The rest are bucketed by a few sign bits of their codes,
using enough LSH tables for near duplicates to collide. Only the codes are shuffled to the buckets.
Full vectors are joined in for candidate pairs that the confidence bounds cannot rule out, and only
those pairs are verified. Tasks emit counts and spanning forests, never all pairs.

A dense cluster of near duplicates would still produce quadratically many pairs. However, vectors
within half the threshold angle of a centre form a clique, so they are counted without comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import binary_codes
from shoptrail.llm.arrays import iter_bounded_slices, to_byte_matrix, mix_hash64
from shoptrail.llm.binary_codes import QuantizedVectors, VectorQuantizer
from shoptrail.llm.tiles import (
    TileBatch,
    replicate_to_tiles,
    map_tiles,
    merge_groups,
    plan_blocks,
)
from shoptrail.plans.graphs import connected_components
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize, materialize_and_clean_up

_GROUP = ("label", "dimensions")
_VECTOR = ("label", "digest")
_BUCKET = (*_GROUP, "table", "cell")

# Maximum number of hot buckets to compute centres for, and approximate sample size per bucket.
# Clusters without a centre fall back to pairwise comparison, which gives the same result.
_CENTRES, _CENTRE_SAMPLE = 64, 64

_CODE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "signs": pa.binary(),
        "factor": pa.float32(),
        "levels": pa.binary(),
        "step": pa.float32(),
    }
)


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    Vectors are linked if their cosine similarity is at least ``threshold``. LSH misses a pair at
    the threshold with probability at most ``miss_chance``, regardless of dataset size. A pair is
    verified unless its estimate is more than ``sigmas`` standard errors below the threshold.
    Each task compares blocks of about ``block_rows`` vectors.
    """

    threshold: float = 0.98
    miss_chance: float = 1e-5
    sigmas: float = 6.0
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")

    def masks(self, code_bits: int, key_bits: int, tables: int) -> np.ndarray:
        """Return the bitmask that selects each LSH table's key bits, packed into 64-bit words."""
        random_values = np.random.default_rng([self.seed, code_bits, key_bits]).random(
            (tables, code_bits)
        )
        return np.packbits(random_values.argsort(axis=1) < key_bits, axis=1).view(
            np.uint64
        )


def find_embedding_duplicate_groups(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows are linked if they have the same ``label`` and the double-precision cosine similarity of
    their ``embedding``s meets the threshold. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.

    No other column is read. A row has no links if its id, label or vector is null, or the vector
    is empty, zero or has a null or non-finite element. Vectors of different dimensions never link.
    Duplicate rows are all returned and link to each other; rows that share an id share a
    component. A row with a null id is kept, with a null component. Empty input returns no rows.
    """
    return materialize_and_clean_up(
        vectors.sparkSession, lambda: _groups(vectors, config)
    )


def _groups(vectors: DataFrame, config: CosineSearchConfig) -> DataFrame:
    encoded = materialize(_encoded(vectors, config))
    distinct_vectors = materialize(
        encoded.filter(F.col("digest").isNotNull())
        .groupBy(*_VECTOR, "dimensions")
        .agg(F.min("node"), F.min("vec_id"), F.count("*"))
        .toDF(*_VECTOR, "dimensions", "node", "owner", "copies")
    )
    nodes = encoded.join(
        distinct_vectors.select("node", "owner", "copies").hint("shuffle_hash"), "node"
    )

    # Each extra key bit halves the bucket size; use enough bits for a bucket to fit in a block.
    key_bits = F.greatest(F.ceil(F.log2(F.count("*") / config.block_rows)), F.lit(0))
    group_key_bits = materialize(
        distinct_vectors.groupBy(*_GROUP).agg(key_bits.cast("int").alias("key_bits"))
    )
    codes = nodes.select(*_GROUP, "node", "signs", "factor", "levels", "step")
    bucketed = materialize(
        _assign_lsh_buckets(skew_join(codes, group_key_bits, _GROUP), config)
    )
    cliques = _assign_cliques(
        nodes, _find_hot_bucket_centres(bucketed, nodes, config), config
    )
    bucketed = bucketed.join(cliques.select("node", "group"), "node")
    blocks = materialize(plan_blocks(bucketed, _BUCKET, F.lit(1), config.block_rows))
    tiled = replicate_to_tiles(bucketed, blocks, _BUCKET)

    candidates = map_tiles(
        tiled,
        _BUCKET,
        lambda tiles: [_select_candidate_rows(tiles, config)],
        tiled.schema,
    )
    full_vectors = nodes.select("node", "owner", "copies", "embedding")
    links = materialize(
        map_tiles(
            skew_join(materialize(candidates), full_vectors, ["node"]),
            _BUCKET,
            lambda tiles: [_verify_candidate_pairs(tiles, config)],
            "node BIGINT, n_links BIGINT, a BIGINT, b BIGINT",
        )
    )
    link_counts = links.select("node", "n_links").unionByName(
        cliques, allowMissingColumns=True
    )
    totals = link_counts.groupBy("node").agg(F.sum("n_links"), F.min("leader"))
    degrees = distinct_vectors.select("node", *_VECTOR).join(
        totals.toDF("node", "n_links", "leader"), "node"
    )
    rows = materialize(
        skew_join(encoded.select("vec_id", *_VECTOR), degrees, _VECTOR, "left")
    )
    edges = links.select("a", "b").union(rows.select("vec_id", "leader"))
    roots = connected_components(edges).toDF("vec_id", "root")
    component = F.coalesce("root", "vec_id")
    return skew_join(rows, roots, ["vec_id"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix. Null elements become NaN."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(len(embeddings), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encoded(vectors: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Add quantized codes and a vector ``digest``, both null for rows that cannot be linked."""

    @F.arrow_udf("digest BINARY, signs BINARY, factor FLOAT, levels BINARY, step FLOAT")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        quantizers = {}
        for embeddings in batches:
            lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
            results = [None] * len(embeddings)
            for length in set(lengths.tolist()) - {0}:
                if length not in quantizers:
                    quantizers[length] = VectorQuantizer(length, config.seed)
                rows = np.flatnonzero(lengths == length)
                matrix = _to_matrix(embeddings.take(rows))
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                matrix = _rescale_rows(matrix[is_valid])
                codes = quantizers[length].encode(_l2_normalize(matrix))
                for row, vector, signs, factor, levels, step in zip(
                    rows[is_valid], matrix, *codes
                ):
                    digest = xxhash.xxh3_128_digest(vector.tobytes())
                    results[row] = (
                        digest,
                        signs.tobytes(),
                        factor,
                        levels.tobytes(),
                        step,
                    )
            yield pa.array(results, _CODE_TYPE)

    is_linkable = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    encoded = rows.withColumn("code", encode(F.when(is_linkable, F.col("embedding"))))
    return encoded.select(
        F.monotonically_increasing_id().alias("node"),
        *rows.columns,
        F.array_size("embedding").alias("dimensions"),
        "code.*",
    )


def _assign_lsh_buckets(codes: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Explode each code into one row per LSH ``table``, with its bucket key in ``cell``."""

    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_bucket_keys(signs: pa.Array, key_bits: pa.Array) -> pa.Array:
        shapes = np.stack(
            [8 * pc.binary_length(signs).to_numpy(), key_bits.to_numpy()], axis=1
        )
        results = [None] * len(signs)
        for shape in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == shape).all(axis=1))
            num_tables = binary_codes.compute_num_hash_tables(
                *shape, config.threshold, config.miss_chance
            )
            words = to_byte_matrix(signs.take(rows)).view(np.uint64)
            keys = np.zeros((len(rows), num_tables), np.uint64)
            for word, mask in zip(words.T, config.masks(*shape, num_tables).T):
                keys = mix_hash64(keys ^ (word[:, None] & mask))
            for row, row_keys in zip(rows, keys.view(np.int64)):
                results[row] = row_keys
        return pa.array(results, pa.list_(pa.int64()))

    return codes.select(
        "*",
        F.posexplode(compute_bucket_keys("signs", "key_bits")).alias("table", "cell"),
    )


def _find_hot_bucket_centres(
    bucketed: DataFrame, nodes: DataFrame, config: CosineSearchConfig
) -> list[np.ndarray]:
    """Estimate the median direction of each of the largest hot buckets in the first LSH table."""
    first_table = bucketed.filter(F.col("table") == 0).select(*_BUCKET, "node")
    hot_buckets = (
        first_table.groupBy(*_BUCKET)
        .count()
        .filter(F.col("count") > 2 * config.block_rows)
    )
    top_buckets = F.broadcast(hot_buckets.orderBy(F.desc("count")).limit(_CENTRES))
    is_sampled = F.pmod(F.xxhash64("node"), "count") < _CENTRE_SAMPLE
    sampled_nodes = F.broadcast(
        first_table.join(top_buckets, list(_BUCKET)).filter(is_sampled)
    )
    samples = (
        nodes.select("node", "embedding").join(sampled_nodes, "node").groupBy(*_BUCKET)
    )
    rows = samples.agg(F.collect_list("embedding").alias("vectors")).collect()
    medians = [
        np.median(_l2_normalize(np.array(row.vectors)), axis=0, keepdims=True)
        for row in rows
    ]
    return [_l2_normalize(median)[0] for median in medians if median.any()]


def _assign_cliques(
    nodes: DataFrame, centres: list[np.ndarray], config: CosineSearchConfig
) -> DataFrame:
    """Assign each node to a clique (``group``) and count its ``n_links`` within that clique.

    A clique contains all rows close to one centre, or otherwise a node's exact duplicates.
    ``leader`` is the smallest id in the clique.
    """
    min_cosine = math.sqrt((1 + config.threshold) / 2) + 1e-9

    @F.arrow_udf("INT")
    def find_first_close_centre(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        centre_indices = np.full(len(embeddings), -1, np.int32)
        for length in {len(centre) for centre in centres} & set(lengths.tolist()):
            rows = np.flatnonzero(lengths == length)
            centre_matrix = np.array(
                [centre for centre in centres if len(centre) == length]
            )
            is_close = (
                _l2_normalize(_to_matrix(embeddings.take(rows))) @ centre_matrix.T
                >= min_cosine
            )
            centre_indices[rows] = np.where(
                is_close.any(axis=1), is_close.argmax(axis=1), -1
            )
        return pa.array(centre_indices, mask=centre_indices < 0)

    output_cols = ("node", "group", "leader", "n_links")
    defaults = F.col("node"), F.col("owner"), F.col("copies") - 1
    if not centres:
        return materialize(nodes.select("node", *defaults).toDF(*output_cols))
    clique_keys = [*_GROUP, "centre"]
    centre = find_first_close_centre("embedding").alias("centre")
    assigned = materialize(nodes.select("node", "owner", "copies", *_GROUP, centre))
    totals = (
        assigned.dropna()
        .groupBy(clique_keys)
        .agg(F.min("node"), F.min("owner"), F.sum("copies") - 1)
    )
    joined = skew_join(
        assigned,
        materialize(totals.toDF(*clique_keys, *output_cols[1:])),
        clique_keys,
        "left",
    )
    return materialize(
        joined.select("node", *map(F.coalesce, output_cols[1:], defaults)).toDF(
            *output_cols
        )
    )


def _iter_candidate_pairs(
    tiles: TileBatch, config: CosineSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the row indices of pairs whose cosine upper bound meets the threshold."""

    def get_codes(row_slice: slice) -> QuantizedVectors:
        rows = tiles.rows[row_slice]
        signs = to_byte_matrix(rows["signs"])
        levels = to_byte_matrix(rows["levels"])
        return QuantizedVectors(
            signs, rows["factor"].to_numpy(), levels, rows["step"].to_numpy()
        )

    groups = tiles.rows["group"].to_numpy()
    for left_slice, right_slice in tiles.sides():
        if right_slice.stop - left_slice.start < 2:
            continue
        left_codes = get_codes(left_slice)
        right_codes = get_codes(right_slice)
        margins = binary_codes.compute_error_margins(
            left_codes, right_codes, config.threshold, config.sigmas
        )
        is_candidate = (
            binary_codes.estimates(left_codes, right_codes) + margins
            >= config.threshold
        )
        is_candidate &= groups[left_slice, None] != groups[right_slice]
        left, right = np.nonzero(
            np.triu(is_candidate, 1) if left_slice == right_slice else is_candidate
        )
        if not len(left):
            continue
        # Deduplicate across tables: emit a pair only from the first table in which it collides.
        key_bits, table = (
            tiles.rows[name][left_slice.start].as_py() for name in ("key_bits", "table")
        )
        differing_bits = (
            left_codes.signs.view(np.uint64)[left]
            ^ right_codes.signs.view(np.uint64)[right]
        )
        for mask in config.masks(8 * left_codes.signs.shape[1], key_bits, table):
            is_new = (differing_bits & mask).any(axis=1)
            left = left[is_new]
            right = right[is_new]
            differing_bits = differing_bits[is_new]
        if len(left):
            yield left + left_slice.start, right + right_slice.start


def _select_candidate_rows(
    tiles: TileBatch, config: CosineSearchConfig
) -> pa.RecordBatch:
    """Return the rows that belong to a candidate pair and so need their full vector."""
    is_candidate = np.zeros(len(tiles.rows), bool)
    for left, right in _iter_candidate_pairs(tiles, config):
        is_candidate[left] = is_candidate[right] = True
    return tiles.rows.filter(is_candidate)


def _verify_candidate_pairs(
    tiles: TileBatch, config: CosineSearchConfig
) -> pa.RecordBatch:
    """Return each linked row's verified link count and a spanning forest edge (``a``, ``b``)."""
    copies = tiles.rows["copies"].to_numpy()
    vec_ids = tiles.rows["owner"].to_numpy()
    counts = np.zeros(len(copies), np.int64)
    roots = np.arange(len(copies))
    for left, right in _iter_candidate_pairs(tiles, config):
        start = left.min()
        matrix = _rescale_rows(
            _to_matrix(tiles.rows["embedding"][start : right.max() + 1])
        )
        is_linked = (
            _compute_cosine_similarities(matrix, left - start, right - start)
            >= config.threshold
        )
        left, right = left[is_linked], right[is_linked]
        np.add.at(counts, left, copies[right])
        np.add.at(counts, right, copies[left])
        roots = merge_groups(roots, left, right)
    columns = {
        "node": tiles.rows["node"],
        "n_links": counts,
        "a": vec_ids,
        "b": vec_ids[roots],
    }
    return pa.record_batch(columns).filter(counts > 0)


def _compute_cosine_similarities(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact cosine similarity of each given pair of rows."""
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    dot_products = np.empty(len(left))
    for chunk in iter_bounded_slices(np.full(len(left), matrix.shape[1]), 1 << 16):
        dot_products[chunk] = np.einsum(
            "ij,ij->i", matrix[left[chunk]], matrix[right[chunk]]
        )
    return dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
