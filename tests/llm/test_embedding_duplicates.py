"""Test embedding deduplication against brute force, and binary codes against their error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import binary_codes, embedding_duplicates
from shoptrail.llm.embedding_duplicates import (
    CosineSearchConfig,
    find_embedding_duplicate_groups,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    reference_components,
    count_tiled_rows,
    with_clashing_columns,
)


def vectors(spark, rows, element_type=pa.float32()):
    schema = pa.schema(
        dict(vec_id=pa.int64(), embedding=pa.list_(element_type), label=pa.int32())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_link_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    # Clusters with similarities on both sides of the threshold; the first has a third of the rows.
    centroids = normalize_rows(rng.standard_normal((60, 64)))[
        np.r_[[0] * 200, rng.integers(1, 60, 400)]
    ]
    points = centroids + rng.uniform(0.005, 0.025, (600, 1)) * rng.standard_normal(
        (600, 64)
    )
    matrix = np.float32(np.vstack([points, points[[0] * 30], 3 * points[300:310]]))
    labels = (rng.random(len(matrix)) < 0.2).astype(int)
    ids = rng.permutation(len(matrix))

    normalized = normalize_rows(np.float64(matrix))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (n, degree, roots[n], n == roots[n]) for n, degree in zip(ids.tolist(), degrees)
    ]

    vectors_df = with_clashing_columns(
        vectors(spark, zip(ids, matrix, labels)), "n_links", "code"
    )
    assert_rows_equal(
        find_embedding_duplicate_groups(vectors_df, CosineSearchConfig(block_rows=64)),
        expected,
    )


def test_dense_cluster_skips_pairwise_block_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    cluster = 1 + 0.01 * rng.standard_normal((3000, 16))
    rows = [
        (n, vector, 0) for n, vector in enumerate(np.float32([*cluster, -cluster[0]]))
    ]
    tiled_row_counts = count_tiled_rows(monkeypatch, embedding_duplicates)
    result_df = find_embedding_duplicate_groups(
        vectors(spark, rows), CosineSearchConfig(block_rows=32)
    )
    assert_rows_equal(
        result_df, [(n, 2999, 0, n == 0) for n in range(3000)] + [(3000, 0, 3000, True)]
    )
    assert sum(tiled_row_counts) < len(rows)


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(None, [1.0, 2.0], 1), (30, [1e300, 2e300], 1), (31, [1e-300, 2e-300], 1)]
    rows += [(40, [5.0], 2), (40, [5.0], 2), (41, [-5.0], 2)]
    expected = [(None, 0, None, True), (30, 1, 30, True), (31, 1, 30, False)]
    expected += [(40, 1, 40, True), (40, 1, 40, True), (41, 0, 41, True)]
    assert_rows_equal(
        find_embedding_duplicate_groups(vectors(spark, rows, pa.float64())),
        singletons + expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_embedding_duplicate_groups(vectors(spark, [])), [])


@pytest.mark.parametrize("cosine", [0.3, 0.98])
def test_estimates_are_unbiased_and_within_error_margins(cosine):
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (cosine, np.sqrt(1 - cosine**2))
    codes = [binary_codes.VectorQuantizer(64, seed).encode(pair) for seed in range(300)]
    errors = np.array([binary_codes.estimates(c, c)[0, 1] - cosine for c in codes])
    margins = np.array(
        [
            binary_codes.compute_error_margins(c, c, cosine, sigmas=4)[0, 1]
            for c in codes
        ]
    )
    assert abs(errors.mean()) < 4 * errors.std() / np.sqrt(len(errors))
    assert (np.abs(errors) < margins).all()


def test_upper_bounds_prune_unrelated_vectors():
    unrelated = normalize_rows(np.random.default_rng(2).normal(size=(500, 64)))
    codes = binary_codes.VectorQuantizer(64, 0).encode(unrelated)
    upper_bounds = binary_codes.estimates(
        codes, codes
    ) + binary_codes.compute_error_margins(codes, codes, 0.98, 6)
    assert ((upper_bounds >= 0.98) == np.eye(500)).all()
