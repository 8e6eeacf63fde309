"""Test the pigeonhole similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chargemart.llm import jobs, sql
from chargemart.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.samples import (
    to_multiset,
    find_connected_components,
    query_row_counts,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(n_dims: int) -> np.ndarray:
    """Generate vectors: a third in one cluster, small near-threshold clusters, and duplicates."""
    rng = np.random.default_rng(n_dims)
    centroids = rng.standard_normal((100, n_dims))
    vectors = centroids[np.concatenate([np.zeros(300, int), rng.integers(1, 100, 550)])]
    vectors += rng.standard_normal(vectors.shape) * rng.uniform(0.1, 0.35, (850, 1))
    vectors *= rng.uniform(0.1, 10, (850, 1))
    return rng.permutation(np.concatenate([vectors, vectors[275:325]])).astype(
        np.float32
    )


def test_job_matches_reference_sql(spark, tmp_path):
    embeddings_df = table(
        spark,
        list(enumerate(generate_clustered_vectors(64).tolist())),
        "vec_id long, embedding array<float>",
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = query_row_counts(str(tmp_path), "embeddings", sql.SIMILAR_VECTOR_GROUPS)
    assert to_multiset(jobs.embedding_near_dedup(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "length, block_dims, cell_size", [(64, 8, 40), (21, 4, 16), (3, 8, 10)]
)
def test_finds_each_pair_exactly_once_with_fine_grids_and_split_cells(
    spark, length, block_dims, cell_size
):
    vectors = generate_clustered_vectors(length).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (n, row.sum() - 1, roots[n], roots[n] == n) for n, row in enumerate(adjacency)
    ]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    assert to_multiset(
        find_embedding_duplicates(embeddings_df, 0.95, block_dims, cell_size)
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [1e300, 0.0]),
        (2, [1e-310, 0.0]),
        (3, make_unit_vector(0.95 + 1e-12)),
        (4, [0.95 - 1e-12, -make_unit_vector(0.95 - 1e-12)[1]]),
        (5, [1.0, 0.0, 0.0]),
        (6, [-1.0, 0.0]),
        (6, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    report_df = find_embedding_duplicates(
        with_conflicting_columns(table(spark, rows, SCHEMA)), 0.95
    )
    singletons = [(n, 0, n, True) for n in (*range(100, 112), 4, 5, None)]
    duplicates = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (6, 1, 6, True),
        (6, 1, 6, True),
    ]
    assert to_multiset(report_df) == to_multiset(singletons + duplicates)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA), 0.95).count() == 0
