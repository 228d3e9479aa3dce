"""Tests for cross-polytope LSH search: recall against brute force and score accuracy."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fareloom.llm.approximate_search import nearest_neighbours
from fareloom.llm.cross_polytope import CrossPolytopeHash, rotate
from fareloom.llm.queries import approximate_neighbours
from tests.llm.support import (
    NO_BROADCAST_CONF,
    create_vectors_df,
    with_colliding_columns,
)
from tests.support import to_sorted_tuples


def validate_and_compute_recall(result_df, matrix, query_ids, k=5):
    """Validate ranks and scores, and return recall@k against brute-force cosine search."""
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = sorted(to_sorted_tuples(result_df))
    hits = 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        top_k, cosines = rows[i * k : (i + 1) * k], (
            normalized * normalized[query_id]
        ).sum(axis=1)
        cosines[query_id] = -np.inf
        assert top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in top_k] == pytest.approx(
            [cosines[row[2]] for row in top_k], abs=1e-12
        )
        hits += len(
            {row[2] for row in top_k} & set(np.argsort(-cosines, kind="stable")[:k])
        )
    return hits / len(rows)


def test_rotation_matches_sign_flips_and_hadamard_transforms():
    flips, hadamard = CrossPolytopeHash.draw(16, 1, 1, seed=1).signs[0, 0], np.ones(
        (1, 1)
    )
    for _ in range(4):
        hadamard = np.kron(hadamard, [[1, 1], [1, -1]]) / math.sqrt(2)
    expected = np.linalg.multi_dot([hadamard * signs.T for signs in flips[::-1]])
    np.testing.assert_allclose(rotate(np.eye(16), flips), expected, atol=1e-6)


def test_probe_sequence_is_prefix_stable_and_covers_all_buckets():
    hasher = CrossPolytopeHash.draw(10, tables=3, buckets=200, seed=1)
    matrix = np.random.default_rng(1).normal(size=(20, 10))
    all_probes = hasher.probes(matrix, hasher.table_buckets)
    assert hasher.table_buckets == 256
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(3 * 256)).all()
    for num_probes in (1, 7):
        assert np.array_equal(
            hasher.probes(8 * matrix, num_probes), all_probes[:, :, :num_probes]
        )


def test_recall_holds_for_queries_outside_the_tuning_sample(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6000, 24)) * rng.uniform(0.1, 9, (6000, 1))
    df = create_vectors_df(spark, matrix)
    result_df = nearest_neighbours(df.filter("id % 20 = 0"), df, 5, tuning_queries=60)
    assert 0.9 <= validate_and_compute_recall(result_df, matrix, range(0, 6000, 20)) < 1


def test_splitting_skewed_cells_preserves_results(spark, configure):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(600, 8))
    matrix[::3], matrix[1::3] = matrix[0], matrix[1] + rng.normal(size=(200, 8)) * 1e-3
    df = create_vectors_df(spark, matrix)
    baseline_df = nearest_neighbours(df.filter("id < 240"), df, 5, tables=2)
    assert validate_and_compute_recall(baseline_df, matrix, range(240)) >= 0.9
    configure(NO_BROADCAST_CONF)
    split_df = nearest_neighbours(df.filter("id < 240"), df, 5, tables=2, task_rows=50)
    assert to_sorted_tuples(split_df) == to_sorted_tuples(baseline_df)


def test_outlier_query_returns_k_neighbours(spark):
    matrix = 1 + np.random.default_rng(4).normal(size=(300, 16)) * 0.01
    matrix[0] *= -1
    df = create_vectors_df(spark, matrix)
    assert (
        validate_and_compute_recall(nearest_neighbours(df, df, 5), matrix, range(300))
        >= 0.9
    )


def test_handles_invalid_rows_duplicates_and_column_collisions(spark):
    valid = [(1, [2.0, 0.0]), (2, [0.5]), (3, [0.0, -1.0]), (1, [2.0, 0.0])]
    invalid = [
        (4, None),
        (5, []),
        (6, [0.0]),
        (7, [1.0, None]),
        (8, [math.nan]),
        (None, [1.0]),
    ]
    df = with_colliding_columns(
        create_vectors_df(spark, valid + invalid), "score", "rank", "buckets"
    )
    assert to_sorted_tuples(nearest_neighbours(df, df, 5)) == [
        *((1, 1, 2, 1.0), (1, 2, 3, 0.0)),
        *((2, 1, 1, 1.0), (2, 2, 3, 0.0)),
        *((3, 1, 1, 0.0), (3, 2, 2, 0.0)),
    ]


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    single_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for queries_df, data_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert nearest_neighbours(queries_df, data_df, 5).isEmpty()


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    result_df = approximate_neighbours(spark, sample_dir)
    assert (
        validate_and_compute_recall(result_df, matrix, range(0, len(matrix), 50)) >= 0.9
    )
