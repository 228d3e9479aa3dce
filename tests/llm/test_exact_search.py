"""Tests for exact search against brute force, and for cover tree invariants."""

import math

import numpy as np
import pytest

from fareloom.llm.cover_tree import CoverTree, DualTreeSearch, build_cover_tree
from fareloom.llm.exact_search import top_inner_products
from fareloom.llm.queries import exact_neighbours
from fareloom.llm.queries_sql import EXACT_NEIGHBOURS_SQL
from tests.llm.support import run_corpus_sql, create_vectors_df, with_colliding_columns
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_knn(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in data if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def build_test_cover_tree(points, first_id=0):
    order, nodes = build_cover_tree(points)
    node_arrays = nodes["parent"], nodes["size"], nodes["radius"]
    return CoverTree(order + first_id, points[order], *node_arrays)


def make_clustered_points(count, seed):
    centres = np.random.default_rng(0).normal(size=(12, 8)) * 300
    rng = np.random.default_rng(seed)
    return (
        centres[rng.integers(12, size=count)] + rng.normal(size=(count, 8)) * 8
    ).round()


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = build_test_cover_tree(
        np.vstack([make_clustered_points(400, 1), np.zeros((5, 8))])
    )
    assert sorted(tree.ids) == list(range(405))
    for node in range(405):
        distances = np.linalg.norm(
            tree.points[tree.subtree(node)] - tree.points[node], axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node])
        children = tree.points[tree.children(np.array([node]))]
        separations = np.linalg.norm(children[:, None] - children, axis=2)
        assert (
            separations[np.triu_indices(len(children), 1)]
            >= tree.radii[node] / 1.3 - 1e-9
        ).all()


def test_search_prunes_most_clustered_pairs_and_remains_exact():
    queries = make_clustered_points(2000, 1)
    data = make_clustered_points(4000, 2)
    search = DualTreeSearch(
        build_test_cover_tree(queries, 10_000), build_test_cover_tree(data), 3
    )
    top_k = search.run()
    expected = np.argsort(-(queries[top_k.query_ids - 10_000] @ data.T), kind="stable")[
        :, :3
    ]
    assert np.array_equal(top_k.ids, expected)
    assert search.scored_pairs < 0.25 * len(queries) * len(data)


@pytest.mark.parametrize("spread, block_rows", [(2, 60), (200, 60), (2, 10_000)])
def test_blocked_search_matches_brute_force_with_ties_and_skew(
    spark, spread, block_rows
):
    matrix = np.random.default_rng(spread).integers(-spread, spread + 1, (450, 4))
    matrix[::3], matrix[1] = matrix[0], 0
    data = list(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, data, "long")
    result_df = top_inner_products(df.filter("id < 130"), df, 5, block_rows)
    assert sorted(to_sorted_tuples(result_df)) == brute_force_knn(data[:130], data, 5)


def test_handles_invalid_rows_duplicates_and_column_collisions(spark):
    valid = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 3.0, 9.0])]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    duplicates = [(1, [1.0, 2.0]), (2, [0.25])]
    df = with_colliding_columns(
        create_vectors_df(spark, valid + invalid + duplicates), "score", "rank"
    )
    assert sorted(to_sorted_tuples(top_inner_products(df, df, 5))) == brute_force_knn(
        valid, valid, 5
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    data = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    df = create_vectors_df(spark, data, "long")
    assert sorted(to_sorted_tuples(top_inner_products(df, df, 2))) == brute_force_knn(
        data, data, 2
    )


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    single_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for queries_df, data_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_inner_products(queries_df, data_df, 5).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_corpus_sql(EXACT_NEIGHBOURS_SQL, sample_dir)
    assert_same_rows(exact_neighbours(spark, sample_dir), expected)
