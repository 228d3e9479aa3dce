"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lower

from fareloom.llm.components import connected_components
from fareloom.llm.divide_skip import InvertedLists, link_similar_sets
from fareloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from fareloom.llm.queries import near_duplicate_components
from fareloom.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from fareloom.llm.shingles import shingle_sets
from fareloom.operators.columns import literal_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    documents,
    preserves_colliding_columns,
    run_corpus_sql,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows, to_sorted_tuples


def reference_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def connected_component_labels(num_nodes, edges):
    labels = np.arange(num_nodes)
    for edge in edges:
        min_label, max_label = sorted(labels[list(edge)])
        labels[labels == max_label] = min_label
    return labels.tolist()


def brute_force_clusters(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    return connected_component_labels(len(sets), edges)


def make_near_duplicate_texts(seed):
    """Generate edit chains, a large near-duplicate cluster, exact duplicates and a shared passage."""
    rng, texts = random.Random(seed), []
    passage = words(25, "passage")
    template = words(70, "template")

    def apply_random_edit(tokens):
        pos = rng.randrange(len(tokens) + 1)
        inserted = words(rng.randrange(3), rng.random(), 6)
        return tokens[:pos] + inserted + tokens[pos + rng.randrange(3) :]

    for chain_id in range(40):
        texts.append(words(rng.choice([2, 9, 30, 80]), f"{seed}.{chain_id}", 12))
        texts[-1] += passage * (chain_id % 2)
        for _ in range(rng.randrange(9)):
            texts.append(apply_random_edit(texts[-1]))
    texts += [apply_random_edit(apply_random_edit(template)) for _ in range(90)] + [
        template[:40]
    ] * 60
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_hashed_shingle_overlaps_match_reference():
    rng = random.Random(1)
    parts = ["a", "A", "É", "é", " ", " ", "\t", "\v", "\r\n", "\x1f", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(400)]
    hashed = [
        set(shingles) for shingles in shingle_sets(pa.array(["skipped", *texts])[1:], 3)
    ]
    reference = [reference_shingles(text, 3) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


@pytest.mark.parametrize("least", [1, 5, 30, 45])
def test_divide_skip_finds_sets_meeting_overlap_threshold(least):
    rng = np.random.default_rng(least)
    probabilities = np.linspace(0.02, 0.98, 130)
    sets = [np.flatnonzero(rng.random(130) < probabilities) for _ in range(80)]
    index = InvertedLists(sets)
    min_overlaps = least + np.arange(60) % 3
    is_eligible = rng.random(60) < 0.8
    for query in range(60, 80):
        overlaps = np.array(
            [len(np.intersect1d(sets[query], candidate)) for candidate in sets[:60]]
        )
        expected = np.flatnonzero(is_eligible & (overlaps >= min_overlaps)).tolist()
        assert list(index.partners(query, min_overlaps, is_eligible)) == expected


@pytest.mark.parametrize("similarity", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_single_block_clusters_match_brute_force(similarity):
    sets = [
        shingles
        for shingles in shingle_sets(pa.array(make_near_duplicate_texts(1)), 3)
        if len(shingles)
    ]
    labels = link_similar_sets(sets, np.arange(len(sets)), similarity)
    assert labels.tolist() == brute_force_clusters(list(map(set, sets)), similarity)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (70, 99),
    ]
    components = connected_components(literal_table(spark, edges, "a long, b long"))
    expected = enumerate(connected_component_labels(100, edges))
    assert dict(to_sorted_tuples(components.table)) == {
        node: label for node, label in expected if node > label
    }


@pytest.mark.parametrize(
    "width, similarity, block_shingles, settings",
    [(4, "0.85", 250_000, {}), (5, "0.8", 300, {}), (2, "0.6", 300, NO_BROADCAST_CONF)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, configure, width, similarity, block_shingles, settings
):
    configure(settings)
    texts = make_near_duplicate_texts(width)
    sets = [reference_shingles(text, width) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        brute_force_clusters(sets, Fraction(similarity)),
    )
    result_df = near_duplicate_groups(
        documents(spark, texts), width, float(similarity), block_shingles
    )
    assert sorted(to_sorted_tuples(result_df)) == list(expected)


def test_large_near_duplicate_cluster_is_searched_in_small_blocks(spark, monkeypatch):
    def link_with_size_limit(sets, labels, similarity):
        if len(sets) > 60:
            raise MemoryError(f"{len(sets)} sets in one block")
        return link_similar_sets(sets, labels, similarity)

    monkeypatch.setattr(
        "fareloom.llm.jaccard_join.link_similar_sets", link_with_size_limit
    )
    texts = [" ".join([*words(99, 1), str(i)]) for i in range(1500)]
    result_df = near_duplicate_groups(documents(spark, texts), block_shingles=3000)
    assert to_sorted_tuples(result_df.groupBy("component_id").count()) == [(0, 1500)]


def test_similarity_threshold_is_inclusive(spark):
    first = words(100, 1, 10**9)
    second = words(100, 2, 10**9)
    texts = [" ".join(text) for text in (first, first[:85], second, second[:84])]
    result_df = near_duplicate_groups(documents(spark, texts), 1, 0.85)
    assert to_sorted_tuples(result_df) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = " ".join(words(200_000, 1))
    edge_cases = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "A b"),
        (4, "A b"),
        (5, "a\tB "),
        (None, "a b"),
    ]
    df = with_colliding_columns(
        documents(spark, [*edge_cases, (6, long_text), (7, f"{long_text} end")]),
        "least",
    )
    assert to_sorted_tuples(near_duplicate_groups(df)) == [
        *((1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 4)),
        *((6, 199_996, 6), (7, 199_997, 6), (None, 1, 4)),
    ]
    deduped_df = drop_near_duplicates(df.filter("doc_id < 6"))
    assert to_sorted_tuples(deduped_df.select("doc_id")) == [(1,), (2,), (3,), (4,)]
    assert deduped_df.dtypes == df.dtypes and preserves_colliding_columns(deduped_df)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(
    spark, configure, settings
):
    configure(settings)
    duplicate_id_rows = [
        (1, "a"),
        (2, "a"),
        (2, "clean"),
        (3, "b"),
        (3, "B"),
        (3, "b"),
        (3, "B"),
    ]
    null_id_rows = [(None, "a"), (None, "c"), (None, "c"), (None, "d")]
    deduped_df = drop_near_duplicates(
        documents(spark, duplicate_id_rows + null_id_rows)
    )
    expected = [(1, "a"), (2, "clean"), (3, "b"), (None, "c"), (None, "d")]
    assert to_sorted_tuples(deduped_df.select("doc_id", lower("text"))) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_corpus_sql(NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir)
    assert_same_rows(near_duplicate_components(spark, sample_dir), expected)
