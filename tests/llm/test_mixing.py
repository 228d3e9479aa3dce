"""Tests for source mixing against hand-computed targets and thresholds found by sorting on the sampling hash."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareloom.llm.mixing import MixPlan, cyclic_weights
from fareloom.llm.queries import read_corpus_table, source_mix
from fareloom.operators.columns import literal_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import to_sorted_tuples


def corpus(spark, rows):
    return literal_table(spark, rows, "doc_id long, source string, text string")


def create_weights_df(spark, weights):
    return literal_table(spark, weights.items(), "source string, weight double")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", None], [8, 1, 1], k=12_000)
    return corpus(
        spark,
        [(i, source, "w " * rng.randrange(30)) for i, source in enumerate(sources)],
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["b", "a10", None, "\U0001f600", "a2", "", "\uffee", "B", "b"]
    weights_df = cyclic_weights(
        corpus(spark, [(1, source, "") for source in sources]), (5, 2, 1)
    )
    expected_order = ["", "B", "a10", "a2", "b", "\uffee", "\U0001f600", None]
    assert dict(to_sorted_tuples(weights_df)) == dict(
        zip(expected_order, [5, 2, 1] * 3)
    )


def test_unused_budget_from_capped_sources_is_redistributed(spark):
    sizes = {"a": 10, "b": 150, "c": 800, "unweighed": 40}
    df = corpus(
        spark,
        [(i, source, "w " * size) for i, (source, size) in enumerate(sizes.items())],
    )
    plan = MixPlan.plan(
        df,
        create_weights_df(spark, {"a": 5.0, "b": 2.0, "c": 1.0, "absent": 9.0}),
        1.0,
        2,
    )
    # Source a is capped immediately; b is capped only after its allocation grows from 250 to 653.
    assert to_sorted_tuples(plan.decisions()) == [
        (0, 10, 10, 20.0, 2),
        (1, 150, 150, 300.0, 2),
        (2, 800, 800, 680.0, 1),
        (3, 40, 40, 0.0, 0),
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_hash_threshold_minimizes_target_error(spark, configure, skewed, settings):
    configure(settings)
    plan = MixPlan.plan(
        skewed, create_weights_df(spark, {"hot": 3.0, "b": 1.0, None: 2.0}), 0.8, 3
    )
    decisions_df = plan.decisions().join(
        plan.sizes.select("doc_id", "source_key", "draw"), "doc_id"
    )
    for _, group in decisions_df.toPandas().sort_values("draw").groupby("source_key"):
        target = round(group["target"].iloc[0])
        sizes = group["size"]
        copies = group["copies"]
        assert copies.is_monotonic_decreasing and copies.max() - copies.min() == 1
        min_error = (sizes.cumsum() - target % sizes.sum()).abs().min()
        assert abs((sizes * copies).sum() - target) == min_error


def test_larger_budget_samples_superset_of_smaller_budget(skewed):
    weights_df = cyclic_weights(skewed, (1,))
    small_plan, large_plan = (
        MixPlan.plan(skewed.repartition(n), weights_df, n / 10, 2) for n in (2, 5)
    )
    counts = [
        Counter(to_sorted_tuples(plan.apply(skewed).select("doc_id")))
        for plan in (small_plan, large_plan)
    ]
    assert counts[0] < counts[1]
    selected_df = large_plan.decisions().where("copies > 0").select("doc_id", "copies")
    assert {
        (doc_id,): copies for doc_id, copies in to_sorted_tuples(selected_df)
    } == counts[1]


def test_handles_edge_case_rows_and_column_collisions(spark):
    edge_cases = [
        (1, None, None),
        (2, "", " \t"),
        (None, "a", "x\xa0y\vz"),
        (3, "a", "w " * 300_000),
    ]
    df = with_colliding_columns(
        corpus(spark, [*edge_cases, edge_cases[2]]), "copies", "passes", "weight"
    )
    plan = MixPlan.plan(df, cyclic_weights(df, (1,)), 5, 2)
    assert to_sorted_tuples(plan.decisions().select("doc_id", "size", "copies")) == [
        *((1, 0, 0), (2, 0, 0), (3, 300_000, 2)),
        *((None, 2, 2), (None, 2, 2)),
    ]
    mixed_df = plan.apply(df)
    assert (
        mixed_df.dtypes == df.dtypes
        and mixed_df.count() == 6
        and preserves_colliding_columns(mixed_df)
    )


def test_empty_input_returns_no_decisions(spark):
    df = corpus(spark, [])
    assert MixPlan.plan(df, cyclic_weights(df, (1,))).decisions().isEmpty()


def test_meets_source_targets_on_sample_data(spark, sample_dir):
    result_df = source_mix(spark, sample_dir)
    result_df = result_df.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    sources = result_df.groupBy("source", "source_size", "target")
    sources = sources.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).toPandas()
    assert sources["target"].sum() == pytest.approx(1.5 * sources["source_size"].sum())
    assert (sources["target"] <= 2 * sources["source_size"]).all()
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["largest"] / 2 + 1
    ).all()
