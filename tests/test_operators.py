"""Tests comparing the generic operators with brute-force results, including above their size limits."""

import math
import random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, when
from pyspark.sql.types import StringType

from fareloom import limits
from fareloom.operators.boxplot import boxplots, outliers
from fareloom.operators.columns import (
    columns_containing,
    columns_of_type,
    drop_columns,
    literal_table,
    rename_columns,
)
from fareloom.operators.frequency import keep_frequent
from fareloom.operators.histogram import histogram
from fareloom.operators.lookup import join_lookup, measure
from fareloom.operators.quantiles import summarize
from fareloom.operators.ranking import number_rows, top_k
from fareloom.sources.workspace import checkpoint
from tests.support import get_executed_plan, to_sorted_tuples


def test_selects_columns_by_name_and_type(spark):
    df = literal_table(spark, [], "QuoteDate string, update int, DepartureDate date")
    assert columns_containing(df, "Date") == ["QuoteDate", "DepartureDate"]
    assert columns_of_type(df, StringType) == ["QuoteDate"]


def test_unknown_column_raises(spark):
    df = literal_table(spark, [], "price double")
    with pytest.raises(ValueError, match="prize"):
        drop_columns(df, "prize")
    with pytest.raises(ValueError, match="prize"):
        rename_columns(df, {"prize": "cost"})


@pytest.mark.parametrize("sort_rows", [limits.SORT_ROWS.default, 4])
def test_summarize_is_exact_across_distributions(spark, configure, sort_rows):
    configure({limits.SORT_ROWS.key: sort_rows})
    rng = np.random.default_rng(7)
    groups = {
        "long tail": rng.lognormal(11, 1, 3000).round(),
        "both signs": rng.normal(0, 0.01, 501),
        "a hair apart": 1e6 + rng.permutation(2000) * 1e-9,
        "nested clusters": 100 + 0.5 ** rng.integers(1, 45, 999),
        "mostly equal": np.array([5.0] * 900 + [5.001, 4.999]),
        "four": np.array([1.0, 2.0, 3.0, 10.0]),
        "one": np.array([-3.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [
        ("one", math.nan),
        ("one", math.inf),
        ("one", None),
        (None, 1.0),
        ("no value", None),
    ]
    df = literal_table(spark, rows, "name string, value double").repartition(5)

    probabilities = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(summarize(df, ["name"], "value", probabilities))
    }

    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        count, mean, stddev, min_value, max_value, *quantiles = actual[name]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), 5e-16, 1e-18
        )
        assert mean == pytest.approx(values.mean())
        assert stddev == (
            pytest.approx(values.std(ddof=1), 1e-3) if count > 1 else None
        )


@pytest.mark.parametrize("sort_rows", [limits.SORT_ROWS.default, 40])
def test_number_rows_is_sequential_within_each_group(spark, configure, sort_rows):
    configure({limits.SORT_ROWS.key: sort_rows})
    group_sizes = {"hot": 300, "small": 3}
    rows = [
        (group, value) for group, size in group_sizes.items() for value in range(size)
    ]
    df = literal_table(
        spark, random.Random(1).sample(rows, len(rows)), "name string, value int"
    )
    numbered_df = number_rows(
        df, {"up": [asc("value")], "down": [desc("value")]}, ["name"]
    )
    expected = [(name, n, n + 1, group_sizes[name] - n) for name, n in rows]
    assert sorted(to_sorted_tuples(numbered_df)) == expected


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_top_k_is_independent_of_partitioning(spark, partitions):
    df = spark.range(100).withColumn("price", col("id") % 10).repartition(partitions)
    top_df = top_k(df, [desc("price"), asc("id")], 3)
    assert to_sorted_tuples(top_df) == [(1, 9, 9), (2, 19, 9), (3, 29, 9)]


def test_frequency_filters_use_exclusive_threshold_and_apply_once_in_order(spark):
    counts = {("kept", "x"): 2, ("kept", None): 1, ("exact", "y"): 2, ("big", "x"): 1}
    counts |= {("big", "y"): 2, (None, "y"): 9}
    rows = [pair for pair, count in counts.items() for _ in range(count)]
    df = literal_table(spark, rows, "country string, carrier string")
    filtered_df = keep_frequent(df, ["country", "carrier"], bound=2)
    assert to_sorted_tuples(filtered_df) == [("big", "x"), ("kept", "x"), ("kept", "x")]


@pytest.mark.parametrize("values", [[0.0, 1.0, 2.5, 9.99, 10.0, 10.0], [4.0, 4.0]])
def test_histogram_matches_numpy(spark, values):
    df = literal_table(spark, zip([*values, None, math.nan, -math.inf]), "value double")
    counts, edges = np.histogram(values, 4)
    expected = list(zip(range(4), edges, edges[1:], counts))
    assert to_sorted_tuples(histogram(df, "value", 4)) == expected


def test_value_equal_to_tukey_fence_is_not_an_outlier(spark):
    values = [-7.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 4.0, 10.0]
    df = literal_table(
        spark, [("a", value) for value in values], "name string, value double"
    )
    stats = boxplots(df, ["name"], "value").first()
    assert (stats.q1, stats.q3, stats.whisker_low, stats.whisker_high) == (
        0.0,
        4.0,
        0.0,
        10.0,
    )
    assert to_sorted_tuples(outliers(df, ["name"], "value")) == [
        ("a", -7.0, "low", -6.0)
    ]


def test_measure_counts_bytes_of_long_strings(spark):
    stats = measure(literal_table(spark, [("x" * 10_000,), (None,)], "name string"))
    assert stats.row_count == 2
    assert 10_000 < stats.byte_count < 11_000


def test_task_retries_do_not_change_results(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")

    df = spark.range(0, 30_001, 1, 2).withColumn("name", lit("all"))
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    assert measure(flaky_df).row_count == 30_001
    summary_df = summarize(flaky_df, ["name"], "id").select(
        "value_count", "q1", "median"
    )
    assert to_sorted_tuples(summary_df) == [(30_001, 7500.0, 15_000.0)]


@pytest.fixture
def skewed_rows(spark):
    """Return 90,000 skewed rows: one third have key 0 and another third have a null key."""
    bucket = col("id") % 3
    join_key = when(bucket == 0, 0).when(bucket == 1, col("id") % 1000)
    return checkpoint(spark.range(0, 90_000, 1, 12).withColumn("key", join_key))


def test_small_lookup_uses_broadcast_join(skewed_rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = join_lookup(skewed_rows, skewed_rows.groupBy("key").count(), ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_uses_sort_merge_join_with_salted_hot_keys(
    skewed_rows, configure, how
):
    lookup_df = (
        skewed_rows.groupBy(col("key").cast("int").alias("key"))
        .count()
        .filter("key < 900")
    )
    expected = to_sorted_tuples(skewed_rows.join(lookup_df, "key", how))
    configure(
        {
            limits.BROADCAST_BYTES.key: 1000,
            limits.SORT_ROWS.key: 2500,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.enabled": False,
        }
    )
    joined_df = join_lookup(skewed_rows, lookup_df, ["key"], how)

    actual = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert to_sorted_tuples(actual.drop_columns("task")) == expected
    assert np.bincount(actual["task"]).max() < 30_000 / 2
