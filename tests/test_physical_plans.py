"""Regression tests for the physical plan properties that job performance at scale depends on."""

import re

import pytest

from fareloom.plans import archives, distances, features, prices, quality, quotes
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return lambda job: get_executed_plan(job(spark, sample_dir))


@pytest.fixture
def all_plans_of(spark, monkeypatch, plan_of):
    """Return a function that collects a job's checkpoint plans in order, followed by its result plan."""
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def collect_plans(job):
        result_plan = plan_of(job)
        return [*plans, result_plan]

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    return collect_plans


@pytest.mark.parametrize(
    "job",
    [
        archives.fold_place_names,
        archives.union_fare_archives,
        quality.incomplete_fares,
        features.build_fare_features,
        features.split_train_test,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        archives.filter_frequent_fares,
        prices.carrier_price_outliers,
        features.one_hot_fare_features,
    ],
)
def test_size_based_broadcast_avoids_shuffling_fares(plan_of, configure, job):
    # Disable auto-broadcast to simulate a large table, where Spark's size estimate would rule it out.
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "Exchange hashpartitioning" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        prices.carrier_price_boxplots,
        prices.carrier_median_prices,
        prices.carrier_median_benchmark,
    ],
)
def test_carrier_quantiles_scan_fares_twice(all_plans_of, job):
    assert "".join(all_plans_of(job)).count("FileScan") == 2


def test_html_regex_runs_once_before_any_shuffle(plan_of):
    plan = plan_of(distances.parse_distance_pages)
    assert plan.count("regexp_extract(html") == 1
    assert plan.rindex("Exchange") < plan.index("regexp_extract(html")


def test_raw_quotes_are_shuffled_once(plan_of):
    assert len(re.findall("Exchange .*search_id", plan_of(quotes.tidy_raw_quotes))) == 1


def test_top_fares_avoid_global_sort(plan_of):
    plan = plan_of(prices.most_expensive_fares)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(distances.far_destination_countries)
    assert "GreaterThan(distance_km,10000.0)" in plan
    assert "ReadSchema: struct<country:string,distance_km:double>" in plan
