"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import numpy as np
import pytest

from fareloom.plans.prices import approx_country_price_quartiles
from fareloom.plans.quality import approx_distinct_counts
from fareloom.plans.shared_sql import FARES_SQL, TIDY_SQL
from tests.rows import make_fare, make_edge_case_tables
from tests.support import append_input_file, run_sql, to_sorted_tuples


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, sample_dir, tmp_path):
    if request.param == "sample":
        return sample_dir
    return append_input_file(
        tmp_path,
        "fares",
        make_edge_case_tables()["fares"] if request.param == "odd" else [],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    fares = run_sql(f"WITH {FARES_SQL} SELECT {TIDY_SQL} FROM tidy", data_dir)
    values_by_column = {
        name: fares[name].drop_null().to_pylist() for name in fares.column_names
    }
    values_by_column["all_columns"] = to_sorted_tuples(fares)

    actual = {
        name: counts
        for name, *counts in to_sorted_tuples(approx_distinct_counts(spark, data_dir))
    }

    assert actual == {
        name: [len(values), pytest.approx(len(set(values)), rel=0.05)]
        for name, values in values_by_column.items()
    }


def test_fares_with_nulls_in_different_columns_are_distinct(spark, tmp_path):
    append_input_file(
        tmp_path,
        "fares",
        [make_fare(1, carrier_departing=None), make_fare(2, carrier_arriving=None)],
    )
    assert ("all_columns", 2, 2) in to_sorted_tuples(
        approx_distinct_counts(spark, str(tmp_path))
    )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    sql = """SELECT country, list(min_price) FROM fares
        WHERE country IS NOT NULL AND isfinite(min_price) GROUP BY country"""
    prices_by_country = {
        country: np.array(prices)
        for country, prices in to_sorted_tuples(run_sql(sql, data_dir))
    }

    actual = to_sorted_tuples(approx_country_price_quartiles(spark, data_dir))

    assert [row[0] for row in actual] == list(prices_by_country)
    for country, count, min_price, *quartiles, max_price in actual:
        prices = prices_by_country[country]
        assert (count, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        assert [min_price, *quartiles, max_price] == sorted(
            [min_price, *quartiles, max_price]
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (prices < estimate).sum() <= (probability + 0.01) * count + 1
            assert (prices <= estimate).sum() >= (probability - 0.01) * count - 1
