"""Price reports by country and carrier, used for the study's charts.

Statistics use finite prices only. Medians and quartiles are exact except in `approx_` jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count_if, desc, desc_nulls_last, when

from fareloom.functions.numbers import (
    finite_or_null,
    fixed_decimals,
    is_finite,
    positive_log,
)
from fareloom.operators.boxplot import boxplots, outliers
from fareloom.operators.columns import nans_to_nulls, all_not_null
from fareloom.operators.frequency import (
    FILTER_KEYS,
    FREQUENCY_THRESHOLD,
    frequent_combinations,
    keep_frequent,
)
from fareloom.operators.histogram import Axis, histograms
from fareloom.operators.quantiles import (
    estimate_quantiles,
    summarize,
    count_finite_values,
)
from fareloom.operators.ranking import number_rows, top_k
from fareloom.schemas import TIDY_COLUMNS
from fareloom.sources.tables import read_table

# Prices at or above this value are excluded from the zoomed-in histograms.
PRICE_CUTOFF = 500_000.0
LEVEL_BINS = 100
LOG_BINS = 50

# Long-haul carrier excluded from the benchmark because its median price would skew it.
OUTLYING_CARRIER = "Velmorra Air"

_MEDIAN_PRICE = {"median_price": 0.5}
_PRICE_NAMES = {
    "value_count": "price_count",
    "min_value": "lowest_price",
    "mean_value": "mean_price",
    "median": "median_price",
    "max_value": "highest_price",
}


def most_expensive_fares(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most expensive fares with all tidy columns, breaking ties by lowest `fare_id`."""
    fares = read_table(spark, data_dir, "fares").select("fare_id", *TIDY_COLUMNS)
    sort_order = [desc("min_price"), asc("fare_id")]
    return top_k(fares.filter(is_finite("min_price")), sort_order, count)


def top_carriers_by_count(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top departing carriers by number of priced fares, with their mean price."""
    price = finite_or_null("min_price")
    carrier_stats = (
        read_table(spark, data_dir, "fares")
        .filter(all_not_null("carrier_departing"))
        .groupBy("carrier_departing")
        .agg(F.count(price).alias("price_count"), avg(price).alias("mean_price"))
    )
    ranked = top_k(
        carrier_stats, [desc("price_count"), asc("carrier_departing")], count
    )
    return ranked.withColumn("mean_price_text", fixed_decimals("mean_price"))


def country_median_prices(
    spark: SparkSession, data_dir: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the median price and bar chart ranks of each country with more than `bound` fares.

    `price_place` ranks by median price descending. `count_place` ranks by the number of fares with
    a non-null departing carrier, ascending.
    """
    fares = read_table(spark, data_dir, "fares").filter(all_not_null("country"))
    country_counts = (
        fares.groupBy("country")
        .agg(
            F.count("*").alias("fares"),
            F.count("carrier_departing").alias("carrier_fare_count"),
        )
        .filter(col("fares") > bound)
    )
    medians = summarize(fares, ["country"], "min_price", _MEDIAN_PRICE)
    return _rank_by_median_and_count(
        medians, country_counts, "country", "carrier_fare_count"
    )


def carrier_median_prices(
    spark: SparkSession, data_dir: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the median price and chart ranks of each frequent departing carrier.

    `price_place` ranks by median price descending. `count_place` ranks by fare count ascending.
    """
    fares = read_table(spark, data_dir, "fares")
    frequent_pairs = frequent_combinations(fares, FILTER_KEYS, bound)
    carrier_counts = frequent_pairs.table.groupBy("carrier_departing").agg(
        F.sum("row_count").alias("fare_count")
    )
    medians = _carrier_medians(frequent_pairs.join_to(fares, FILTER_KEYS, "left_semi"))
    return _rank_by_median_and_count(
        medians, carrier_counts, "carrier_departing", "fare_count"
    )


def carrier_median_benchmark(
    spark: SparkSession,
    data_dir: str,
    excluded_carrier: str = OUTLYING_CARRIER,
    bound: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Return the chart benchmark: the unweighted mean of carrier medians, excluding one carrier."""
    medians = _carrier_medians(_read_frequent_fares(spark, data_dir, bound))
    is_excluded = col("carrier_departing") == excluded_carrier
    return medians.agg(
        avg(when(~is_excluded, col("median_price"))).alias("benchmark_price"),
        count_if(~is_excluded).alias("carrier_count"),
        F.max(when(is_excluded, col("median_price"))).alias("excluded_median"),
    )


def carrier_price_boxplots(
    spark: SparkSession, data_dir: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return notched box plot statistics per frequent carrier, by descending median price."""
    boxplot_stats = boxplots(
        _read_frequent_fares(spark, data_dir, bound), ["carrier_departing"], "min_price"
    )
    boxplot_stats = boxplot_stats.withColumnsRenamed(_PRICE_NAMES)
    ranked = number_rows(
        boxplot_stats, {"place": [desc("median_price"), asc("carrier_departing")]}
    )
    return ranked.select(
        "carrier_departing", "place", *boxplot_stats.columns[1:]
    ).orderBy("place")


def carrier_price_outliers(
    spark: SparkSession, data_dir: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return fares priced outside the IQR fences of their departing carrier's box plot."""
    fares = _read_frequent_fares(spark, data_dir, bound)
    prices = fares.select("fare_id", "carrier_departing", "min_price")
    outlier_fares = outliers(prices, ["carrier_departing"], "min_price")
    return outlier_fares.withColumnRenamed("fence", "fence_price")


def price_histograms(
    spark: SparkSession, data_dir: str, cutoff: float = PRICE_CUTOFF
) -> DataFrame:
    """Build linear- and log-scale histograms of all prices and of those strictly below `cutoff`."""
    price = col("min_price")
    price_sets = {"all": price, "under_cutoff": when(price < cutoff, price)}
    axes = {
        (price_set, scale): axis
        for price_set, prices in price_sets.items()
        for scale, axis in _price_axes(prices).items()
    }
    bins = histograms(
        read_table(spark, data_dir, "fares"), ["price_set", "price_scale"], axes
    )
    return bins.withColumnRenamed("row_count", "fare_count")


def label_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build linear- and log-scale histograms of enriched fare prices to choose the model label."""
    axes = {(scale,): axis for scale, axis in _price_axes(col("min_price")).items()}
    bins = histograms(
        read_table(spark, data_dir, "enriched_fares"), ["price_scale"], axes
    )
    return bins.withColumnRenamed("row_count", "fare_count")


def departure_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices by departure date, country and departing carrier."""
    keys = ["outbound_date", "country", "carrier_departing"]
    summary = summarize(
        read_table(spark, data_dir, "fares"), keys, "min_price", _MEDIAN_PRICE
    )
    return summary.withColumnsRenamed(_PRICE_NAMES).select(
        *keys,
        "price_count",
        "lowest_price",
        "median_price",
        "mean_price",
        "highest_price",
    )


def approx_country_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's price quartiles in one scan; count, min and max are exact."""
    summary = estimate_quantiles(
        read_table(spark, data_dir, "fares"), ["country"], "min_price"
    )
    return summary.withColumnsRenamed(_PRICE_NAMES).select(
        "country",
        "price_count",
        "lowest_price",
        "q1",
        "median_price",
        "q3",
        "highest_price",
    )


def melt_fare_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each enriched fare into a price row and a distance row for per-carrier charts."""
    fares = nans_to_nulls(read_table(spark, data_dir, "enriched_fares"))
    return fares.unpivot(
        ["fare_id", "carrier_departing"],
        ["min_price", "distance_km"],
        "measure_name",
        "measure_value",
    ).select("fare_id", "measure_name", "carrier_departing", "measure_value")


def _read_frequent_fares(spark: SparkSession, data_dir: str, bound: int) -> DataFrame:
    return keep_frequent(read_table(spark, data_dir, "fares"), FILTER_KEYS, bound)


def _price_axes(prices: Column) -> dict[str, Axis]:
    return {
        "level": Axis(prices, LEVEL_BINS),
        "log": Axis(positive_log(prices), LOG_BINS),
    }


def _carrier_medians(fares: DataFrame) -> DataFrame:
    keys = ["carrier_departing"]
    return summarize(
        count_finite_values(fares, keys, "min_price"),
        keys,
        "min_price",
        _MEDIAN_PRICE,
        "count",
    )


def _rank_by_median_and_count(
    medians: DataFrame, group_counts: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Join median prices to group counts and rank by descending median and by ascending count."""
    group_stats = group_counts.join(medians, key, "left").select(
        key, "median_price", count_column
    )
    return number_rows(
        group_stats,
        {
            "price_place": [desc_nulls_last("median_price"), asc(key)],
            "count_place": [asc(count_column), asc(key)],
        },
    ).orderBy("price_place")
