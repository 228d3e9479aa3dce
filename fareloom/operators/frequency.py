"""Frequency filters that keep rows with frequent key values, applied one key at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fareloom.operators.columns import all_not_null
from fareloom.operators.lookup import CheckpointedTable, measure

# A country or carrier is frequent if its fare count is strictly greater than this threshold.
FREQUENCY_THRESHOLD = 50

# Fares are filtered by destination country first, then by departing carrier.
FILTER_KEYS = ("country", "carrier_departing")


def value_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return the `row_count` for each combination of non-null keys."""
    return (
        df.filter(all_not_null(*keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )


def count_filters_passed(
    df: DataFrame, keys: Sequence[str], bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the `row_count` and number of chained filters `passed` for each key combination.

    Filter i keeps the non-null values of key i that occur in more than `bound` of the rows left by
    the previous filters. The input is scanned once, and all filters run on the aggregated counts.
    """
    counts = df.groupBy(*keys).agg(
        count("*").alias("row_count"), lit(0).alias("passed")
    )
    for stage, key in enumerate(keys):
        is_eligible = (col("passed") == stage) & col(key).isNotNull()
        frequency = F.sum(when(is_eligible, col("row_count"))).over(
            Window.partitionBy(key)
        )
        passed = when(is_eligible & (frequency > bound), stage + 1).otherwise(
            col("passed")
        )
        counts = counts.withColumn("passed", passed)
    return counts


def frequent_combinations(
    df: DataFrame, keys: Sequence[str], bound: int = FREQUENCY_THRESHOLD
) -> CheckpointedTable:
    """Return the key combinations that pass all chained filters, with their `row_count`."""
    counts = count_filters_passed(df, keys, bound)
    return measure(counts.filter(col("passed") == len(keys)).drop("passed"))


def keep_frequent(
    df: DataFrame, keys: Sequence[str], bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the rows that pass all frequency filters, applied in the order of `keys`."""
    frequent_keys = frequent_combinations(df, keys, bound)
    return frequent_keys.join_to(df, keys, "left_semi").select(*df.columns)


def counts_among_frequent(
    df: DataFrame, filter_key: str, group_key: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the `row_count` per `group_key`, including null, where `filter_key` is frequent."""
    pair_counts = (
        df.filter(all_not_null(filter_key)).groupBy(filter_key, group_key).count()
    )
    return (
        pair_counts.withColumn(
            "total", F.sum("count").over(Window.partitionBy(filter_key))
        )
        .filter(col("total") > bound)
        .groupBy(group_key)
        .agg(F.sum("count").alias("row_count"))
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], fraction: float) -> DataFrame:
    """Return the key combinations whose `row_count` exceeds `fraction` of the `total_count`."""
    counts = value_counts(df, *keys)
    total = counts.select(F.sum("row_count")).scalar()
    counts = counts.withColumn("total_count", total)
    return counts.filter(col("row_count") > col("total_count") * fraction)
