"""Notched box plot statistics and IQR-based outlier detection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, sqrt, when

from fareloom.functions.numbers import is_finite
from fareloom.operators.lookup import join_lookup
from fareloom.operators.quantiles import QUARTILES, summarize, count_finite_values

# Standard interquartile range (IQR) multipliers for the fences and the notch (McGill, Tukey and
# Larsen, "Variations of Box Plots", 1978).
FENCE_IQR_FACTOR = 1.5
NOTCH_IQR_FACTOR = 1.57


def boxplots(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the count, quartiles, whiskers, notch and outlier count for each group.

    Groups with no finite values are omitted. A whisker ends at the most extreme value on or within
    its fence, but never inside the box. The input is scanned once, and all statistics are derived
    from the resulting value counts.
    """
    value, median = col(column), col("median")
    is_inlier = value.between(col("fence_low"), col("fence_high"))
    notch_margin = NOTCH_IQR_FACTOR * (col("q3") - col("q1")) / sqrt("value_count")
    counts = count_finite_values(df, keys, column)
    return (
        join_lookup(counts, _fences(counts, keys, column), keys)
        .groupBy(*keys, "value_count", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, value)), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), "q3").alias("whisker_high"),
            (median - notch_margin).alias("notch_low"),
            (median + notch_margin).alias("notch_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outlier_count"),
        )
    )


def outliers(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return rows strictly outside their group's fences, with the `side` and `fence` crossed."""
    value = col(column)
    low = col("fence_low")
    high = col("fence_high")
    fences = _fences(count_finite_values(df, keys, column), keys, column)
    return (
        join_lookup(df.filter(is_finite(column)), fences, keys)
        .filter(~value.between(low, high))
        .select(
            *df.columns,
            when(value < low, "low").otherwise("high").alias("side"),
            when(value < low, low).otherwise(high).alias("fence"),
        )
    )


def _fences(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    margin = FENCE_IQR_FACTOR * (col("q3") - col("q1"))
    return summarize(counts, keys, column, QUARTILES, counted_in="count").select(
        *keys,
        "value_count",
        *QUARTILES,
        (col("q1") - margin).alias("fence_low"),
        (col("q3") + margin).alias("fence_high"),
    )
