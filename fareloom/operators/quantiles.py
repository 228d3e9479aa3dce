"""Exact quantiles for groups of any size.

Spark's `median` and `percentile` collect all distinct values of a group in one task's memory. This
module narrows the search by shuffling counts instead of values:

1. Count each group's values in narrow logarithmic bands. Cumulative counts give each band's ranks.
2. Keep the few bands that contain a target rank. Ranks on a band boundary are already resolved.
3. While a range is too large to sort, split it into equal-width slices and count again.
4. Sort the values in the remaining small ranges and select those at the target ranks.

Most tables need two scans; each additional scan narrows the ranges about a thousandfold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from fareloom import limits
from fareloom.functions.numbers import is_finite
from fareloom.operators.columns import all_not_null, union_by_name
from fareloom.operators.lookup import measure
from fareloom.sources.workspace import checkpoint

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_MOMENTS = ("value_count", "mean_value", "std_value", "min_value", "max_value")
_BANDS_PER_LOG_UNIT = 32
_SLICES_PER_RANGE = 1024


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    counted_in: str | None = None,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quantiles per group.

    Returns the keys, `value_count`, `mean_value`, `std_value`, `min_value`, `max_value` and one
    column per entry of `quantiles`. Quantile p interpolates linearly at position p * (n - 1) of
    the n sorted values. Rows with a null key or without a finite value are ignored, so groups
    with no finite values are omitted.

    `counted_in` names a frequency weight column for pre-aggregated input, such as the output of
    `count_finite_values`. When it is set, `std_value` is omitted.
    """
    value = col("_value")
    band = signum(value) * floor(log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    weight = col(counted_in) if counted_in else lit(1)
    values = (
        df.select(
            *keys, col(column).cast("double").alias("_value"), weight.alias("_count")
        )
        .filter(all_not_null(*keys))
        .filter(is_finite(value))
        .withColumn("_band", band.cast("int"))
    )

    positions = {name: (col("value_count") - 1) * p for name, p in quantiles.items()}
    ranks = [round_func(p) for p in positions.values() for round_func in (floor, ceil)]
    stat_columns = [
        name for name in _MOMENTS[1:] if not (counted_in and name == "std_value")
    ]
    return (
        union_by_name(_refine_rank_ranges(values, keys, ranks))
        .groupBy(*keys, "value_count")
        .agg(
            *(F.max(name).alias(name) for name in stat_columns),
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def count_finite_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the `count` of each finite value per group, checkpointed to avoid rescanning `df`."""
    finite = df.filter(all_not_null(*keys)).filter(is_finite(column))
    return checkpoint(finite.groupBy(*keys, column).count())


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `summarize` in one scan, with a relative rank error of at most `rank_error`."""
    estimates = percentile_approx(column, list(quantiles.values()), int(1 / rank_error))
    agg_funcs = (count, avg, stddev_samp, F.min, F.max)
    return (
        df.filter(all_not_null(*keys))
        .filter(is_finite(column))
        .groupBy(*keys)
        .agg(
            *(
                func(column).alias(name)
                for name, func in zip(_MOMENTS, agg_funcs, strict=True)
            ),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _refine_rank_ranges(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> Iterator[DataFrame]:
    """Yield successively narrower value ranges until every target rank is resolved.

    Each range spans the values `_low` to `_high` and the ranks `_first` to `_last`.
    """
    first, last, low, high = map(col, ("_first", "_last", "_low", "_high"))
    contains_rank = greatest(*(rank.between(first, last) for rank in ranks))
    is_unresolved = greatest(*((rank > first) & (rank < last) for rank in ranks)) & (
        low < high
    )
    max_sort_rows = limits.SORT_ROWS.of(values.sparkSession)

    ranges = _initial_ranges(values, keys)
    while True:
        targets = measure(
            ranges.filter(contains_rank),
            widest=F.max(when(is_unresolved, last - first)),
        )
        yield targets.table
        if targets.statistics["widest"] is None:
            return
        unresolved = targets.part(
            is_unresolved, *keys, "_band", "value_count", first, last, low, high
        )
        band_values = unresolved.join_to(values, [*keys, "_band"])
        candidates = band_values.filter(col("_value").between(low, high))
        if targets.statistics["widest"] < max_sort_rows:
            yield _single_value_ranges(candidates, keys).filter(contains_rank)
            return
        ranges = _split_ranges(candidates, keys)


def _initial_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one range per group and band, each with the summary statistics of its whole group."""
    bands = values.groupBy(*keys, "_band").agg(
        *_range_aggregates(),
        F.sum(col("_value") * col("_count")).alias("_sum"),
        var_pop("_value").alias("_variance"),
    )
    size = col("_size")
    running_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_diff = col("_sum") / size - col("mean_value")
    sum_of_squares = F.sum(size * (col("_variance") + mean_diff * mean_diff)).over(
        group_window
    )
    return (
        bands.withColumns(
            {
                "_first": F.sum(size).over(running_window) - size,
                "value_count": F.sum(size).over(group_window),
                "mean_value": F.sum("_sum").over(group_window)
                / F.sum(size).over(group_window),
                "min_value": F.min("_low").over(group_window),
                "max_value": F.max("_high").over(group_window),
            }
        )
        .withColumns(
            {
                "_last": col("_first") + size - 1,
                "std_value": sqrt(try_divide(sum_of_squares, col("value_count") - 1)),
            }
        )
        .drop("_size", "_sum", "_variance")
    )


def _split_ranges(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each range into equal-width slices. Its min and max always fall in different slices."""
    fraction = (col("_value") - col("_low")) / (col("_high") - col("_low"))
    parent_keys = [*keys, "_band", "value_count"]
    slices = candidates.groupBy(
        *parent_keys,
        col("_first").alias("_start"),
        floor(fraction * _SLICES_PER_RANGE).alias("_slice"),
    )
    running_window = Window.partitionBy(*keys, "_start").orderBy("_slice")
    end = col("_start") + F.sum("_size").over(running_window)
    return slices.agg(*_range_aggregates()).select(
        *parent_keys,
        "_low",
        "_high",
        (end - col("_size")).alias("_first"),
        (end - 1).alias("_last"),
    )


def _single_value_ranges(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ranges that are known to be small and return a separate range for each value."""
    window = Window.partitionBy(*keys, "_first").orderBy("_value")
    end = col("_first") + F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    value = col("_value")
    bounds = {
        "_low": value,
        "_high": value,
        "_first": end - col("_count"),
        "_last": end - 1,
    }
    return candidates.withColumns(bounds).select(*keys, "value_count", *bounds)


def _range_aggregates() -> list[Column]:
    return [
        F.sum("_count").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _interpolate(position: Column) -> Column:
    """Aggregate a group's ranges to the linearly interpolated value at a fractional rank."""
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def _value_at_rank(rank: Column) -> Column:
    first, last, low, high = map(col, ("_first", "_last", "_low", "_high"))
    is_range_max = (rank == last) | ((low == high) & rank.between(first, last))
    return F.max(when(rank == first, low).when(is_range_max, high))
