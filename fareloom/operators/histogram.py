"""Equal-width binning in one and two dimensions, for histograms and scatter plots.

The input is scanned twice regardless of the number of charts: once for min/max, once for counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    struct,
    when,
)

from fareloom.functions.numbers import finite_or_null
from fareloom.operators.columns import literal_table, all_not_null, explode_variants


@dataclass(frozen=True)
class Axis:
    """A column to bin and its number of bins. Non-finite values are ignored."""

    values: Column
    bins: int


def histograms(
    df: DataFrame, label_columns: Sequence[str], axes: Mapping[tuple[str, ...], Axis]
) -> DataFrame:
    """Compute a histogram for each axis. `axes` is keyed by the values of `label_columns`.

    Returns one row per axis and bin, including empty bins, with the labels, `bin_number` (0-based),
    `bin_low`, `bin_high` and `row_count`. Bins span each axis's min to max, padded by 0.5 on both
    sides if the two are equal. The last bin includes its upper edge. Empty axes produce no rows.
    """
    bin_rows, slot_exprs = [], []
    for (key, axis), (low, high) in zip(
        axes.items(), _extremes(df, list(axes.values()))
    ):
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        width = (high - low) / axis.bins
        slot_exprs.append(_bin_number(axis, low, high) + len(bin_rows))
        bin_rows += [
            (*key, n, low + n * width, low + (n + 1) * width) for n in range(axis.bins)
        ]

    ddl_fields = [f"{name} string" for name in label_columns]
    ddl_fields += ["bin_number int", "bin_low double", "bin_high double", "slot int"]
    indexed_rows = [(*row, slot) for slot, row in enumerate(bin_rows)]
    bins = literal_table(df.sparkSession, indexed_rows, ", ".join(ddl_fields))
    binned_values = df.select(
        explode(array(*slot_exprs).cast("array<int>")).alias("slot")
    )
    # Safe to broadcast: there is at most one count per bin.
    counts = broadcast(binned_values.groupBy("slot").count())
    return (
        bins.join(counts, "slot", "left")
        .withColumn("row_count", coalesce("count", lit(0)))
        .drop("slot", "count")
    )


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute the histogram of a single column; see `histograms`."""
    return histograms(df, [], {(): Axis(col(column), num_bins)})


def density(
    df: DataFrame, label_column: str, x_axes: Mapping[str, Axis], y_axis: Axis
) -> DataFrame:
    """Compute a 2D histogram of each x axis against `y_axis`, omitting empty cells.

    Returns the x axis name in `label_column`, `x_bin`, `y_bin`, `row_count`, `mean_x` and `mean_y`.
    All values of a constant axis fall in bin 0.
    """
    y_bounds, *x_bounds = _extremes(df, [y_axis, *x_axes.values()])
    x_variants = {
        name: {"x": axis.values, "x_bin": _bin_number(axis, *bounds)}
        for (name, axis), bounds in zip(x_axes.items(), x_bounds)
    }
    return (
        df.withColumns({"_y": y_axis.values, "y_bin": _bin_number(y_axis, *y_bounds)})
        .select("_y", "y_bin", explode_variants(label_column, x_variants))
        .groupBy(label_column, "x_bin", "y_bin")
        .agg(
            count("*").alias("row_count"),
            avg("x").alias("mean_x"),
            avg("_y").alias("mean_y"),
        )
        .filter(all_not_null("x_bin", "y_bin"))
    )


def _extremes(
    df: DataFrame, axes: Sequence[Axis]
) -> list[tuple[float | None, float | None]]:
    values = [finite_or_null(axis.values.cast("double")) for axis in axes]
    bounds = df.agg(*(struct(F.min(value), F.max(value)) for value in values)).first()
    return list(bounds)


def _bin_number(axis: Axis, low: float | None, high: float | None) -> Column:
    value = finite_or_null(axis.values)
    width = 0.0 if low is None else (high - low) / axis.bins
    index = least(floor((value - low) / width), lit(axis.bins - 1)) if width else lit(0)
    return when(value.isNotNull(), index.cast("int"))
