"""Regression metrics, and a breakdown of where a model over- or underpredicts."""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, sqrt, var_pop, when

from fareloom.models.base import PREDICTED
from fareloom.models.features import LABEL, SPLITS


class Score(NamedTuple):
    """Regression metrics for a set of predictions. Undefined metrics are None."""

    row_count: int = 0
    mean_label: float | None = None
    label_variance: float | None = None
    mse: float | None = None

    @property
    def rmse(self) -> float | None:
        return None if self.mse is None else math.sqrt(self.mse)

    @property
    def rmse_ratio(self) -> float | None:
        """RMSE divided by the mean label. The label is log-scaled, so this is not a price error."""
        return (
            self.rmse / self.mean_label
            if self.mse is not None and self.mean_label
            else None
        )

    @property
    def r2(self) -> float | None:
        is_defined = self.mse is not None and self.label_variance
        return 1 - self.mse / self.label_variance if is_defined else None


def exact_variance(column: Column) -> Column:
    """Return a population variance aggregate that is exactly 0 when all values are equal."""
    return when(F.min(column) == F.max(column), 0.0).otherwise(var_pop(column))


def actual_and_predicted(predictions: DataFrame) -> DataFrame:
    """Select each fare's id, split, label (as `actual`) and prediction."""
    return predictions.select("fare_id", "split", col(LABEL).alias("actual"), PREDICTED)


def compute_score(predictions: DataFrame) -> Score:
    return Score(*predictions.agg(*_score_aggregates()).first())


def scores_by_split(predictions: DataFrame) -> dict[str, Score]:
    """Score the training and test splits in a single scan."""
    rows = predictions.groupBy("split").agg(*_score_aggregates()).collect()
    return dict.fromkeys(SPLITS, Score()) | {
        split: Score(*metrics) for split, *metrics in rows
    }


def mean_ignoring_none(values: Iterable[float | None]) -> float | None:
    """Return the unweighted mean of the non-None values, or None if there are none."""
    defined = [value for value in values if value is not None]
    return statistics.fmean(defined) if defined else None


def errors_by_band(predictions: DataFrame, bands_per_unit: int = 4) -> DataFrame:
    """Summarize prediction errors per equal-width label band, with `overall_rmse` on every row.

    The label is the log of a double, so there are never more than a few thousand bands.
    """
    actual, predicted = col(LABEL), col(PREDICTED)
    bands = predictions.groupBy(
        floor(actual * bands_per_unit).cast("int").alias("band")
    ).agg(
        count("*").alias("row_count"),
        avg(actual).alias("mean_actual"),
        avg(predicted).alias("mean_predicted"),
        count_if(predicted > actual).alias("over_count"),
        count_if(predicted < actual).alias("under_count"),
        sqrt(avg((predicted - actual) ** 2)).alias("rmse"),
    )
    squared_error = F.sum(col("row_count") * col("rmse") ** 2).over(
        Window.partitionBy()
    )
    row_count = F.sum("row_count").over(Window.partitionBy())
    return bands.withColumn("overall_rmse", sqrt(squared_error / row_count))


def _score_aggregates() -> list[Column]:
    error = col(PREDICTED) - col(LABEL)
    return [count("*"), avg(LABEL), exact_variance(col(LABEL)), avg(error * error)]
