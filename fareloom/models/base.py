"""Common interfaces for learners and fitted models, plus a mean baseline."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from fareloom.models.encoding import FeatureLayout
from fareloom.models.features import LABEL

PREDICTED = "predicted"


class NoTrainingRowsError(ValueError):
    def __init__(self) -> None:
        super().__init__("There is no usable row to learn from.")


class Model(Protocol):
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` label column to the encoded rows."""


class Learner(Protocol):
    def fit(self, df: DataFrame, layout: FeatureLayout) -> Model:
        """Fit a model on encoded rows, or raise `NoTrainingRowsError` if none are usable."""


class TreeModel(Model, Protocol):
    def gains(self) -> np.ndarray:
        """Return the squared error reduction per feature in the layout, on any common scale."""


class TreeLearner(Protocol):
    def fit(self, df: DataFrame, layout: FeatureLayout) -> TreeModel:
        """Like `Learner.fit`, but return a model that reports feature importances."""


@dataclass(frozen=True)
class MeanModel:
    mean: float

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTED, lit(self.mean))


@dataclass(frozen=True)
class MeanBaseline:
    """Baseline learner that predicts the mean training label for every row."""

    def fit(self, df: DataFrame, layout: FeatureLayout) -> MeanModel:
        (mean,) = df.agg(avg(LABEL)).first()
        if mean is None:
            raise NoTrainingRowsError
        return MeanModel(mean)
