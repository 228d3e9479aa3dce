"""Feature engineering jobs: derived features, one-hot encoding, vectors and the train/test split.

An enriched fare is usable if its price and distance are finite and positive, and `direct` and all
three dates are non-null. The label is the natural log of its price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareloom.models.encoding import (
    Encoding,
    indicator_names,
    learn_levels,
    sparse_vector,
)
from fareloom.models.features import (
    LABEL,
    derive_features,
    read_enriched_fares,
    training_rows,
    usable_features,
    with_split,
)
from fareloom.sources.tables import read_table


def build_fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive log price and distance, stay length, lead time and travel months per enriched fare."""
    return derive_features(read_enriched_fares(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fares 80/20 into training and test sets, and the training set into five folds."""
    return with_split(read_table(spark, data_dir, "enriched_fares").select("fare_id"))


def feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels of the five categorical features with their indicator names.

    The first level of each feature is the reference level and has no indicator.
    """
    return learn_levels(usable_features(read_enriched_fares(spark, data_dir)))


def one_hot_fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable fare's active one-hot indicator names and the total `indicator_count`."""
    features = usable_features(read_enriched_fares(spark, data_dir))
    encoding = Encoding.learn(features)
    return encoding.encode(features).select(
        "fare_id",
        indicator_names().alias("indicators"),
        lit(sum(encoding.layout.indicator_counts)).alias("indicator_count"),
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each usable fare's label and sparse vector, fitting the encoding on the training set."""
    features = with_split(usable_features(read_enriched_fares(spark, data_dir)))
    encoding = Encoding.learn(training_rows(features))
    return encoding.encode(features).select(
        "fare_id", "split", col(LABEL).alias("label"), *sparse_vector(encoding.layout)
    )
