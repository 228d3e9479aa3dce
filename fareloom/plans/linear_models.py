"""Mean baseline and linear price models, all fitted to log price on the training set.

One-hot encoding is fitted on all usable fares, so every term appears in the output. A category
level that is absent from the training set gets a coefficient of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    ln,
    sqrt,
    struct,
    try_divide,
    when,
)

from fareloom.functions.numbers import is_positive
from fareloom.models.base import PREDICTED
from fareloom.models.encoding import Encoding
from fareloom.models.features import (
    CATEGORIES,
    FOLDS,
    LABEL,
    NUMERIC_FEATURES,
    SPLITS,
    read_enriched_fares,
    training_rows,
    usable_features,
    with_split,
)
from fareloom.models.linear.cross_products import CrossProducts
from fareloom.models.linear.learners import ALPHAS, LeastSquares, search_alpha
from fareloom.models.linear.model import HELD_OUT, LinearModel
from fareloom.models.metrics import (
    actual_and_predicted,
    exact_variance,
    mean_ignoring_none,
)
from fareloom.operators.columns import literal_table, all_not_null, explode_variants
from fareloom.sources.saved import VersionedTable
from fareloom.sources.workspace import checkpoint, resolve_output_dir


def baseline_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that always predicts the mean training label, on both splits.

    The MSE of a constant prediction is the label variance plus the squared bias, so fitting and
    evaluation share a single scan.
    """
    labels = {split: when(col("split") == split, col(LABEL)) for split in SPLITS}
    label_stats = with_split(usable_features(read_enriched_fares(spark, data_dir))).agg(
        *(
            struct(
                count(label).alias("row_count"),
                avg(label).alias("mean_label"),
                exact_variance(label).alias("variance"),
            ).alias(split)
            for split, label in labels.items()
        )
    )
    by_split = explode_variants(
        "split", {split: {"labels": col(split)} for split in SPLITS}
    )
    mse = col("labels.variance") + (col("labels.mean_label") - col("prediction")) ** 2
    return label_stats.select(
        by_split, col("train.mean_label").alias("prediction")
    ).select(
        "split",
        "labels.row_count",
        "labels.mean_label",
        "prediction",
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        try_divide(sqrt(mse), "labels.mean_label").alias("rmse_ratio"),
        (1 - try_divide(mse, "labels.variance")).alias("r2"),
    )


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on the training set and return predictions for all usable fares."""
    encoded_fares, encoding = _load_encoded_fares(spark, data_dir)
    model = LeastSquares().fit(training_rows(encoded_fares), encoding.layout)
    return actual_and_predicted(model.transform(encoded_fares))


def cross_validate_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares RMSE per fold and `mean_rmse`, the unweighted five-fold mean."""
    encoded_fares, encoding = _load_encoded_fares(spark, data_dir)
    cross_products = CrossProducts(training_rows(encoded_fares), encoding.layout)
    folds = range(FOLDS)
    scores = [
        cross_products.score(cross_products.least_squares(set(folds) - {fold}), [fold])
        for fold in folds
    ]
    mean_rmse = mean_ignoring_none(score.rmse for score in scores)
    return literal_table(
        spark,
        [
            (fold, score.row_count, score.rmse, mean_rmse)
            for fold, score in enumerate(scores)
        ],
        "fold int, row_count bigint, rmse double, mean_rmse double",
    )


def compare_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare least-squares models that use raw distance, log distance, or both."""
    excluded_by_variant = {
        "level": ["distance_km_log"],
        "log": ["distance_km"],
        "both": [],
    }
    encoded_fares, encoding = _load_encoded_fares(
        spark, data_dir, (*NUMERIC_FEATURES, "distance_km_log")
    )
    cross_products = CrossProducts(encoded_fares, encoding.layout)

    results = []
    for variant, excluded_features in excluded_by_variant.items():
        model = cross_products.least_squares(cross_products.folds, excluded_features)
        for split, folds in {"train": cross_products.folds, "test": [HELD_OUT]}.items():
            score = cross_products.score(model, folds)
            results.append((variant, split, score.row_count, score.rmse))
    schema = "variant string, split string, row_count bigint, rmse double"
    return literal_table(spark, results, schema)


def lasso_alpha_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cross-validated R-squared for each lasso alpha and flag the best one.

    The best model is refitted on the full training set and its coefficients are saved as
    `lasso_coefficients`.
    """
    encoded_fares, encoding = _load_encoded_fares(spark, data_dir)
    search = search_alpha(CrossProducts(training_rows(encoded_fares), encoding.layout))
    best_coefficients = _build_coefficients_df(
        spark, encoding, {ALPHAS.index(search.best_alpha) + 1: search.model}
    )
    VersionedTable(
        spark, resolve_output_dir(spark, output_dir), "lasso_coefficients"
    ).replace(best_coefficients)

    trials = enumerate(zip(ALPHAS, search.mean_r2, strict=True), 1)
    return literal_table(
        spark,
        [(step, alpha, r2, alpha == search.best_alpha) for step, (alpha, r2) in trials],
        "alpha_step int, alpha double, mean_r2 double, is_best boolean",
    )


def lasso_coefficient_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's coefficient at each lasso alpha, showing which features are selected."""
    encoded_fares, encoding = _load_encoded_fares(spark, data_dir)
    cross_products = CrossProducts(training_rows(encoded_fares), encoding.layout)
    return _build_coefficients_df(
        spark,
        encoding,
        dict(enumerate(cross_products.lasso(cross_products.folds, ALPHAS), 1)),
    )


def carrier_country_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each carrier-country pair's price deviates from a main-effects model.

    Log price is fitted on all positively priced fares as a country effect plus a departing carrier
    effect. `price_factor` is the ratio of a pair's geometric mean price to its predicted price.
    """
    fares = read_enriched_fares(spark, data_dir).filter(is_positive("min_price"))
    predictors = {"country": col("country"), "depcar": col("carrier_departing")}
    categories = (
        predictors.get(name, lit(None).cast("string")).alias(name)
        for name in CATEGORIES
    )
    labeled_fares = fares.select(*categories, ln("min_price").alias(LABEL)).filter(
        all_not_null(*predictors)
    )
    geometric_mean = exp(avg(LABEL)).alias("typical_price")
    pair_stats = checkpoint(
        labeled_fares.groupBy(*CATEGORIES).agg(
            count("*").alias("fare_count"), geometric_mean
        )
    )

    encoding = Encoding.learn(pair_stats, numeric=())
    model = LeastSquares().fit(encoding.encode(labeled_fares), encoding.layout)
    return model.transform(encoding.encode(pair_stats)).select(
        "country",
        col("depcar").alias("carrier_departing"),
        "fare_count",
        "typical_price",
        exp(PREDICTED).alias("expected_price"),
        (col("typical_price") / exp(PREDICTED)).alias("price_factor"),
    )


def _load_encoded_fares(
    spark: SparkSession, data_dir: str, numeric: Sequence[str] = NUMERIC_FEATURES
) -> tuple[DataFrame, Encoding]:
    features = usable_features(read_enriched_fares(spark, data_dir))
    encoding = Encoding.learn(features, numeric)
    return encoding.encode(with_split(features)), encoding


def _build_coefficients_df(
    spark: SparkSession, encoding: Encoding, models: dict[int, LinearModel]
) -> DataFrame:
    """Return each model's intercept and named coefficients. `models` is keyed by `alpha_step`."""
    coefficients = [
        (step, position, coefficient)
        for step, model in models.items()
        for position, coefficient in [
            (None, model.intercept),
            *enumerate(model.coefficients),
        ]
    ]
    terms = literal_table(
        spark, coefficients, "alpha_step int, position int, coefficient double"
    )
    named_terms = encoding.name_positions(terms, "term").fillna({"term": "intercept"})
    return named_terms.select("alpha_step", "term", "coefficient")
