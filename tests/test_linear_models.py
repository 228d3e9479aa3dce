"""Tests comparing the linear model jobs with brute-force fits on the full design matrix."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from fareloom.models.features import CATEGORIES, LABEL, NUMERIC_FEATURES
from fareloom.plans import linear_models
from fareloom.plans.shared_sql import FEATURES_SQL
from tests.rows import make_fare, make_edge_case_tables, make_priced_fares
from tests.support import append_input_file, run_sql, to_sorted_tuples


@dataclass
class DesignMatrix:
    """A dataset's usable fares and their dense, one-hot encoded feature matrix."""

    data_dir: str
    fares: pd.DataFrame
    columns: pd.DataFrame

    @classmethod
    def of(cls, data_dir):
        sql = f"WITH {FEATURES_SQL} SELECT * FROM usable ORDER BY fare_id"
        fares = run_sql(sql, data_dir).to_pandas()
        columns = {name: fares[name] for name in NUMERIC_FEATURES}
        for category in CATEGORIES:
            for level in sorted(fares[category].dropna().unique())[1:]:
                columns[f"{category}_{level}"] = fares[category] == level
        return cls(data_dir, fares, pd.DataFrame(columns).astype(float))

    @property
    def is_train(self):
        return self.fares["split"] == "train"

    def errors(self, train_mask, columns=None):
        """Fit minimum-norm least squares on the `train_mask` rows; return prediction minus label for all fares."""
        x = self.columns if columns is None else columns
        y = self.fares[LABEL]
        x = x - x[train_mask].mean()
        y = y - y[train_mask].mean()
        return x @ np.linalg.lstsq(x[train_mask], y[train_mask], rcond=1e-11)[0] - y

    def lasso_gap(self, terms, alpha):
        """Return the relative duality gap, an upper bound on the suboptimality of `terms`.

        The scaled residual is dual feasible, so its dual value is a lower bound on the lasso objective.
        """
        x = self.columns[self.is_train]
        y = self.fares[LABEL][self.is_train]
        coefficients = np.array([terms[name] for name in x.columns])
        residual = y - x @ coefficients - terms["intercept"]
        objective = (residual**2).mean() / 2 + alpha * np.abs(coefficients).sum()
        dual = residual - residual.mean()
        dual *= min(1, alpha / np.abs(x.T @ dual / len(x)).max())
        return 1 - ((dual * y).mean() - (dual**2).mean() / 2) / objective


def root_mean_square(errors):
    return np.sqrt((errors**2).mean())


@pytest.fixture(scope="module", params=["sample", "odd"])
def design(request, sample_dir, tmp_path_factory):
    """Build a design matrix. The edge-case data has collinear indicators and levels unseen in training."""
    if request.param == "sample":
        return DesignMatrix.of(sample_dir)
    rows = make_edge_case_tables()["enriched_fares"]
    return DesignMatrix.of(
        append_input_file(tmp_path_factory.mktemp("odd"), "enriched_fares", rows)
    )


def test_least_squares_predictions(spark, design):
    predictions = (
        linear_models.linear_price_model(spark, design.data_dir)
        .orderBy("fare_id")
        .toPandas()
    )
    assert predictions["split"].equals(design.fares["split"])
    errors = predictions["predicted"] - predictions["actual"]
    np.testing.assert_allclose(errors, design.errors(design.is_train), atol=1e-8)


def test_cross_validation(spark, design):
    fold_masks = [design.fares["fold"] == fold for fold in range(5)]
    errors = [
        design.errors(design.is_train & ~fold_mask)[fold_mask]
        for fold_mask in fold_masks
    ]
    rmses = list(map(root_mean_square, errors))
    expected = [
        (fold, len(errors[fold]), rmses[fold], np.mean(rmses)) for fold in range(5)
    ]
    actual = to_sorted_tuples(
        linear_models.cross_validate_linear_model(spark, design.data_dir)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_distance_feature_variants(spark, design):
    with_log_distance = design.columns.assign(log=design.fares["distance_km_log"])
    variants = {
        "level": design.columns,
        "log": with_log_distance.drop(columns="distance_km"),
        "both": with_log_distance,
    }
    actual = to_sorted_tuples(
        linear_models.compare_distance_features(spark, design.data_dir)
    )
    assert len(actual) == 6
    for variant, split, row_count, rmse in actual:
        errors = design.errors(design.is_train, variants[variant])[
            design.fares["split"] == split
        ]
        assert (row_count, rmse) == (
            len(errors),
            pytest.approx(root_mean_square(errors), 1e-8),
        )


def test_lasso_with_small_alpha_matches_least_squares_r2(spark, tmp_path):
    design = DesignMatrix.of(
        append_input_file(tmp_path, "enriched_fares", make_priced_fares(500))
    )
    r2_scores = []
    for fold in range(5):
        fold_mask = design.fares["fold"] == fold
        mse = (design.errors(design.is_train & ~fold_mask)[fold_mask] ** 2).mean()
        r2_scores.append(1 - mse / design.fares[LABEL][fold_mask].var(ddof=0))
    _, _, mean_r2, _ = to_sorted_tuples(
        linear_models.lasso_alpha_search(spark, design.data_dir)
    )[0]
    assert mean_r2 == pytest.approx(np.mean(r2_scores), abs=2e-5)


def test_constant_features_predict_training_mean(spark, tmp_path):
    fares = [
        make_fare(fare_id, min_price=float(fare_id), distance_km=1234.567)
        for fare_id in range(1, 30)
    ]
    predictions = linear_models.linear_price_model(
        spark, append_input_file(tmp_path, "enriched_fares", fares)
    )
    predictions = predictions.toPandas()
    np.testing.assert_allclose(
        predictions["predicted"], predictions.query("split == 'train'")["actual"].mean()
    )


@pytest.fixture(scope="module")
def wide_design(tmp_path_factory):
    """Build a wide design with many carrier names, identical on both legs, so most indicators are duplicated."""
    fares = make_priced_fares(1700)
    for index, row in enumerate(fares):
        carrier = f"{row['carrier_departing']} {index % 900}"
        row.update(carrier_departing=carrier, carrier_arriving=carrier)
    design = DesignMatrix.of(
        append_input_file(tmp_path_factory.mktemp("wide"), "enriched_fares", fares)
    )
    assert design.columns.shape[1] > 2500
    return design


def test_wide_collinear_design_uses_minimum_norm_solution(spark, wide_design):
    test_least_squares_predictions(spark, wide_design)


def test_interactions_are_residuals_of_country_and_carrier_main_effects(spark, design):
    interactions = linear_models.carrier_country_interactions(
        spark, design.data_dir
    ).toPandas()
    sql = """SELECT country, carrier_departing, count(*) AS fares, exp(avg(ln(min_price))) AS price
        FROM enriched_fares WHERE isfinite(min_price) AND min_price > 0 GROUP BY ALL"""
    interactions = interactions.merge(
        run_sql(sql, design.data_dir).to_pandas().dropna(), how="outer"
    )
    assert interactions["fare_count"].equals(interactions["fares"])
    np.testing.assert_allclose(interactions["typical_price"], interactions["price"])

    indicators = pd.get_dummies(
        interactions[["country", "carrier_departing"]]
    ).to_numpy(float)
    weights = np.sqrt(interactions["fares"].to_numpy())
    coefficients = np.linalg.lstsq(
        indicators * weights[:, None], np.log(interactions["price"]) * weights
    )[0]
    np.testing.assert_allclose(
        interactions["expected_price"], np.exp(indicators @ coefficients), rtol=1e-8
    )
    np.testing.assert_allclose(
        interactions["price_factor"],
        interactions["price"] / interactions["expected_price"],
    )
