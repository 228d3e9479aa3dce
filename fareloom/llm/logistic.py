"""Logistic regression for calibrating scores on small samples."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 2.0


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    feature_indices: np.ndarray,
    feature_values: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit coefficients by Newton's method on weighted log loss with per-coefficient L2 penalties.

    Features are sparse: row i has the value `feature_values[i, j]` for coefficient
    `feature_indices[i, j]`. Targets are probabilities.
    """
    num_features = len(penalties)
    coefficients = np.zeros(num_features)
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(
            (coefficients[feature_indices] * feature_values).sum(axis=1)
        )
        gradient_terms = (
            feature_values * (sample_weights * (predicted - targets))[:, None]
        )
        gradient = (
            np.bincount(feature_indices.ravel(), gradient_terms.ravel(), num_features)
            + penalties * coefficients
        )
        hessian_terms = (
            feature_values * (sample_weights * predicted * (1 - predicted))[:, None]
        )
        hessian = np.diag(penalties)
        for indices, values in zip(feature_indices.T, feature_values.T, strict=True):
            np.add.at(
                hessian,
                (indices[:, None], feature_indices),
                values[:, None] * hessian_terms,
            )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        coefficients -= step / max(1.0, step_norm / _MAX_STEP_SIZE)
        if step_norm < 1e-6:
            break
    return coefficients
