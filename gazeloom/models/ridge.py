"""Bayesian ridge regression, which estimates the noise and weight precisions from the data.

The updates maximise the evidence (MacKay, 1992; Tipping, 2001). They need only the QR factor of the
training data, so their cost does not depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gazeloom.models.factors import factorize_all
from gazeloom.models.linear import RANK_TOLERANCE, LinearModel, LeastSquaresProblem
from gazeloom.names import FEATURES

# The fit has converged when the L1 norm of the change in weights falls below this.
TOLERANCE = 1e-3
# Keeps the initial noise precision finite when all labels are equal.
VARIANCE_FLOOR = 2.2e-16


class RidgeSettings(NamedTuple):
    """Gamma priors and initial values for the noise precision (alpha) and weight precision (lambda)."""

    max_rounds: int = 300
    alpha_1: float = 1e-6
    alpha_2: float = 1e-6
    lambda_1: float = 1e-6
    lambda_2: float = 1e-6
    alpha_init: float | None = None
    lambda_init: float | None = None


DEFAULT_SETTINGS = RidgeSettings()


def maximise_evidence(
    problem: LeastSquaresProblem, candidates: Sequence[RidgeSettings]
) -> tuple[np.ndarray, ...]:
    """Fit all candidate settings at once, returning the weights, noise precision and weight precision of each.

    ``problem.y`` is either a single label vector shared by all candidates or has one row per candidate.
    """
    max_rounds, alpha_1, alpha_2, lambda_1, lambda_2, alpha, lambda_ = np.array(
        candidates, dtype=float
    ).T
    alpha = np.where(
        np.isnan(alpha),
        1 / (np.square(problem.y).sum(axis=-1) / problem.n_rows + VARIANCE_FLOOR),
        alpha,
    )
    lambda_ = np.nan_to_num(lambda_, nan=1.0)

    u, singular_values, vh = np.linalg.svd(problem.x, full_matrices=False)
    singular_values[singular_values < RANK_TOLERANCE * singular_values.max()] = 0
    eigenvalues = singular_values**2
    projected_xty = singular_values * (problem.y @ u)

    def regularise_eigenvalues() -> np.ndarray:
        return eigenvalues + (lambda_ / alpha)[:, None]

    active = max_rounds > 0
    prev_weights, n_rounds = np.inf, 0
    while active.any():
        weights = projected_xty / regularise_eigenvalues() @ vh
        effective_dof = (eigenvalues / regularise_eigenvalues()).sum(axis=1)
        squared_error = np.square(problem.y - weights @ problem.x.T).sum(axis=1)
        lambda_ = np.where(
            active,
            (effective_dof + 2 * lambda_1)
            / (np.square(weights).sum(axis=1) + 2 * lambda_2),
            lambda_,
        )
        alpha = np.where(
            active,
            (problem.n_rows - effective_dof + 2 * alpha_1)
            / (squared_error + 2 * alpha_2),
            alpha,
        )
        n_rounds += 1
        active &= (np.abs(weights - prev_weights).sum(axis=1) >= TOLERANCE) & (
            n_rounds < max_rounds
        )
        prev_weights = weights
    return projected_xty / regularise_eigenvalues() @ vh, alpha, lambda_


def bayesian_ridge(
    problem: LeastSquaresProblem, settings: RidgeSettings = DEFAULT_SETTINGS
) -> LinearModel:
    """Fit a Bayesian ridge model to a least-squares problem."""
    (weights,), (alpha,), (lambda_,) = maximise_evidence(problem, [settings])
    return problem.model(
        weights, noise_precision=float(alpha), weight_precision=float(lambda_)
    )


def train_ridge(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: RidgeSettings = DEFAULT_SETTINGS,
) -> LinearModel | None:
    """Fit the scaler and the ridge model in a single scan. Return None if the input is empty."""
    factor = factorize_all(df, features)
    return bayesian_ridge(LeastSquaresProblem.of(factor), settings) if factor else None
