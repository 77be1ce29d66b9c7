"""A second-order factorization machine with logistic loss (Rendle 2010) for sparse input.

The parameter matrix has one row per feature: its linear weight followed by its latent factors. Pairwise
interactions are dot products of the factors, and their sum is computed in linear time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BATCH_ROWS = 32


class SparseRows(NamedTuple):
    """Rows in CSR format: flattened feature indices and values, with row offsets in ``bounds``. No row is empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def part(self, start: int, end: int) -> SparseRows:
        offsets = self.bounds[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.features[entries], self.values[entries], offsets - offsets[0]
        )


def initial(n_features: int, n_factors: int, seed: int) -> np.ndarray:
    """Initialize the parameters with zero weights and small random factors."""
    parameters = (
        np.random.default_rng(seed)
        .normal(0, 0.05, (n_features, 1 + n_factors))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    return parameters


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    sums = np.add.reduceat(terms, rows.bounds[:-1])
    interactions = (sums**2 - np.add.reduceat(terms**2, rows.bounds[:-1]))[
        :, 1:
    ].sum(axis=1) / 2
    return (
        (1 + np.tanh((sums[:, 0] + interactions).astype(np.float64) / 2)) / 2,
        terms,
        sums,
    )


def predict_proba(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    return _forward(parameters, rows)[0]


def gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the gradient of the summed loss with respect to their parameters."""
    probabilities, terms, sums = _forward(parameters, rows)
    lengths = np.diff(rows.bounds)
    partials = np.repeat(sums, lengths, axis=0) - terms
    partials[:, 0] = 1
    scaled_errors = np.repeat(probabilities - labels, lengths) * rows.values
    features, inverse = np.unique(rows.features, return_inverse=True)
    return features, np.stack(
        [np.bincount(inverse, partial * scaled_errors) for partial in partials.T],
        axis=1,
    )


def train(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    epochs: int,
    step: float = 1.0,
    l2_reg: float = 1e-3,
) -> None:
    """Update the parameters in place with mini-batch AdaGrad.

    Factors use a lower learning rate, so they learn what the linear weights cannot.
    """
    sum_sq_grads = np.ones_like(parameters)
    learning_rates = np.array([step, *[step / 5] * (parameters.shape[1] - 1)])
    for _ in range(epochs):
        for start in range(0, len(labels), BATCH_ROWS):
            end = start + BATCH_ROWS
            features, grad = gradient(
                parameters, rows.part(start, end), labels[start:end]
            )
            current = parameters[features]
            grad += l2_reg * current
            sum_sq_grads[features] = accumulated = sum_sq_grads[features] + grad**2
            parameters[features] = current - learning_rates * grad / np.sqrt(
                accumulated
            )
