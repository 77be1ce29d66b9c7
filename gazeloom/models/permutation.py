"""A permutation test of whether ridge error on held-out participants is lower with true than with shuffled labels.

Each permutation is a keyed function of the participant index, so every task can compute its own participants'
labels for all trials. A single pass aggregates the sufficient statistics for every trial's fits and errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gazeloom.functions.draws import splitmix64
from gazeloom.models.factors import (
    QRFactor,
    combine_factors,
    factorize_by_group,
    combine_factors_except,
)
from gazeloom.models.linear import (
    RANK_TOLERANCE,
    LeastSquaresProblem,
    scaler_from_factor,
)
from gazeloom.models.ridge import DEFAULT_SETTINGS, maximise_evidence
from gazeloom.models.scaling import Scaler
from gazeloom.models.splits import participant_folds
from gazeloom.models.validation import REGRESSION_FOLDS
from gazeloom.names import FEATURES
from gazeloom.operators.timeline import number_rows
from gazeloom.runtime import (
    checkpoint,
    create_empty_df,
    pickle_module_by_value,
    create_small_df,
)

pickle_module_by_value(__name__)

SCHEMA = "trial int, n_rows bigint, n_participants bigint, rmse double, p_value double"
MAX_DISTINCT_SCORES = 1_000_000
_SHUFFLE_ROUNDS = 48
_PARTICIPANTS_PER_BATCH = 64


def permute_indices(indices: np.ndarray, size: int, trials: np.ndarray) -> np.ndarray:
    """Map ``indices`` through each trial's permutation of ``range(size)``, using swap-or-not (Hoang et al. 2012)."""
    indices = np.repeat(indices[:, None], len(trials), axis=1)
    for round_no in range(_SHUFFLE_ROUNDS):
        keys = splitmix64(trials * _SHUFFLE_ROUNDS + round_no + 1)
        partners = (keys % size).astype(np.int64) - indices
        partners += size * (partners < 0)
        indices = np.where(
            splitmix64(keys + np.maximum(indices, partners).view(np.uint64)) & 1,
            partners,
            indices,
        )
    return indices


def permutation_test(
    df: DataFrame, n_trials: int = 1000, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each trial's RMSE, pooled over folds grouped by participant. Trial 0 uses the true labels.

    ``p_value`` is the fraction of all trials whose RMSE is at most that of trial 0.
    The result is empty if any fold is empty.
    """
    folds = participant_folds(df, REGRESSION_FOLDS)
    if not folds.are_filled:
        return create_empty_df(df.sparkSession, SCHEMA)
    factors = factorize_by_group(folds.rows, features, "fold")
    full_factor = combine_factors(factors.values())
    sums = _label_sums(folds.rows, full_factor, n_trials)
    squared_error = np.zeros(n_trials)
    for fold, factor in factors.items():
        train_factor = combine_factors_except(factors, fold)
        training = _build_permuted_problem(
            train_factor,
            scaler_from_factor(train_factor),
            np.delete(sums, fold, axis=0).sum(axis=0),
            full_factor,
        )
        weights, *_ = maximise_evidence(training, [DEFAULT_SETTINGS] * n_trials)
        held_out = _build_permuted_problem(
            factor, training.scaler, sums[fold], full_factor
        )
        squared_error += factor.n_rows * held_out.mean_squared_error(
            weights, training.intercept(weights)
        )

    errors = np.sqrt(squared_error / full_factor.n_rows)
    summary = {
        "n_rows": full_factor.n_rows,
        "n_participants": folds.n_units,
        "p_value": np.mean(errors <= errors[0]),
    }
    records = [
        {"trial": trial, "rmse": error, **summary} for trial, error in enumerate(errors)
    ]
    return create_small_df(df.sparkSession, records, SCHEMA)


def _label_sums(df: DataFrame, full_factor: QRFactor, n_trials: int) -> np.ndarray:
    """Sum the label-feature products, labels and squared labels per fold and trial, using centred values."""
    *features, _ = full_factor.columns
    feature_sums = [
        F.sum(col(name) - mean).alias(name)
        for name, mean in zip(features, full_factor.mean.tolist())
    ]
    participants = checkpoint(
        df.groupBy("participant", "fold", "label").agg(
            *feature_sums, count("*").alias("n_rows")
        )
    )
    label_counts = participants.groupBy("label").count().take(MAX_DISTINCT_SCORES + 1)
    if len(label_counts) > MAX_DISTINCT_SCORES:
        raise ValueError(
            f"The test takes at most {MAX_DISTINCT_SCORES} distinct scores."
        )
    values, counts = map(np.array, zip(*sorted(label_counts)))
    values, cum_counts = values - full_factor.mean[-1], np.cumsum(counts)
    shape = (REGRESSION_FOLDS, n_trials, len(features) + 2)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(shape)
        for batch in batches:
            for (fold, _), chunk in batch.groupby(
                ["fold", batch.index // _PARTICIPANTS_PER_BATCH]
            ):
                indices = permute_indices(
                    chunk["number"].to_numpy() - 1,
                    int(cum_counts[-1]),
                    np.arange(n_trials),
                )
                labels = values[np.searchsorted(cum_counts, indices, "right")].T
                labels[0] = chunk["label"] - full_factor.mean[-1]
                sums[fold, :, :-1] += labels @ chunk[[*features, "n_rows"]].to_numpy()
                sums[fold, :, -1] += labels**2 @ chunk["n_rows"].to_numpy()
        yield pd.DataFrame({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    numbered = number_rows(participants, "number", ["participant"]).repartition(
        "number"
    )
    partial_sums = numbered.mapInPandas(aggregate_partition, "place long, part double")
    flat_indices, totals = partial_sums.groupBy("place").sum("part").toArrow().columns
    sums = np.zeros(shape)
    sums.put(flat_indices.to_numpy(), totals.to_numpy())
    return sums


def _build_permuted_problem(
    factor: QRFactor, scaler: Scaler, sums: np.ndarray, full_factor: QRFactor
) -> LeastSquaresProblem:
    """Build the factor's problem with one centred label vector per trial, matching the inner products in ``sums``."""
    problem = LeastSquaresProblem.of(factor, scaler)
    label_sum = sums[:, -2]
    label_sum_sq = sums[:, -1]
    inv_std = np.array(
        [1 / scaler.std[name] if scaler.std[name] else 0.0 for name in problem.features]
    )
    cross_products = (
        sums[:, :-2] - np.outer(label_sum, (factor.mean - full_factor.mean)[:-1])
    ) * inv_std
    y = cross_products @ np.linalg.pinv(problem.x, RANK_TOLERANCE)
    # The last row of x is zero, so the matching entry of y holds the residual norm that no feature explains.
    y[:, -1] = np.sqrt(
        np.maximum(
            label_sum_sq - label_sum**2 / factor.n_rows - np.square(y).sum(axis=1), 0
        )
    )
    return replace(problem, y=y, y_mean=label_sum / factor.n_rows)
