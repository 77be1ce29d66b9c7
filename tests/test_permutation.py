"""Check the permutation test against refitting the ridge model on permuted labels."""

from collections import Counter

import numpy as np

from gazeloom.models.permutation import permute_indices
from gazeloom.plans import models
from tests import brute_force
from tests.compare import ReferenceDesignMatrix, approx


def test_permutations_are_approximately_uniform():
    counts = Counter(
        map(tuple, permute_indices(np.arange(5), 5, np.arange(120_000)).T.tolist())
    )
    assert len(counts) == 120 and all(
        sorted(permutation) == [0, 1, 2, 3, 4] for permutation in counts
    )
    assert 870 < min(counts.values()) and max(counts.values()) < 1130


def test_permutation_trials_match_brute_force_refit(spark, small_study):
    design = ReferenceDesignMatrix(small_study)
    participants, first_row_idx, participant_idx = np.unique(
        design.rows.participant, return_index=True, return_inverse=True
    )
    fold_ids = np.repeat(
        range(5), [len(group) for group in np.array_split(participants, 5)]
    )[participant_idx]

    def compute_cv_rmse(y):
        predictions = np.empty(len(y))
        for train_mask in fold_ids != np.arange(5)[:, None]:
            x = brute_force.standardise(design.x, like=design.x[train_mask])
            weights, intercept, *_ = brute_force.fit_bayesian_ridge(
                x[train_mask], y[train_mask]
            )
            predictions[~train_mask] = x[~train_mask] @ weights + intercept
        return brute_force.rmse(predictions, y)

    result = (
        models.score_permutation_test(spark, small_study)
        .toPandas()
        .set_index("trial")
        .sort_index()
    )
    trials = np.array([1, 2, 500, 999])
    permuted_labels = np.sort(design.y[first_row_idx])[
        permute_indices(np.arange(len(participants)), len(participants), trials)
    ][participant_idx]
    assert result.index.tolist() == list(range(1000))
    assert result.rmse[[0, *trials]].to_numpy() == approx(
        [compute_cv_rmse(design.y), *map(compute_cv_rmse, permuted_labels.T)],
        tolerance=1e-6,
    )
    assert set(zip(result.n_rows, result.n_participants)) == {
        (len(design.y), len(participants))
    }
    assert set(result.p_value) == {(result.rmse <= result.rmse[0]).mean()}
