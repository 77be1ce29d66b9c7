"""Cross-validation: predict each row with a model that was not trained on it.

A *learner* takes :class:`Folds` and feature names and returns the same rows with an
out-of-fold ``prediction``. MLlib's ``CrossValidator`` keeps only averaged scores and rescans the
data for each fold; the linear and forest learners here fit all folds in one job.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from gazeloom.models.factors import (
    combine_factors,
    factorize_by_group,
    combine_factors_except,
)
from gazeloom.models.linear import (
    LinearModel,
    LeastSquaresProblem,
    least_squares,
    scaler_from_factor,
)
from gazeloom.models.metrics import has_lowest_score
from gazeloom.models.ridge import bayesian_ridge
from gazeloom.models.splits import Folds
from gazeloom.models.trees import settings
from gazeloom.models.trees.boosting import Boosting
from gazeloom.models.trees.forests import FitSpec, predict_held_out
from gazeloom.names import FEATURES, RECORDING
from gazeloom.runtime import checkpoint, run_concurrently, create_small_df

Learner = Callable[[Folds, Sequence[str]], DataFrame]

REGRESSION_FOLDS = 5
CLASSIFICATION_FOLDS = 10


def predict_by_fold(df: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Add a ``prediction`` from the model for each row's fold, dropping folds that have no model."""
    branches = [
        when(col("fold") == fold, model.prediction()) for fold, model in models.items()
    ]
    prediction = coalesce(*branches, lit(None).cast("double"))
    return df.where(col("fold").isin(list(models))).withColumn("prediction", prediction)


def linear_learner(
    solver: Callable[[LeastSquaresProblem], LinearModel], scale_per_fold: bool = False
) -> Learner:
    """Create a learner from a linear solver. Features are scaled over all rows or over each fold's training rows."""

    def fit_predict(folds: Folds, features: Sequence[str]) -> DataFrame:
        factors = factorize_by_group(folds.rows, features, "fold")
        scaler = (
            None
            if scale_per_fold
            else scaler_from_factor(combine_factors(factors.values()))
        )
        models = {
            fold: solver(
                LeastSquaresProblem.of(combine_factors_except(factors, fold), scaler)
            )
            for fold in factors
        }
        return predict_by_fold(folds.rows, models)

    return fit_predict


def forest_learner(
    forest: settings.ForestSettings, keys: Sequence[str] = RECORDING
) -> Learner:
    """Create a learner from forest settings. Trees are invariant to feature scaling, so none is applied."""

    def fit_predict(folds: Folds, features: Sequence[str]) -> DataFrame:
        fit_specs = [
            FitSpec(features, col("fold") == fold) for fold in range(folds.n_folds)
        ]
        return checkpoint(
            predict_held_out(folds.rows, keys, fit_specs, forest).drop("fit")
        )

    return fit_predict


def mllib_learner(fit_fn: Callable[[DataFrame, Sequence[str]], Transformer]) -> Learner:
    """Create a learner from any function that trains an MLlib model. Folds are trained concurrently."""

    def fit_predict(folds: Folds, features: Sequence[str]) -> DataFrame:
        def fit_predict_fold(fold: int) -> DataFrame:
            is_held_out = col("fold") == fold
            model = fit_fn(folds.rows.where(~is_held_out), features)
            return model.transform(folds.rows.where(is_held_out)).select(
                *folds.rows.columns, "prediction"
            )

        jobs = [
            functools.partial(fit_predict_fold, fold) for fold in range(folds.n_folds)
        ]
        fold_predictions = run_concurrently(folds.rows.sparkSession, jobs)
        return checkpoint(functools.reduce(DataFrame.unionByName, fold_predictions))

    return fit_predict


def boosting_learner(boosting: Boosting, keys: Sequence[str] = RECORDING) -> Learner:
    """Create a learner from gradient boosting settings."""
    return mllib_learner(functools.partial(boosting.fit, keys=keys))


# Order matters: ties in a model comparison go to the model listed first.
CLASSIFIERS = {
    "extra_trees": forest_learner(settings.EXTRA_TREES),
    "decision_tree": forest_learner(settings.TREE_CLASSIFIER),
    "random_forest": forest_learner(settings.FOREST_CLASSIFIER),
}
REGRESSORS = {
    "linear": linear_learner(least_squares),
    "decision_tree": forest_learner(settings.TREE_REGRESSOR),
    "random_forest": forest_learner(settings.FOREST_REGRESSOR),
    "gradient_boosting": boosting_learner(Boosting()),
    "bayesian_ridge": linear_learner(bayesian_ridge),
}


def predict_out_of_fold(
    folds: Folds, learner: Learner, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows with their out-of-fold ``prediction``, or an empty DataFrame if any fold is empty."""
    if not folds.are_filled:
        return predict_by_fold(folds.rows, {})
    return learner(folds, features)


def screen_features(folds: Folds, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the cross-validated RMSE of a univariate linear regression on each feature, in a single scan."""
    records = []
    if folds.are_filled:
        factors = factorize_by_group(folds.rows, features, "fold")
        training = {fold: combine_factors_except(factors, fold) for fold in factors}
        for name in features:
            models = {
                fold: least_squares(
                    LeastSquaresProblem.of(training[fold], features=[name])
                )
                for fold in factors
            }
            fold_rmse = np.sqrt(
                [
                    model.mean_squared_error(factors[fold])
                    for fold, model in models.items()
                ]
            )
            records.append(
                {
                    "feature": name,
                    "mean_rmse": fold_rmse.mean(),
                    "std_rmse": fold_rmse.std(),
                }
            )
    scores_df = create_small_df(
        folds.rows.sparkSession,
        records,
        "feature string, mean_rmse double, std_rmse double",
    )
    return scores_df.withColumn(
        "is_best",
        has_lowest_score(scores_df, "feature", F.round("mean_rmse", 9), features),
    )
