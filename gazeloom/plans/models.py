"""Queries that fit, validate, compare and tune models of the extended score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.jobs import training
from gazeloom.models import (
    comparison,
    metrics,
    selection,
    splits,
    studies,
    tuning,
    validation,
)
from gazeloom.models.linear import model_to_frame
from gazeloom.models.permutation import permutation_test
from gazeloom.models.ridge import DEFAULT_SETTINGS, train_ridge
from gazeloom.names import RECORDING
from gazeloom.plans.features import recording_features
from gazeloom.plans.inputs import load_design_matrix, labels
from gazeloom.plans.scores import design_matrix
from gazeloom.runtime import checkpoint, unique_folder_path
from gazeloom.sources.store import publish
from gazeloom.sources.tables import load

_PREDICTION_COLUMNS = (*RECORDING, "label", "fold", "prediction")
_FIT_COLUMNS = ("term", "coefficient", "noise_precision", "weight_precision", "n_rows")


def _cross_validate_classifier(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    folds = splits.stratified_folds(
        load_design_matrix(spark, data_dir), validation.CLASSIFICATION_FOLDS
    )
    predictions = validation.predict_out_of_fold(
        folds, validation.CLASSIFIERS[model]
    ).select(*_PREDICTION_COLUMNS)
    return metrics.with_metrics(predictions, "fold", fold_accuracy=metrics.accuracy())


def _cross_validate_regressor(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    folds = splits.contiguous_folds(
        load_design_matrix(spark, data_dir), validation.REGRESSION_FOLDS
    )
    predictions = validation.predict_out_of_fold(
        folds, validation.REGRESSORS[model]
    ).select(*_PREDICTION_COLUMNS)
    return metrics.with_metrics(predictions, "fold", fold_rmse=metrics.rmse())


def chance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline classification accuracy of random guessing from the label distribution."""
    return comparison.chance_report(labels(spark, data_dir))


def extra_trees_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 1000 shallow, extremely randomised trees that treat each score as a class."""
    return _cross_validate_classifier(spark, data_dir, "extra_trees")


def tree_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate one full-depth decision tree that treats each score as a class."""
    return _cross_validate_classifier(spark, data_dir, "decision_tree")


def forest_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a random forest of 100 full-depth trees that treats each score as a class."""
    return _cross_validate_classifier(spark, data_dir, "random_forest")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the three tree classifiers with the chance baseline, and identify the best."""
    return comparison.classifier_comparison(load_design_matrix(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest importance, and report its variation across trees."""
    return selection.rank_by_importance(
        checkpoint(splits.stratified_split(load_design_matrix(spark, data_dir)))
    ).drop("n_test")


def feature_selection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features, find the feature count that minimises test error, and publish the selection."""
    return training.run_feature_selection(
        spark,
        lambda: load_design_matrix(spark, data_dir),
        unique_folder_path(spark, "selection"),
    )


def selected_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's input: the scaled features selected by the random forest, most important first."""
    output_dir = unique_folder_path(spark, "selection")
    training.run_feature_selection(
        spark, lambda: load_design_matrix(spark, data_dir), output_dir
    )
    return training.selected_matrix(spark, output_dir)


def single_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a univariate linear regression on each feature, and identify the best predictor."""
    return validation.screen_features(
        splits.contiguous_folds(
            load_design_matrix(spark, data_dir), validation.REGRESSION_FOLDS
        )
    )


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model, and return each recording's fitted score with the overall MSE and RMSE."""
    return studies.fitted_values(load_design_matrix(spark, data_dir)).select(
        *RECORDING, "label", "prediction", "mse", "rmse"
    )


def linear_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the least-squares model over five folds."""
    return _cross_validate_regressor(spark, data_dir, "linear")


def tree_regressor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate one full-depth regression tree over five folds."""
    return _cross_validate_regressor(spark, data_dir, "decision_tree")


def forest_regressor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a random forest of 100 full-depth regression trees over five folds."""
    return _cross_validate_regressor(spark, data_dir, "random_forest")


def boosted_regressor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 100 gradient-boosted regression trees over five folds."""
    return _cross_validate_regressor(spark, data_dir, "gradient_boosting")


def bayesian_ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the Bayesian ridge model over five folds."""
    return _cross_validate_regressor(spark, data_dir, "bayesian_ridge")


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regressors on the same folds, with box-plot statistics of their errors, and identify the best."""
    comparison_df = comparison.regressor_comparison(load_design_matrix(spark, data_dir))
    return publish(
        comparison_df, unique_folder_path(spark, "comparison"), "regressor_comparison"
    )


def bayesian_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the study's final model, a Bayesian ridge regression that estimates the noise and weight precisions."""
    return model_to_frame(spark, train_ridge(design_matrix(spark, data_dir))).select(
        *_FIT_COLUMNS
    )


def cohort_ridge_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge model per cohort to compare how gaze relates to the score in the two tasks."""
    return studies.ridge_per_cohort(load_design_matrix(spark, data_dir)).select(
        "cohort", *_FIT_COLUMNS, "train_rmse"
    )


def ridge_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a random search over ten ridge hyperparameter combinations, then refit and save the best model."""
    return training.tune_and_save(
        load_design_matrix(spark, data_dir), unique_folder_path(spark, "search")
    ).trials


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 3888 ridge hyperparameter combinations with ten-fold cross-validation."""
    return tuning.grid_search(load_design_matrix(spark, data_dir)).trials.drop(
        "trial", "n_rows"
    )


def ridge_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default ridge model on 70 percent of the recordings, and report train and test errors."""
    split_df = checkpoint(splits.stratified_split(load_design_matrix(spark, data_dir)))
    predictions = studies.holdout_predictions(
        split_df, {"prediction": DEFAULT_SETTINGS}
    )
    predictions = predictions.select(
        *RECORDING, "label", "split", "n_train", "prediction"
    )
    return metrics.with_metrics(
        predictions, "split", split_mse=metrics.mse(), split_rmse=metrics.rmse()
    )


def participant_ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ridge model's error on unseen participants using grouped cross-validation."""
    predictions = studies.validate_on_new_people(load_design_matrix(spark, data_dir))
    return predictions.select(
        *_PREDICTION_COLUMNS, "participant_prediction", "fold_rmse"
    )


def score_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether gaze predicts the score better than chance, using 999 permutations of participant scores."""
    return permutation_test(load_design_matrix(spark, data_dir))


def nested_study_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the full pipeline's error without leakage, using nested cross-validation grouped by participant."""
    predictions = studies.validate_whole_recipe(load_design_matrix(spark, data_dir))
    return predictions.select(
        *RECORDING, "label", "fold", "features", "candidate", "prediction", "fold_rmse"
    )


def model_selection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regressors, tune the ridge model and publish its error metrics in one resumable run."""
    return training.run_model_selection(
        spark,
        lambda: load_design_matrix(spark, data_dir),
        unique_folder_path(spark, "selection"),
    )


def score_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and load the model, and write a predicted score for every recording, labelled or not."""
    forms = load(spark, data_dir, "questionnaire_post")
    return training.train_and_score(
        recording_features(spark, data_dir), forms, unique_folder_path(spark, "scoring")
    )
