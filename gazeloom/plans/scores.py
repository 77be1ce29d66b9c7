"""Queries that join features with questionnaire scores and prepare them for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.features.inventory import get_recorded_participants
from gazeloom.features.scores import (
    PositionalPairing,
    join_scores,
    build_model_input,
    score_changes,
)
from gazeloom.models import selection, splits
from gazeloom.models.scaling import Scaler
from gazeloom.names import FEATURES, SCORES
from gazeloom.operators.correlation import correlate_all
from gazeloom.plans.features import recording_features_literal
from gazeloom.plans.inputs import load_design_matrix, load_labelled_features, labels
from gazeloom.runtime import checkpoint
from gazeloom.sources.tables import load


def _build_pairing(gaze_df: DataFrame, data_dir: str) -> PositionalPairing:
    responses_df = load(gaze_df.sparkSession, data_dir, "questionnaire_post")
    return PositionalPairing.of(
        get_recorded_participants(gaze_df), responses_df, ["response_id"]
    )


def scores_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair participants, sorted by name, with questionnaire responses by position. Fail if the counts differ."""
    pairing = _build_pairing(load(spark, data_dir, "gaze_samples"), data_dir)
    return pairing.scores().select("participant", "place", "response_id", *SCORES)


def score_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the positional pairing against the names entered in the questionnaire, to detect misassigned scores."""
    return _build_pairing(load(spark, data_dir, "gaze_samples"), data_dir).audit()


def score_change_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre-task and post-task scores for each cohort."""
    tables = ("gaze_samples", "questionnaire_pre", "questionnaire_post")
    return score_changes(*[load(spark, data_dir, name) for name in tables])


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both post-task scores to the recording features on participant name."""
    return load_labelled_features(spark, data_dir).drop("cohort")


def labelled_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the literal variant of the labelled table, using literal features and positionally paired scores."""
    features_df = checkpoint(recording_features_literal(spark, data_dir))
    return join_scores(features_df, _build_pairing(features_df, data_dir).scores())


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: fifteen zero-filled features and the extended score as the label."""
    return build_model_input(labelled_features(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every feature of the design matrix to zero mean and unit variance."""
    design_df = load_design_matrix(spark, data_dir)
    return Scaler.fit(design_df, FEATURES).transform(design_df).drop("cohort")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all features and both scores, using pairwise-complete recordings."""
    return correlate_all(labelled_features(spark, data_dir), [*FEATURES, *SCORES])


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by absolute correlation with the score, before any model is trained."""
    return selection.rank_by_correlation(design_matrix(spark, data_dir))


def top_feature_matrix(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Select the ``k`` standardized features most correlated with the score, in rank order."""
    design_df = load_design_matrix(spark, data_dir)
    return selection.keep_top_features(
        design_df, selection.rank_by_correlation(design_df), k
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 30 percent of the labelled recordings, stratified by score."""
    return splits.stratified_split(labels(spark, data_dir))


def participant_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 30 percent of the participants, so that none appears in both the training and test sets."""
    return splits.split_by_participant(labels(spark, data_dir))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled recordings to contiguous folds: five for model comparison and ten for tuning."""
    return splits.build_fold_table(labels(spark, data_dir), [5, 10])


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled recordings to ten folds stratified by score, for classifiers."""
    return splits.stratified_folds(labels(spark, data_dir), 10).rows
