"""Queries on the fifteen features of each recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.features import recordings
from gazeloom.features.comparisons import (
    compare_cohorts,
    compare_feature_variants,
    compute_reliability,
)
from gazeloom.sources.tables import load


def recording_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fifteen pupil, fixation and saccade features for each recording independently."""
    return recordings.features(load(spark, data_dir, "gaze_samples"))


def recording_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the literal variant, which carries state across recordings and uses next-movement durations."""
    return recordings.literal_features(load(spark, data_dir, "gaze_samples"))


def participant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the features per participant to match the grain of the scores."""
    return recordings.average_per_participant(recording_features(spark, data_dir))


def cohort_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every feature between the test and control cohorts, with an effect size."""
    return compare_cohorts(
        recordings.features_with_cohort(load(spark, data_dir, "gaze_samples"))
    )


def feature_mode_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between the literal and per-recording variants of each feature."""
    return compare_feature_variants(
        *recordings.compute_feature_variants(load(spark, data_dir, "gaze_samples"))
    )


def feature_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's test-retest reliability across a participant's recordings, which share one score."""
    return compute_reliability(recording_features(spark, data_dir))
