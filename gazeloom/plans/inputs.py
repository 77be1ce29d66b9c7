"""Intermediate tables and input directories shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.features.order import has_recording_key
from gazeloom.features.recordings import features_with_cohort
from gazeloom.features.scores import (
    join_scores,
    get_latest_forms,
    build_model_input,
    with_label,
)
from gazeloom.names import RECORDING
from gazeloom.runtime import checkpoint, unique_folder_path
from gazeloom.sources.exports import unpack_exports
from gazeloom.sources.questionnaires import unpack_questionnaires
from gazeloom.sources.tables import load


def _with_post_scores(recordings: DataFrame, data_dir: str) -> DataFrame:
    return join_scores(
        recordings,
        get_latest_forms(load(recordings.sparkSession, data_dir, "questionnaire_post")),
    )


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort, features and both scores for each recording whose participant has a post questionnaire."""
    return _with_post_scores(
        features_with_cohort(load(spark, data_dir, "gaze_samples")), data_dir
    )


def load_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix with each recording's cohort, checkpointed to avoid rescanning the samples."""
    return checkpoint(build_model_input(load_labelled_features(spark, data_dir)))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix's keys and labels, checkpointed, without computing any features."""
    recordings = (
        load(spark, data_dir, "gaze_samples")
        .where(has_recording_key())
        .select(*RECORDING)
        .distinct()
    )
    return checkpoint(with_label(_with_post_scores(recordings, data_dir)))


def extract_export_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the ``export_files`` archive to a new directory and return its path."""
    output_dir = unique_folder_path(spark, "exports")
    unpack_exports(load(spark, data_dir, "export_files"), output_dir)
    return output_dir


def extract_questionnaire_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the ``questionnaire_files`` archive to a new directory and return its path."""
    output_dir = unique_folder_path(spark, "questionnaires")
    unpack_questionnaires(load(spark, data_dir, "questionnaire_files"), output_dir)
    return output_dir
