"""Queries on eye movements: fixations, saccades, and generic runs and transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.features import fixations, movements
from gazeloom.features.events import sequence_features
from gazeloom.names import RECORDING
from gazeloom.operators.quantiles import box_statistics, estimate_percentiles
from gazeloom.sources.tables import load


def fixation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's fixation episodes and their durations."""
    return fixations.episodes(load(spark, data_dir, "gaze_samples"))


def fixation_episodes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fixations over one global sequence of samples, returning the sample that follows each fixation."""
    return fixations.episode_exits(load(spark, data_dir, "gaze_samples"))


def duration_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each fixation as short, medium or long, adding the class name, code and one-hot columns."""
    return fixations.encode_durations(
        fixation_episodes(spark, data_dir).select(*RECORDING, "episode_no", "duration")
    )


def fixation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of fixation durations and class indicators per recording."""
    return fixations.fixation_statistics(load(spark, data_dir, "gaze_samples"))


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of short, medium and long fixations per cohort."""
    return fixations.duration_class_shares(
        fixations.episode_durations(load(spark, data_dir, "gaze_samples"))
    )


def fixation_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of fixation durations per cohort."""
    durations = fixations.episode_durations(load(spark, data_dir, "gaze_samples"))
    return box_statistics(durations, ["cohort"], "duration").withColumnRenamed(
        "n_values", "n_episodes"
    )


def approx_fixation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fixation duration percentiles per participant, to assess the duration bucket boundaries."""
    durations = fixations.episode_durations(load(spark, data_dir, "gaze_samples"))
    return estimate_percentiles(
        durations, ["participant"], "duration", [5, 25, 50, 75, 95], rank_error=0.01
    )


def saccade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct fixation-to-saccade transitions per recording."""
    return movements.count_saccades(load(spark, data_dir, "gaze_samples"))


def movement_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of distinct movement types per participant."""
    return movements.count_transitions(load(spark, data_dir, "gaze_samples"))


def movement_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run statistics per recording and movement type, including saccades and tracking losses."""
    return movements.run_statistics(load(spark, data_dir, "gaze_samples"))


def event_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change, run and transition metrics for each user's views and clicks in an event log."""
    return sequence_features(
        load(spark, data_dir, "events").where("ts IS NOT NULL"),
        keys=["user_id"],
        order=["ts", "event_id", "event_type", "value"],
        value="value",
        state="event_type",
        run_of="view",
        followed_by="click",
    )
