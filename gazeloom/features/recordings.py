"""Compute the fifteen recording features with one scan and one shuffle of the samples.

The features have two variants. By default, each recording is processed independently. The
*literal* variant treats all samples as one sequence: pupil changes and fixations cross recording
boundaries, and a fixation takes its duration and recording from the sample that follows it.
This variant exists to reproduce results that were published with those rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_and, col, count, count_if, expr, lag

from gazeloom.features.fixations import fixation_steps, with_class_statistics
from gazeloom.features.movements import saccade_steps
from gazeloom.features.order import (
    PER_RECORDING,
    WHOLE_STUDY,
    with_chunk_columns,
    has_recording_key,
)
from gazeloom.features.pupil import pupil_steps
from gazeloom.functions.gaze import cohort_label
from gazeloom.names import FEATURES, RECORDING
from gazeloom.operators.pieces import SequenceLayout
from gazeloom.operators.steps import StepMetrics, with_previous_channel_values
from gazeloom.runtime import checkpoint, checkpoint_and_clean_shuffle

_STUDY_SEGMENT_LAYOUT = replace(WHOLE_STUDY, piece=(*WHOLE_STUDY.piece, "stretch_no"))
_RECORDING_SEGMENT_LAYOUT = replace(_STUDY_SEGMENT_LAYOUT, keys=RECORDING)


def feature_steps(literal: bool = False) -> StepMetrics:
    """Build the step metrics for all fifteen features."""
    return pupil_steps() + fixation_steps(literal) + saccade_steps()


def merge_summaries(
    summaries: DataFrame,
    steps: StepMetrics,
    layout: SequenceLayout,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge all of each recording's chunk summaries into its features, ``n_rows`` and any ``extra_aggs``."""
    return with_class_statistics(
        steps.pool(
            with_previous_channel_values(summaries, layout, steps.channels),
            RECORDING,
            extra_aggs,
        )
    )


def features_with_cohort(samples: DataFrame) -> DataFrame:
    """Compute each recording's features and cohort. A recording with any test file belongs to the test cohort."""
    steps = feature_steps()
    chunked = PER_RECORDING.gather(
        with_chunk_columns(samples.where(has_recording_key()))
    )
    summaries = checkpoint_and_clean_shuffle(steps.summarise(chunked, PER_RECORDING))
    cohort = cohort_label(~bool_and("is_control")).alias("cohort")
    return merge_summaries(summaries, steps, PER_RECORDING, [cohort]).select(
        *RECORDING, "cohort", *FEATURES
    )


def features(samples: DataFrame) -> DataFrame:
    """Compute the features of each recording independently."""
    return features_with_cohort(samples).drop("cohort")


def literal_features(samples: DataFrame) -> DataFrame:
    """Compute the literal variant of each recording's features."""
    steps = feature_steps(literal=True)
    return _merge_literal_summaries(
        checkpoint(
            steps.summarise(_split_into_segments(samples), _RECORDING_SEGMENT_LAYOUT)
        ),
        steps,
    )


def compute_feature_variants(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the per-recording and literal features in a single pass over the samples."""
    recording_steps = feature_steps()
    literal_steps = feature_steps(literal=True)
    exit_steps = fixation_steps(literal=True).suffixed("_at_exit")
    summaries = checkpoint(
        (recording_steps + exit_steps).summarise(
            _split_into_segments(samples), _RECORDING_SEGMENT_LAYOUT
        )
    )
    exit_cols = {
        name.removesuffix("_at_exit"): col(name)
        for name in summaries.columns
        if name.endswith("_at_exit")
    }
    return (
        merge_summaries(
            summaries.where(has_recording_key()),
            recording_steps,
            _RECORDING_SEGMENT_LAYOUT,
        ).select(*RECORDING, *FEATURES),
        _merge_literal_summaries(summaries.withColumns(exit_cols), literal_steps),
    )


def _merge_literal_summaries(summaries: DataFrame, steps: StepMetrics) -> DataFrame:
    lagged = with_previous_channel_values(
        summaries, _STUDY_SEGMENT_LAYOUT, ["right_mm", "left_mm", "fixating"]
    )
    # The closing chunk has the same sort key as the last chunk, so it must not propagate a movement value.
    closing_chunk = steps.closing_piece(
        summaries, _STUDY_SEGMENT_LAYOUT, "fixating"
    ).drop("last_movement")
    all_chunks = lagged.unionByName(closing_chunk, allowMissingColumns=True).where(
        has_recording_key()
    )
    # Both variants count saccades within a recording. The aggregation reuses the partitioning of this lag.
    metrics_df = steps.pool(
        with_previous_channel_values(
            all_chunks, _RECORDING_SEGMENT_LAYOUT, ["movement"]
        ),
        RECORDING,
    )
    return with_class_statistics(metrics_df).select(*RECORDING, *FEATURES)


def _split_into_segments(samples: DataFrame) -> DataFrame:
    """Split chunks where the recording key changes, so each segment is contiguous in the study and its recording."""
    chunk_window = WHOLE_STUDY.window()
    key_matches = [
        col(name).eqNullSafe(lag(name).over(chunk_window)) for name in RECORDING
    ]
    flagged = WHOLE_STUDY.gather(with_chunk_columns(samples)).withColumn(
        "renamed", ~(key_matches[0] & key_matches[1])
    )
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged.withColumn("stretch_no", count_if("renamed").over(cumulative_window))


def average_per_participant(recording_features: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each feature over a participant's recordings."""
    means = [expr(f"avg({name}) AS {name}") for name in FEATURES]
    return recording_features.groupBy("participant").agg(
        count("*").alias("n_recordings"), *means
    )
