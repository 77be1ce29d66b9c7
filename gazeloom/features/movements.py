"""Transition counts and run statistics for eye movement types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gazeloom.features.fixations import finite_duration
from gazeloom.features.order import PER_RECORDING, with_chunk_columns, has_recording_key
from gazeloom.names import FIXATION, RECORDING, SACCADE, SAMPLE
from gazeloom.operators.pieces import with_previous
from gazeloom.operators.runs import runs
from gazeloom.operators.steps import StepMetrics, transition, transition_channel
from gazeloom.runtime import checkpoint


def saccade_steps() -> StepMetrics:
    """Build the ``saccade_count`` step metric, which counts saccade samples directly after a fixation sample."""
    return StepMetrics(
        channels={
            "movement": transition_channel(col("movement_type"), FIXATION, SACCADE)
        },
        values={},
        counts={"saccade_count": transition("movement")},
    )


def count_saccades(samples: DataFrame) -> DataFrame:
    """Count direct fixation-to-saccade transitions in each recording."""
    metrics_df = saccade_steps().measure(
        with_chunk_columns(samples.where(has_recording_key())), PER_RECORDING
    )
    return metrics_df.select(*RECORDING, "saccade_count")


def count_transitions(samples: DataFrame) -> DataFrame:
    """Count transitions between different non-null movement types per participant, with shares by ``from_type``."""
    counts = checkpoint(
        with_previous(
            with_chunk_columns(samples.where(has_recording_key())),
            PER_RECORDING,
            {"type": col("movement_type")},
        )
        .selectExpr("participant", "previous.type AS from_type", "type AS to_type")
        .where("from_type <> to_type")
        .groupBy("participant", "from_type", "to_type")
        .agg(count("*").alias("n_transitions"))
    )
    totals = counts.groupBy("participant", "from_type").agg(
        F.sum("n_transitions").alias("n_leaving")
    )
    return counts.join(totals, ["participant", "from_type"]).selectExpr(
        *counts.columns, "n_transitions / n_leaving AS transition_share"
    )


def run_statistics(samples: DataFrame) -> DataFrame:
    """Compute run count, length and duration statistics per recording and movement type."""
    chunked = with_chunk_columns(
        samples.where(has_recording_key()).select(
            *RECORDING, *SAMPLE, "movement_type", finite_duration()
        )
    )
    return (
        runs(chunked, PER_RECORDING, "movement_type")
        .groupBy(*RECORDING, "movement_type")
        .agg(
            count("*").alias("n_runs"),
            F.sum("n_rows").alias("n_samples"),
            F.max("n_rows").alias("longest_run"),
            avg("duration").alias("mean_duration"),
            F.max("duration").alias("max_duration"),
        )
    )
