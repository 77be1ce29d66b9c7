"""Fixations: maximal runs of ``Fixation`` samples, their duration classes and their statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from gazeloom.features.order import (
    FILE_ORDER,
    PER_RECORDING,
    WHOLE_STUDY,
    with_chunk_columns,
    has_recording_key,
)
from gazeloom.functions.gaze import class_code, cohort_from_file_name, duration_class
from gazeloom.functions.numbers import finite
from gazeloom.names import (
    DURATION_CLASSES,
    FIXATION,
    FIXATION_FEATURES,
    RECORDING,
    SAMPLE,
)
from gazeloom.operators.pieces import (
    get_chunk_last_rows,
    with_previous,
    with_row_number,
)
from gazeloom.operators.runs import runs
from gazeloom.operators.steps import (
    StepMetrics,
    from_numeric_channel,
    to_numeric_channel,
    run_exit,
    run_start,
)


def is_fixation() -> Column:
    """Return whether a sample's movement type is exactly ``Fixation``. Never null."""
    return col("movement_type").eqNullSafe(FIXATION)


def fixation_state() -> Column:
    """Return a state column for run detection: true for fixation samples, otherwise null."""
    return when(is_fixation(), True).alias("fixating")


def finite_duration() -> Column:
    """Return the sample duration, or null if it is not finite."""
    return finite(col("duration")).alias("duration")


def _fixation_runs(samples: DataFrame) -> DataFrame:
    chunked = with_chunk_columns(
        samples.where(has_recording_key()).select(
            *RECORDING, *SAMPLE, fixation_state(), finite_duration()
        )
    )
    return runs(chunked, PER_RECORDING, "fixating")


def episodes(samples: DataFrame) -> DataFrame:
    """Return one row per fixation, numbered within its recording and represented by its first sample."""
    numbered = with_row_number(_fixation_runs(samples), PER_RECORDING, "episode_no")
    return numbered.select(
        *RECORDING, "episode_no", *SAMPLE, "duration", col("n_rows").alias("n_samples")
    )


def episode_durations(samples: DataFrame) -> DataFrame:
    """Return the recording, cohort and duration of each fixation, avoiding the cost of row numbering."""
    return _fixation_runs(samples).select(
        *RECORDING, cohort_from_file_name(col("file_name")).alias("cohort"), "duration"
    )


def episode_exits(samples: DataFrame) -> DataFrame:
    """Return the row after each fixation run, treating all samples as one sequence (the literal variant).

    A run still open at the end of the sequence is represented by its last row.
    """
    chunked = with_chunk_columns(
        samples.select(
            *SAMPLE, *RECORDING, finite_duration(), is_fixation().alias("fixating")
        )
    )
    last_rows = get_chunk_last_rows(chunked, WHOLE_STUDY, ["fixating"])
    sort_key = struct(*FILE_ORDER, "row_in_file")
    is_last = sort_key == last_rows.select(F.max(sort_key)).scalar()
    is_exit = when(col("fixating"), is_last).otherwise(col("previous.fixating"))
    lagged = with_previous(
        chunked, WHOLE_STUDY, {"fixating": col("fixating")}, last_rows
    )
    return lagged.where(is_exit).select(*SAMPLE, *RECORDING, "duration")


def encode_durations(fixations: DataFrame) -> DataFrame:
    """Add each fixation's duration class, class code and one-hot class indicators."""
    class_col = col("duration_class")
    indicators = {
        f"is_{name}": (class_col == name).cast("double") for name in DURATION_CLASSES
    }
    classified = fixations.withColumn("duration_class", duration_class(col("duration")))
    return classified.withColumns({"class_code": class_code(class_col), **indicators})


def fixation_steps(literal: bool = False) -> StepMetrics:
    """Build the step metrics for the eight fixation features.

    A fixation's duration comes from its first sample or, if ``literal`` is set, from the sample after the run.
    """
    run_boundary = run_exit("fixating") if literal else run_start("fixating")
    duration = from_numeric_channel("milliseconds")
    class_col = duration_class(duration)
    return StepMetrics(
        channels={
            "fixating": is_fixation(),
            "milliseconds": to_numeric_channel(finite_duration()),
        },
        values={"duration": run_boundary.then(duration)},
        counts={
            f"n_{name}": run_boundary.then(class_col == name)
            for name in DURATION_CLASSES
        },
    )


def with_class_statistics(metrics_df: DataFrame) -> DataFrame:
    """Add ``n_episodes`` and each one-hot indicator's mean and standard deviation, derived from the class counts."""
    stat_cols = {}
    for name in DURATION_CLASSES:
        sum_squares = f"n_{name} / n_episodes * (n_episodes - n_{name})"
        stat_cols[f"mean_{name}"] = expr(f"try_divide(n_{name}, n_episodes)")
        stat_cols[f"std_{name}"] = expr(
            f"CASE WHEN n_episodes > 1 THEN sqrt({sum_squares} / (n_episodes - 1)) END"
        )
    return metrics_df.withColumn(
        "n_episodes", expr("n_short + n_medium + n_long")
    ).withColumns(stat_cols)


def fixation_statistics(samples: DataFrame) -> DataFrame:
    """Compute the eight fixation features for each recording with at least one fixation."""
    metrics_df = fixation_steps().measure(
        with_chunk_columns(samples.where(has_recording_key())), PER_RECORDING
    )
    return (
        with_class_statistics(metrics_df)
        .where("n_episodes > 0")
        .select(*RECORDING, "n_episodes", *FIXATION_FEATURES)
    )


def duration_class_shares(durations: DataFrame) -> DataFrame:
    """Compute each cohort's distribution of :func:`episode_durations` over the three classes, including empty ones."""
    per_recording = durations.groupBy(
        "cohort", duration_class(col("duration")).alias("found"), *RECORDING
    ).agg(
        expr("count(*) AS n_episodes"),
        expr("count(duration) AS n_known"),
        expr("sum(duration) AS total"),
    )
    per_class = per_recording.groupBy("cohort", "found").agg(
        expr("sum(n_episodes) AS n_episodes"),
        expr("count(*) AS n_recordings"),
        expr("try_divide(sum(total), sum(n_known)) AS mean_duration"),
    )
    class_stats = struct("n_episodes", "n_recordings", "mean_duration")
    per_cohort = per_class.groupBy("cohort").agg(
        map_from_entries(collect_list(struct("found", class_stats))).alias("classes"),
        F.sum("n_episodes").alias("in_cohort"),
    )
    return (
        per_cohort.withColumn("duration_class", explode(lit(list(DURATION_CLASSES))))
        .withColumn("figures", try_element_at("classes", "duration_class"))
        .selectExpr(
            "cohort",
            "duration_class",
            "coalesce(figures.n_episodes, 0) AS n_episodes",
            "coalesce(figures.n_recordings, 0) AS n_recordings",
            "coalesce(figures.n_episodes, 0) / in_cohort AS episode_share",
            "figures.mean_duration",
        )
    )
