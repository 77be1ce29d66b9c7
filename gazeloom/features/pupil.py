"""Pupil diameters: cleaning, sample-to-sample change and its statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, concat_ws, expr, format_string, when

from gazeloom.features.order import (
    PER_RECORDING,
    WHOLE_STUDY,
    with_chunk_columns,
    has_recording_key,
)
from gazeloom.functions.gaze import diameter, is_unparsable
from gazeloom.names import EYES, PUPIL_FEATURES, RECORDING, SAMPLE
from gazeloom.operators.pieces import get_chunk_last_rows, with_previous
from gazeloom.operators.steps import StepMetrics, absolute_change, to_numeric_channel

DIAMETERS = tuple(f"pupil_{eye}" for eye in EYES)


def is_complete() -> Column:
    """Return whether a sample has a recording key and non-null diameter strings for both eyes."""
    return has_recording_key() & expr(
        "pupil_right IS NOT NULL AND pupil_left IS NOT NULL"
    )


def clean_diameters(
    samples: DataFrame, id_cols: Sequence[str] = SAMPLE, strict: bool = False
) -> DataFrame:
    """Filter to complete samples and parse their diameter strings as numbers.

    The not-measured sentinel becomes null. Unparsable values also become null unless ``strict`` is
    set, in which case the job fails with an error that identifies the sample by its ``id_cols``.
    """
    complete_df = samples.where(is_complete())
    if strict:
        for name in DIAMETERS:
            message = format_string(
                f"{name} of sample %s is no number: '%s'",
                concat_ws(":", *id_cols),
                name,
            )
            # Apply the assertion as a filter so it runs even when the diameter columns are pruned.
            complete_df = complete_df.where(
                assert_true(
                    ~(is_complete() & is_unparsable(col(name))), message
                ).isNull()
            )
    return complete_df.select(
        *id_cols, *RECORDING, *[diameter(col(name)).alias(name) for name in DIAMETERS]
    )


def find_unparsable_diameters(samples: DataFrame) -> DataFrame:
    """Return one row per complete sample and eye with an unparsable diameter, including file, row and raw text."""
    right, left = map(col, DIAMETERS)
    return (
        samples.where(is_complete() & (is_unparsable(right) | is_unparsable(left)))
        .unpivot(
            [*SAMPLE, *RECORDING],
            [right.alias("right"), left.alias("left")],
            "eye",
            "text",
        )
        .where(is_unparsable(col("text")))
    )


def pupil_changes(samples: DataFrame, literal: bool = False) -> DataFrame:
    """Compute the absolute change in each diameter since the previous complete sample.

    The first change in each recording is 0. If ``literal`` is set, all samples form one sequence
    instead, so changes are also computed across recording boundaries.
    """
    layout = WHOLE_STUDY if literal else PER_RECORDING
    diameters = {name: diameter(col(name)) for name in DIAMETERS}
    chunked = with_chunk_columns(samples.where(is_complete()))
    lagged = with_previous(
        chunked,
        layout,
        diameters,
        get_chunk_last_rows(chunked, layout, DIAMETERS).withColumns(diameters),
    )
    diff_exprs = [
        f"IF(previous IS NULL, 0, abs(pupil_{eye} - previous.pupil_{eye})) AS diff_{eye}"
        for eye in EYES
    ]
    return lagged.selectExpr(*SAMPLE, *RECORDING, *diff_exprs)


def pupil_steps() -> StepMetrics:
    """Build the step metrics for the six pupil features. Incomplete samples are skipped."""
    complete = is_complete()
    return StepMetrics(
        channels={
            f"{eye}_mm": when(
                complete, to_numeric_channel(diameter(col(f"pupil_{eye}")))
            )
            for eye in EYES
        },
        values={f"diff_{eye}": absolute_change(f"{eye}_mm") for eye in EYES},
        counts={},
    )


def pupil_statistics(samples: DataFrame) -> DataFrame:
    """Compute the mean, maximum and standard deviation of the pupil change per recording and eye."""
    metrics_df = pupil_steps().measure(
        with_chunk_columns(samples.where(is_complete())), PER_RECORDING
    )
    return metrics_df.select(
        *RECORDING, col("n_rows").alias("n_samples"), *PUPIL_FEATURES
    )
