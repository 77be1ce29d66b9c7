"""Questionnaire scores: matching forms to participants and building the model input."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, max_by

from gazeloom.features.order import has_recording_key
from gazeloom.functions.gaze import cohort_label, is_test_file
from gazeloom.functions.numbers import finite
from gazeloom.names import FEATURES, SCORES
from gazeloom.operators.lookup import lookup_join
from gazeloom.operators.timeline import Timeline
from gazeloom.runtime import checkpoint, create_small_df

log = logging.getLogger(__name__)


class CountMismatchError(ValueError):
    """Raised when forms and participants cannot be paired by position because their counts differ."""


def _finite_scores(forms: DataFrame) -> DataFrame:
    return forms.withColumns({name: finite(col(name)) for name in SCORES})


def get_latest_forms(forms: DataFrame) -> DataFrame:
    """Return the form with the highest ``response_id`` for each non-null participant, even if it is blank."""
    return (
        _finite_scores(forms.where("participant IS NOT NULL"))
        .groupBy("participant")
        .agg(
            F.max("response_id").alias("response_id"),
            *[max_by(name, "response_id").alias(name) for name in SCORES],
        )
    )


def join_scores(
    recordings: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join both scores from a table with one row per participant. A left join keeps unmatched recordings."""
    return lookup_join(
        recordings, scores.select("participant", *SCORES), ["participant"], how
    )


def fill_null_features(recordings: DataFrame) -> DataFrame:
    """Cast the features to double and fill nulls with 0."""
    return recordings.withColumns(
        {name: expr(f"coalesce(CAST({name} AS DOUBLE), 0)") for name in FEATURES}
    )


def with_label(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``score_extended``, use it as ``label``, and drop both score columns."""
    return (
        scored_df.where("score_extended IS NOT NULL")
        .withColumn("label", col("score_extended"))
        .drop(*SCORES)
    )


def build_model_input(scored_df: DataFrame) -> DataFrame:
    """Return zero-filled features and their ``label``."""
    return fill_null_features(with_label(scored_df))


@dataclass(frozen=True)
class PositionalPairing:
    """Participants sorted by name and forms in sheet order, each with a 1-based row number in ``place``."""

    participants: DataFrame
    forms: DataFrame
    n_participants: int
    n_forms: int

    @classmethod
    def of(
        cls, participants: DataFrame, forms: DataFrame, sort_cols: Sequence[str]
    ) -> PositionalPairing:
        """Build a pairing by assigning row numbers to a table of distinct participants and a table of forms."""
        participant_timeline = Timeline.of(
            checkpoint(participants), (), ["participant"]
        )
        form_timeline = Timeline.of(
            forms.withColumnRenamed("participant", "typed_name").drop("remarks"),
            (),
            sort_cols,
        )
        return cls(
            participant_timeline.numbered("place"),
            form_timeline.numbered("place"),
            participant_timeline.n_rows,
            form_timeline.n_rows,
        )

    @property
    def is_valid(self) -> bool:
        """Whether the form and participant counts match."""
        return self.n_participants == self.n_forms

    def scores(self, strict: bool = False) -> DataFrame:
        """Join participants to forms by position.

        If the counts differ, log a warning and return no rows, or raise :class:`CountMismatchError` if ``strict``.
        """
        joined = _finite_scores(self.participants.join(self.forms, "place"))
        if self.is_valid:
            return joined
        message = f"Cannot pair {self.n_participants} participants with {self.n_forms} forms by position."
        if strict:
            raise CountMismatchError(message)
        log.warning(message)
        return joined.limit(0)

    def report(self) -> DataFrame:
        """Return one row with the participant and form counts and whether they match."""
        record = {
            "n_participants": self.n_participants,
            "n_forms": self.n_forms,
            "is_valid": self.is_valid,
        }
        return create_small_df(
            self.forms.sparkSession,
            [record],
            "n_participants bigint, n_forms bigint, is_valid boolean",
        )

    def audit(self) -> DataFrame:
        """Report whether the name entered on the form matches the participant at each position."""
        verdict_expr = """
            CASE WHEN response_id IS NULL THEN 'no_form'
                 WHEN participant IS NULL THEN 'no_participant'
                 WHEN typed_name IS NULL THEN 'unnamed'
                 WHEN typed_name = participant THEN 'match'
                 ELSE 'differs' END AS verdict"""
        joined = self.participants.join(self.forms, "place", "full")
        return joined.selectExpr(
            "place", "participant", "response_id", "typed_name", verdict_expr
        )


def score_changes(
    samples: DataFrame, pre_forms: DataFrame, post_forms: DataFrame
) -> DataFrame:
    """Summarize the pre-to-post change per cohort and score, for participants with both values."""
    cohorts = (
        samples.where(has_recording_key())
        .groupBy("participant")
        .agg(cohort_label(bool_or(is_test_file(col("file_name")))).alias("cohort"))
    )
    paired_forms = (
        get_latest_forms(pre_forms)
        .alias("pre")
        .join(get_latest_forms(post_forms).alias("post"), "participant")
    )
    stack_args = ", ".join(f"'{name}', pre.{name}, post.{name}" for name in SCORES)
    return (
        paired_forms.join(cohorts, "participant")
        .selectExpr(
            "cohort",
            f"stack({len(SCORES)}, {stack_args}) AS (score_name, before, after)",
        )
        .where("before IS NOT NULL AND after IS NOT NULL")
        .groupBy("cohort", "score_name")
        .agg(
            expr("count(*) AS n_participants"),
            expr("avg(before) AS mean_pre"),
            expr("avg(after) AS mean_post"),
            expr("avg(after - before) AS mean_change"),
            expr("stddev_samp(after - before) AS std_change"),
        )
    )
