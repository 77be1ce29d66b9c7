"""Check that each query with a SQL equivalent returns the same rows, on study data and synthetic dirty data."""

import pytest

from gazeloom.plans import (
    features,
    features_sql,
    models,
    models_sql,
    movements,
    movements_sql,
    samples,
    samples_sql,
    scores,
    scores_sql,
)
from tests.compare import assert_matches_sql
from tests.running import (
    changed_setting,
    run_queries_concurrently,
    selected,
    small_groups,
)

SQL_BY_QUERY = {
    samples.sample_order: samples_sql.SAMPLE_ORDER,
    samples.cohort_labels: samples_sql.COHORT_LABELS,
    samples.participants_first_seen: samples_sql.PARTICIPANTS_FIRST_SEEN,
    samples.recording_quality: samples_sql.RECORDING_QUALITY,
    samples.clean_pupil: samples_sql.CLEAN_PUPIL,
    samples.unparsable_diameters: samples_sql.UNPARSABLE_DIAMETERS,
    samples.pupil_deltas: samples_sql.PUPIL_DELTAS,
    samples.pupil_deltas_literal: samples_sql.PUPIL_DELTAS_LITERAL,
    samples.pupil_stats: samples_sql.PUPIL_STATS,
    movements.fixation_episodes: movements_sql.FIXATION_EPISODES,
    movements.fixation_episodes_literal: movements_sql.FIXATION_EPISODES_LITERAL,
    movements.duration_onehot: movements_sql.DURATION_ONEHOT,
    movements.fixation_stats: movements_sql.FIXATION_STATS,
    movements.duration_buckets: movements_sql.DURATION_BUCKETS,
    movements.fixation_box_stats: movements_sql.FIXATION_BOX_STATS,
    movements.saccade_counts: movements_sql.SACCADE_COUNTS,
    movements.movement_transitions: movements_sql.MOVEMENT_TRANSITIONS,
    movements.movement_run_stats: movements_sql.MOVEMENT_RUN_STATS,
    movements.event_sequence_features: movements_sql.EVENT_SEQUENCE_FEATURES,
    features.recording_features: features_sql.RECORDING_FEATURES,
    features.recording_features_literal: features_sql.RECORDING_FEATURES_LITERAL,
    features.participant_features: features_sql.PARTICIPANT_FEATURES,
    features.cohort_feature_comparison: features_sql.COHORT_FEATURE_COMPARISON,
    features.feature_mode_gap: features_sql.FEATURE_MODE_GAP,
    scores.scores_by_position: scores_sql.SCORES_BY_POSITION,
    scores.score_alignment_audit: scores_sql.SCORE_ALIGNMENT_AUDIT,
    scores.score_change_by_cohort: scores_sql.SCORE_CHANGE_BY_COHORT,
    scores.labelled_features: scores_sql.LABELLED_FEATURES,
    scores.labelled_features_literal: scores_sql.LABELLED_FEATURES_LITERAL,
    scores.design_matrix: scores_sql.DESIGN_MATRIX,
    scores.standardized_features: scores_sql.STANDARDIZED_FEATURES,
    scores.correlation_matrix: scores_sql.CORRELATION_MATRIX,
    scores.rank_features: scores_sql.RANK_FEATURES,
    scores.top_feature_matrix: scores_sql.TOP_FEATURE_MATRIX,
    scores.kfold_assign: scores_sql.KFOLD_ASSIGN,
    scores.stratified_kfold_assign: scores_sql.STRATIFIED_KFOLD_ASSIGN,
    models.single_feature_screening: models_sql.SINGLE_FEATURE_SCREENING,
}

pytestmark = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def on_the_study(spark, small_study, request):
    return run_queries_concurrently(
        spark, selected(request, test_on_the_study), small_study
    )


@pytest.fixture(scope="module")
def on_dirty_rows(spark, messy_study, request):
    with small_groups(spark, 16), changed_setting(
        spark, "spark.sql.session.timeZone", "America/New_York"
    ):
        return run_queries_concurrently(
            spark,
            selected(request, test_on_dirty_rows_cut_into_many_slices),
            messy_study,
        )


def test_on_the_study(on_the_study, small_study, query):
    assert_matches_sql(on_the_study[query].result(), SQL_BY_QUERY[query], small_study)


def test_on_dirty_rows_cut_into_many_slices(on_dirty_rows, messy_study, query):
    assert_matches_sql(on_dirty_rows[query].result(), SQL_BY_QUERY[query], messy_study)
