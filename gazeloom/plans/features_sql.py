"""Single-node DuckDB reference SQL used in tests to validate the ``features`` queries."""

from collections.abc import Sequence

from gazeloom.names import FEATURES
from gazeloom.plans.movements_sql import (
    FIXATION_EPISODES,
    FIXATION_EPISODES_LITERAL,
    SACCADE_COUNTS,
    fixation_stats_sql,
)
from gazeloom.plans.samples_sql import (
    PUPIL_DELTAS,
    PUPIL_DELTAS_LITERAL,
    pupil_stats_sql,
)


def _build_features_sql(deltas_sql: str, episodes_sql: str) -> str:
    return f"""
    SELECT participant, recording, {", ".join(FEATURES)}
    FROM ({SACCADE_COUNTS})
    LEFT JOIN ({pupil_stats_sql(deltas_sql)}) USING (participant, recording)
    LEFT JOIN ({fixation_stats_sql(episodes_sql)}) USING (participant, recording)"""


def unpivot_sql(wide_sql: str, columns: Sequence[str] = FEATURES) -> str:
    """Build SQL that unpivots ``columns`` into ``feature``/``value`` rows, keeping the original columns."""
    return f"SELECT *, unnest({list(columns)}) AS feature, unnest([{', '.join(columns)}]) AS value FROM ({wide_sql})"


RECORDING_FEATURES = _build_features_sql(PUPIL_DELTAS, FIXATION_EPISODES)
RECORDING_FEATURES_LITERAL = _build_features_sql(
    PUPIL_DELTAS_LITERAL, FIXATION_EPISODES_LITERAL
)

PARTICIPANT_FEATURES = f"""
    SELECT participant, count(*) AS n_recordings, {", ".join(f"avg({name}) AS {name}" for name in FEATURES)}
    FROM ({RECORDING_FEATURES}) GROUP BY participant"""

_FEATURE_NAMES_SQL = f"SELECT unnest({list(FEATURES)}) AS feature"

COHORT_FEATURE_COMPARISON = f"""
    SELECT feature,
           count(value) FILTER (is_test) AS n_test, avg(value) FILTER (is_test) AS mean_test,
           stddev_samp(value) FILTER (is_test) AS std_test,
           count(value) FILTER (NOT is_test) AS n_control, avg(value) FILTER (NOT is_test) AS mean_control,
           stddev_samp(value) FILTER (NOT is_test) AS std_control,
           (mean_test - mean_control) / nullif(sqrt(
               ((n_test - 1) * std_test ^ 2 + (n_control - 1) * std_control ^ 2) / (n_test + n_control - 2)
           ), 0) AS effect_size
    FROM ({_FEATURE_NAMES_SQL})
    LEFT JOIN ({unpivot_sql(RECORDING_FEATURES)}) USING (feature)
    LEFT JOIN (
        SELECT participant, recording, bool_or(contains(file_name, 'letter')) AS is_test FROM gaze_samples GROUP BY ALL
    ) USING (participant, recording)
    GROUP BY feature"""

FEATURE_MODE_GAP = f"""
    SELECT feature, count(a.value - b.value) AS n_both,
           count(*) FILTER ((a.value IS NULL) <> (b.value IS NULL)) AS n_one_sided,
           avg(a.value) FILTER (b.value IS NOT NULL) AS mean_per_recording,
           avg(b.value) FILTER (a.value IS NOT NULL) AS mean_literal,
           avg(abs(a.value - b.value)) AS mean_gap, max(abs(a.value - b.value)) AS max_gap
    FROM ({_FEATURE_NAMES_SQL})
    LEFT JOIN ({unpivot_sql(RECORDING_FEATURES)}) a USING (feature)
    LEFT JOIN ({unpivot_sql(RECORDING_FEATURES_LITERAL)}) b USING (participant, recording, feature)
    GROUP BY feature"""
