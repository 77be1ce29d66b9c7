"""The queries of ``scores`` as plain single-machine SQL for DuckDB, which the tests compare them with."""

from gazeloom.names import FEATURES, SCORES
from gazeloom.plans.features_sql import (
    RECORDING_FEATURES,
    RECORDING_FEATURES_LITERAL,
    unpivot_sql,
)
from gazeloom.plans.samples_sql import HAS_RECORDING_KEY, finite_or_null_sql

_POSITION_CTES = f"""
    WITH people AS (
             SELECT participant, row_number() OVER (ORDER BY participant) AS place
             FROM (SELECT DISTINCT participant FROM gaze_samples WHERE {HAS_RECORDING_KEY})),
         forms AS (
             SELECT * RENAME (participant AS typed_name), row_number() OVER (ORDER BY response_id) AS place
             FROM questionnaire_post)"""
_FINITE_SCORES = ", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in SCORES)

SCORES_BY_POSITION = f"""{_POSITION_CTES}
    SELECT participant, place, response_id, {_FINITE_SCORES}
    FROM people JOIN forms USING (place)
    WHERE (SELECT count(*) FROM people) = (SELECT count(*) FROM forms)"""

SCORE_ALIGNMENT_AUDIT = f"""{_POSITION_CTES}
    SELECT place, participant, response_id, typed_name,
           CASE WHEN forms.place IS NULL THEN 'no_form' WHEN people.place IS NULL THEN 'no_participant'
                WHEN typed_name IS NULL THEN 'unnamed' WHEN typed_name = participant THEN 'match'
                ELSE 'differs' END AS verdict
    FROM people FULL JOIN forms USING (place)"""


def _latest_forms_sql(sheet: str) -> str:
    return f"""
    SELECT participant, {_FINITE_SCORES} FROM {sheet}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY participant)"""


SCORE_CHANGE_BY_COHORT = f"""
    SELECT if(is_test, 'Test group experiment', 'Control group experiment') AS cohort, feature AS score_name,
           count(*) AS n_participants, avg(pre.value) AS mean_pre, avg(post.value) AS mean_post,
           avg(post.value - pre.value) AS mean_change, stddev_samp(post.value - pre.value) AS std_change
    FROM (SELECT participant, bool_or(contains(file_name, 'letter')) AS is_test
          FROM gaze_samples WHERE {HAS_RECORDING_KEY} GROUP BY participant)
    JOIN ({unpivot_sql(_latest_forms_sql("questionnaire_pre"), SCORES)}) pre USING (participant)
    JOIN ({unpivot_sql(_latest_forms_sql("questionnaire_post"), SCORES)}) post USING (participant, feature)
    WHERE post.value - pre.value IS NOT NULL
    GROUP BY is_test, feature"""

LABELLED_FEATURES = f"""
    SELECT * FROM ({RECORDING_FEATURES}) JOIN ({_latest_forms_sql("questionnaire_post")}) USING (participant)"""

LABELLED_FEATURES_LITERAL = f"""
    SELECT * EXCLUDE (place, response_id)
    FROM ({RECORDING_FEATURES_LITERAL}) JOIN ({SCORES_BY_POSITION}) USING (participant)"""

_ZERO_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURES
)
DESIGN_MATRIX = f"""
    SELECT participant, recording, {_ZERO_FILLED_FEATURES}, score_extended AS label
    FROM ({LABELLED_FEATURES}) WHERE score_extended IS NOT NULL"""

_SCALED_FEATURES = ", ".join(
    f"if(min({name}) OVER () = max({name}) OVER (), 0, ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ())"
    f" AS {name}"
    for name in FEATURES
)
STANDARDIZED_FEATURES = (
    f"SELECT participant, recording, {_SCALED_FEATURES}, label FROM ({DESIGN_MATRIX})"
)


def _pearson_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


CORRELATION_MATRIX = f"""
    WITH known AS (SELECT * FROM ({unpivot_sql(LABELLED_FEATURES, FEATURES + SCORES)}) WHERE value IS NOT NULL),
         pairs AS (
             SELECT a.feature AS column_a, b.feature AS column_b, a.value AS a, b.value AS b
             FROM known a JOIN known b USING (participant, recording))
    SELECT column_a, column_b, count(a) AS n_pairs, {_pearson_sql("a", "b")} AS correlation
    FROM (SELECT *, unnest({list(FEATURES + SCORES)}) AS column_b
          FROM (SELECT unnest({list(FEATURES + SCORES)}) AS column_a))
    LEFT JOIN pairs USING (column_a, column_b)
    GROUP BY column_a, column_b"""

RANK_FEATURES = f"""
    SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature))::INT AS feature_rank
    FROM (
        SELECT feature, {_pearson_sql("value", "label")} AS correlation
        FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN ({unpivot_sql(DESIGN_MATRIX)}) USING (feature)
        GROUP BY feature)"""

TOP_FEATURE_MATRIX = f"""
    SELECT participant, recording, label, string_agg(feature, ',' ORDER BY feature_rank) AS features,
           {", ".join(f"max(value) FILTER (feature_rank = {rank}) AS value_{rank}" for rank in range(1, 6))}
    FROM ({unpivot_sql(STANDARDIZED_FEATURES)}) JOIN ({RANK_FEATURES}) USING (feature)
    WHERE feature_rank <= 5
    GROUP BY participant, recording, label"""

KFOLD_ASSIGN = f"""
    SELECT participant, recording, row_number() OVER w AS row_no,
           (ntile(5) OVER w - 1)::INT AS fold_of_5, (ntile(10) OVER w - 1)::INT AS fold_of_10
    FROM ({DESIGN_MATRIX}) WINDOW w AS (ORDER BY participant, recording)"""

STRATIFIED_KFOLD_ASSIGN = f"""
    WITH numbered AS (SELECT *, row_number() OVER (ORDER BY participant, recording) AS row_no FROM ({DESIGN_MATRIX})),
         dealt AS (
             SELECT *, (row_number() OVER (ORDER BY first_row_no, row_no) - 1) % 10 AS fold
             FROM (SELECT *, min(row_no) OVER (PARTITION BY label) AS first_row_no FROM numbered))
    SELECT participant, recording, label, fold::INT AS fold
    FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY row_no) AS turn FROM numbered)
    JOIN (SELECT label, fold, row_number() OVER (PARTITION BY label ORDER BY fold) AS turn FROM dealt)
    USING (label, turn)"""
