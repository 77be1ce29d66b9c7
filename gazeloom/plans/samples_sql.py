"""The queries of ``samples`` as plain single-machine SQL for DuckDB, which the tests compare them with.

The SQL expects each table as a view under its own name.
"""

COHORT = "CASE WHEN contains(file_name, 'letter') THEN 'Test group experiment' ELSE 'Control group experiment' END"
SAMPLE_ORDER_BY = "ORDER BY NOT contains(file_name, 'letter'), file_name, row_in_file"
RECORDING_WINDOW = f"PARTITION BY participant, recording {SAMPLE_ORDER_BY}"
HAS_RECORDING_KEY = "participant IS NOT NULL AND recording IS NOT NULL"
IS_COMPLETE_SAMPLE = (
    f"{HAS_RECORDING_KEY} AND pupil_right IS NOT NULL AND pupil_left IS NOT NULL"
)


def finite_or_null_sql(value: str) -> str:
    """SQL for a value that is null unless finite."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_decimal_comma_sql(text: str) -> str:
    """SQL for the finite number that text with a decimal comma spells."""
    pointed = f"replace({text}, ',', '.')"
    spelled = rf"regexp_full_match({pointed}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {spelled} THEN {finite_or_null_sql(f'try_cast(trim({pointed}) AS DOUBLE)')} END"


def clean_diameter_sql(text: str) -> str:
    """SQL for a cleaned pupil diameter."""
    return f"CASE WHEN replace({text}, ',', '.') <> '0.00' THEN {parse_decimal_comma_sql(text)} END"


SAMPLE_ORDER = f"""
    SELECT file_name, row_in_file, {COHORT} AS cohort,
           dense_rank() OVER (ORDER BY NOT contains(file_name, 'letter'), file_name) AS file_rank,
           row_number() OVER ({SAMPLE_ORDER_BY}) AS sample_no
    FROM gaze_samples"""

COHORT_LABELS = f"""
    SELECT cohort, count(*) AS n_samples, count(DISTINCT file_name) AS n_files,
           count(*) FILTER (project_name IS DISTINCT FROM cohort) AS n_relabelled,
           count(*) FILTER (NOT ({HAS_RECORDING_KEY})) AS n_unnamed,
           count(DISTINCT participant) FILTER ({HAS_RECORDING_KEY}) AS n_participants,
           count(DISTINCT (participant, recording)) FILTER ({HAS_RECORDING_KEY}) AS n_recordings
    FROM (SELECT *, {COHORT} AS cohort FROM gaze_samples)
    GROUP BY cohort"""

PARTICIPANTS_FIRST_SEEN = f"""
    SELECT participant, row_number() OVER (ORDER BY min(sample_no)) AS seen_rank,
           arg_min(file_name, sample_no) AS first_file_name, arg_min(row_in_file, sample_no) AS first_row_in_file,
           count(DISTINCT recording) AS n_recordings, count(*) AS n_samples
    FROM (SELECT *, row_number() OVER ({SAMPLE_ORDER_BY}) AS sample_no FROM gaze_samples WHERE {HAS_RECORDING_KEY})
    GROUP BY participant"""

RECORDING_QUALITY = f"""
    SELECT participant, recording, count(*) AS n_samples, count(DISTINCT file_name) AS n_files,
           count(DISTINCT {COHORT}) AS n_cohorts,
           count(*) FILTER (quality = 'dropped') AS n_dropped,
           count(*) FILTER (quality = 'unparsable') AS n_unparsable,
           count(*) FILTER (quality = 'sentinel') AS n_sentinel,
           count(*) FILTER (quality = 'usable') AS n_usable,
           n_usable / n_samples AS usable_share,
           count(*) - count(movement_type) AS n_no_type,
           count(*) - count({finite_or_null_sql("duration")}) AS n_no_duration
    FROM (
        SELECT *, CASE
            WHEN pupil_right IS NULL OR pupil_left IS NULL THEN 'dropped'
            WHEN {parse_decimal_comma_sql("pupil_right")} IS NULL OR {parse_decimal_comma_sql("pupil_left")} IS NULL THEN 'unparsable'
            WHEN pupil_right IN ('0,00', '0.00') OR pupil_left IN ('0,00', '0.00') THEN 'sentinel'
            ELSE 'usable' END AS quality
        FROM gaze_samples WHERE {HAS_RECORDING_KEY})
    GROUP BY participant, recording"""

CLEAN_PUPIL = f"""
    SELECT file_name, row_in_file, participant, recording,
           {clean_diameter_sql("pupil_right")} AS pupil_right, {clean_diameter_sql("pupil_left")} AS pupil_left
    FROM gaze_samples WHERE {IS_COMPLETE_SAMPLE}"""

UNPARSABLE_DIAMETERS = " UNION ALL ".join(
    f"""
    SELECT file_name, row_in_file, participant, recording, '{eye}' AS eye, pupil_{eye} AS text
    FROM gaze_samples WHERE {IS_COMPLETE_SAMPLE} AND {parse_decimal_comma_sql(f"pupil_{eye}")} IS NULL"""
    for eye in ("right", "left")
)


def _pupil_deltas_sql(window: str) -> str:
    return f"""
    SELECT file_name, row_in_file, participant, recording,
           if(row_number() OVER w = 1, 0, abs(pupil_right - lag(pupil_right) OVER w)) AS diff_right,
           if(row_number() OVER w = 1, 0, abs(pupil_left - lag(pupil_left) OVER w)) AS diff_left
    FROM ({CLEAN_PUPIL}) WINDOW w AS ({window})"""


PUPIL_DELTAS = _pupil_deltas_sql(RECORDING_WINDOW)
PUPIL_DELTAS_LITERAL = _pupil_deltas_sql(SAMPLE_ORDER_BY)


def pupil_stats_sql(deltas: str) -> str:
    """SQL for the six pupil features from a query of pupil changes."""
    return f"""
    SELECT participant, recording, count(*) AS n_samples,
           avg(diff_right) AS mean_diff_right, avg(diff_left) AS mean_diff_left,
           max(diff_right) AS max_diff_right, max(diff_left) AS max_diff_left,
           stddev_samp(diff_right) AS std_diff_right, stddev_samp(diff_left) AS std_diff_left
    FROM ({deltas}) GROUP BY participant, recording"""


PUPIL_STATS = pupil_stats_sql(PUPIL_DELTAS)
