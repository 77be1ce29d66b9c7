"""Single-node DuckDB reference SQL used in tests to validate the ``movements`` queries."""

from gazeloom.plans.samples_sql import (
    COHORT,
    RECORDING_WINDOW,
    SAMPLE_ORDER_BY,
    HAS_RECORDING_KEY,
    finite_or_null_sql,
)

DURATION_CLASS = "CASE WHEN duration <= 150 THEN 'short' WHEN duration >= 900 THEN 'long' ELSE 'medium' END"

MOVEMENT_RUNS = f"""
    SELECT participant, recording, movement_type, min(place) AS place, count(*) AS n_samples,
           first(file_name ORDER BY place) AS file_name, first(row_in_file ORDER BY place) AS row_in_file,
           last(row_in_file ORDER BY place) AS last_row, first({finite_or_null_sql("duration")} ORDER BY place) AS duration,
           max(place) = max(n_places) AS is_open
    FROM (
        SELECT *, row_number() OVER ({RECORDING_WINDOW}) AS place,
               count(*) OVER (PARTITION BY participant, recording) AS n_places,
               row_number() OVER (PARTITION BY participant, recording, movement_type {SAMPLE_ORDER_BY}) AS of_type
        FROM gaze_samples WHERE {HAS_RECORDING_KEY})
    WHERE movement_type IS NOT NULL
    GROUP BY participant, recording, movement_type, place - of_type"""

FIXATION_EPISODES = f"""
    SELECT participant, recording, row_number() OVER (PARTITION BY participant, recording ORDER BY place) AS episode_no,
           file_name, row_in_file, duration, n_samples
    FROM ({MOVEMENT_RUNS}) WHERE movement_type = 'Fixation'"""

FIXATION_EPISODES_LITERAL = f"""
    SELECT file_name, row_in_file, participant, recording, {finite_or_null_sql("duration")} AS duration
    FROM (SELECT *, movement_type IS NOT DISTINCT FROM 'Fixation' AS fixating FROM gaze_samples)
    WINDOW w AS ({SAMPLE_ORDER_BY})
    QUALIFY if(fixating, lead(fixating) OVER w IS NULL, lag(fixating) OVER w)"""


def _one_hot_duration_sql(episodes_sql: str) -> str:
    return f"""
    SELECT *, {DURATION_CLASS} AS duration_class,
           CASE duration_class WHEN 'short' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END AS class_code,
           (class_code = 0)::DOUBLE AS is_short, (class_code = 1)::DOUBLE AS is_medium,
           (class_code = 2)::DOUBLE AS is_long
    FROM ({episodes_sql})"""


DURATION_ONEHOT = _one_hot_duration_sql(
    f"SELECT participant, recording, episode_no, duration FROM ({FIXATION_EPISODES})"
)


def fixation_stats_sql(episodes_sql: str) -> str:
    """Build SQL that computes the eight fixation features from a fixation episode query."""
    return f"""
    SELECT participant, recording, count(*) AS n_episodes,
           avg(duration) AS mean_duration, avg(is_short) AS mean_short,
           avg(is_medium) AS mean_medium, avg(is_long) AS mean_long,
           stddev_samp(duration) AS std_duration, stddev_samp(is_short) AS std_short,
           stddev_samp(is_medium) AS std_medium, stddev_samp(is_long) AS std_long
    FROM ({_one_hot_duration_sql(episodes_sql)}) GROUP BY participant, recording"""


FIXATION_STATS = fixation_stats_sql(FIXATION_EPISODES)

DURATION_BUCKETS = f"""
    WITH episodes AS (SELECT *, {COHORT} AS cohort, {DURATION_CLASS} AS duration_class FROM ({FIXATION_EPISODES})),
         classes AS (
             SELECT cohort, in_cohort, unnest(['short', 'medium', 'long']) AS duration_class
             FROM (SELECT cohort, count(*) AS in_cohort FROM episodes GROUP BY cohort))
    SELECT cohort, duration_class, count(episode_no) AS n_episodes,
           count(DISTINCT (participant, recording)) FILTER (episode_no IS NOT NULL) AS n_recordings,
           n_episodes / in_cohort AS episode_share, avg(duration) AS mean_duration
    FROM classes LEFT JOIN episodes USING (cohort, duration_class)
    GROUP BY cohort, duration_class, in_cohort"""

FIXATION_BOX_STATS = f"""
    WITH durations AS (SELECT {COHORT} AS cohort, duration FROM ({FIXATION_EPISODES}) WHERE duration IS NOT NULL),
         boxes AS (
             SELECT cohort, quantile_cont(duration, 0.25) AS q1, quantile_cont(duration, 0.5) AS q2,
                    quantile_cont(duration, 0.75) AS q3
             FROM durations GROUP BY cohort)
    SELECT cohort, count(*) AS n_episodes, q1, q2, q3,
           least(min(duration) FILTER (inside), q1) AS whisker_low,
           greatest(max(duration) FILTER (inside), q3) AS whisker_high,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, duration BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM durations JOIN boxes USING (cohort))
    GROUP BY cohort, q1, q2, q3"""

_CONSECUTIVE_MOVEMENTS = f"""
    SELECT participant, recording, lag(movement_type) OVER ({RECORDING_WINDOW}) AS from_type, movement_type AS to_type
    FROM gaze_samples WHERE {HAS_RECORDING_KEY}"""

SACCADE_COUNTS = f"""
    SELECT participant, recording, count(*) FILTER (from_type = 'Fixation' AND to_type = 'Saccade') AS saccade_count
    FROM ({_CONSECUTIVE_MOVEMENTS}) GROUP BY participant, recording"""

MOVEMENT_TRANSITIONS = f"""
    SELECT participant, from_type, to_type, count(*) AS n_transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY participant, from_type) AS transition_share
    FROM ({_CONSECUTIVE_MOVEMENTS}) WHERE from_type <> to_type
    GROUP BY participant, from_type, to_type"""

MOVEMENT_RUN_STATS = f"""
    SELECT participant, recording, movement_type, count(*) AS n_runs, sum(n_samples)::BIGINT AS n_samples,
           max(n_samples) AS longest_run, avg(duration) AS mean_duration, max(duration) AS max_duration
    FROM ({MOVEMENT_RUNS}) GROUP BY participant, recording, movement_type"""

EVENT_SEQUENCE_FEATURES = f"""
    SELECT user_id, count(*) AS n_events, avg(change) AS mean_change, max(change) AS max_change,
           stddev_samp(change) AS std_change, count(*) FILTER (starts_views) AS n_view_runs,
           avg(value) FILTER (starts_views) AS mean_view_value,
           count(*) FILTER (type_before = 'view' AND event_type = 'click') AS n_view_to_click
    FROM (
        SELECT *, if(row_number() OVER w = 1, 0, abs(value - lag(value) OVER w)) AS change,
               lag(event_type) OVER w AS type_before,
               event_type = 'view' AND type_before IS DISTINCT FROM 'view' AS starts_views
        FROM (SELECT * REPLACE ({finite_or_null_sql("value")} AS value) FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
        WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS LAST, value NULLS LAST))
    GROUP BY user_id"""
