"""Batch DuckDB reference SQL used in tests to validate the final output of the ``live`` queries."""

from gazeloom.names import FEATURES
from gazeloom.plans.features_sql import RECORDING_FEATURES
from gazeloom.plans.movements_sql import MOVEMENT_RUNS
from gazeloom.plans.samples_sql import (
    IS_COMPLETE_SAMPLE,
    HAS_RECORDING_KEY,
    clean_diameter_sql,
)

_FEED_AS_SAMPLES = """
    WITH gaze_samples AS (SELECT DISTINCT ON (sample_id) *, '' AS file_name, sample_id AS row_in_file FROM gaze_feed)"""

REFRESH_RECORDING_FEATURES = f"""
    SELECT * FROM ({RECORDING_FEATURES})
    JOIN (
        SELECT participant, recording, count(DISTINCT date_trunc('month', exported_at)) AS n_batches,
               max(exported_at) AS last_exported_at
        FROM gaze_samples GROUP BY participant, recording
    ) USING (participant, recording)"""

STREAM_CLEAN_PUPIL = f"""{_FEED_AS_SAMPLES}
    SELECT sample_id, participant, recording, sampled_at,
           {clean_diameter_sql("pupil_right")} AS pupil_right, {clean_diameter_sql("pupil_left")} AS pupil_left
    FROM gaze_samples WHERE {IS_COMPLETE_SAMPLE}"""

STREAM_FIXATION_EPISODES = f"""{_FEED_AS_SAMPLES}
    SELECT row_in_file AS first_sample_id, participant, recording, last_row AS last_sample_id,
           n_samples, duration, is_open
    FROM ({MOVEMENT_RUNS}) WHERE movement_type = 'Fixation'"""

STREAM_RECORDING_FEATURES = f"""{_FEED_AS_SAMPLES}
    SELECT participant, recording, n_samples, {", ".join(FEATURES)}
    FROM ({RECORDING_FEATURES})
    JOIN (SELECT participant, recording, count(*) AS n_samples FROM gaze_samples GROUP BY ALL)
    USING (participant, recording)"""

STREAM_TRACKING_LOSS = f"""{_FEED_AS_SAMPLES}
    SELECT participant, recording, date_trunc('minute', sampled_at) AS minute_start, count(*) AS n_samples,
           count(*) FILTER ({clean_diameter_sql("pupil_right")} IS NULL OR {clean_diameter_sql("pupil_left")} IS NULL) AS n_unusable,
           n_unusable / n_samples AS loss_share,
           count(*) FILTER (received_at > sampled_at + INTERVAL 10 SECONDS) AS n_late
    FROM gaze_samples WHERE {HAS_RECORDING_KEY} AND sampled_at IS NOT NULL
    GROUP BY participant, recording, minute_start"""
