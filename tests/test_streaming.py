"""Test streaming jobs with out-of-order data, duplicates across batches and mid-batch crashes."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gazeloom.cli import main
from gazeloom.features.recordings import features
from gazeloom.models.ridge import train_ridge
from gazeloom.plans import inputs, live_sql
from gazeloom.plans.samples_sql import IS_COMPLETE_SAMPLE
from gazeloom.runtime import checkpoint
from gazeloom.sources.tables import load
from gazeloom.streaming import feed
from gazeloom.streaming.forms import RidgeTrainingJob
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal

# (job class, last table written in each batch, reference SQL for the result)
JOBS = [
    (feed.LivePupils, "quarantine", live_sql.STREAM_CLEAN_PUPIL),
    (feed.LiveTrackingLoss, "minutes", live_sql.STREAM_TRACKING_LOSS),
    (feed.LiveFixations, "edge_runs", live_sql.STREAM_FIXATION_EPISODES),
    (feed.LiveFeatures, "features", live_sql.STREAM_RECORDING_FEATURES),
]


def stop(*_):
    raise RuntimeError("stopped for the test")


@pytest.mark.parametrize(
    ("job_type", "last_table", "sql"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_feed_jobs_match_sql_after_every_batch(
    spark, tmp_path, monkeypatch, job_type, last_table, sql
):
    rows = made_up.make_dirty_feed(random.Random(4))
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    for end in (200, 400, 600):
        pq.write_table(
            made_up.table("gaze_feed", rows[end - 200 : end]),
            input_dir / f"{end}.parquet",
        )
        snapshot_dir = made_up.write_tables(tmp_path, gaze_feed=rows[:end])
        stream_df = spark.readStream.schema(
            load(spark, snapshot_dir, "gaze_feed").schema
        ).parquet(str(input_dir))
        if end == 400:
            failing_job = job_type(spark, job_dir, piece_ids=16)
            monkeypatch.setattr(getattr(failing_job, last_table), "write", stop)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                failing_job.run(stream_df)
        job = job_type(spark, job_dir, piece_ids=16)
        job.run(stream_df)
        assert_matches_sql(job.result(), sql, snapshot_dir)

    job.apply(spark.read.parquet(str(input_dir)), batch_id=3)
    assert_matches_sql(job.result(), sql, snapshot_dir)
    if job_type is feed.LivePupils:
        quarantine_sql = (
            f"SELECT DISTINCT sample_id FROM gaze_feed WHERE NOT ({IS_COMPLETE_SAMPLE})"
        )
        assert_matches_sql(
            job.quarantine.current().select("sample_id"), quarantine_sql, snapshot_dir
        )


def test_cli_runs_feed_job(spark, small_study, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    load(spark, small_study, "gaze_feed").write.parquet(input_dir)
    main(["feed", "tracking-loss", input_dir, job_dir])
    assert_matches_sql(
        feed.LiveTrackingLoss(spark, job_dir).result(),
        live_sql.STREAM_TRACKING_LOSS,
        small_study,
    )


def test_late_samples_split_fixation_and_update_its_start(spark, tmp_path):
    job = feed.LiveFixations(spark, str(tmp_path), piece_ids=4)
    recording_key = {"participant": "P", "recording": "R"}

    def process_batch(batch_id, movements):
        rows = [
            {
                **recording_key,
                "sample_id": sample_id,
                "movement_type": movement,
                "duration": sample_id,
            }
            for sample_id, movement in movements.items()
        ]
        job.apply(spark.createDataFrame(made_up.table("gaze_feed", rows)), batch_id)
        return job.result().drop("participant", "recording")

    assert_rows_equal(
        process_batch(0, dict.fromkeys([3, 4, 6, 20], "Fixation")),
        [(3, 20, 4, 3.0, True)],
    )
    assert_rows_equal(
        process_batch(1, {5: "Saccade", 1: "Fixation"}),
        [(1, 4, 3, 1.0, False), (6, 20, 2, 6.0, True)],
    )
    assert_rows_equal(
        process_batch(2, {-9: "Fixation", 30: None}),
        [(-9, 4, 4, -9.0, False), (6, 20, 2, 6.0, False)],
    )


def test_uses_highest_response_id_regardless_of_arrival_order(
    spark, messy_study, tmp_path
):
    features_df = checkpoint(features(load(spark, messy_study, "gaze_samples")))
    job = RidgeTrainingJob(spark, str(tmp_path), features_df)

    def apply_and_get_intercept(batch_id, response_id, score):
        response = {
            "response_id": response_id,
            "participant": "Ann",
            "score_extended": score,
        }
        job.apply(
            spark.createDataFrame(made_up.table("questionnaire_post", [response])),
            batch_id,
        )
        return [
            row.coefficient
            for row in job.result().where("term = 'intercept'").collect()
        ]

    assert apply_and_get_intercept(0, response_id=5, score=120.0) == [120.0]
    assert apply_and_get_intercept(1, response_id=4, score=99.0) == [120.0]
    assert apply_and_get_intercept(2, response_id=6, score=None) == []


def run_with_crash_and_restart(job_factory, last_table, stream_df, monkeypatch):
    failing_job = job_factory()
    monkeypatch.setattr(getattr(failing_job, last_table), "write", stop)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        failing_job.run(stream_df)
    job = job_factory()
    job.run(stream_df)
    return job


def test_ridge_training_job_recovers_from_mid_batch_crash(
    spark, messy_study, tmp_path, monkeypatch
):
    features_df = checkpoint(features(load(spark, messy_study, "gaze_samples")))
    responses_df = load(spark, messy_study, "questionnaire_post")
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    responses_df.write.parquet(input_dir)
    stream_df = spark.readStream.schema(responses_df.schema).parquet(input_dir)
    job = run_with_crash_and_restart(
        lambda: RidgeTrainingJob(spark, job_dir, features_df),
        "models",
        stream_df,
        monkeypatch,
    )
    expected = [
        (term["term"], term["coefficient"])
        for term in train_ridge(inputs.load_design_matrix(spark, messy_study)).terms()
    ]
    assert_rows_equal(job.result().select("term", "coefficient"), expected)
