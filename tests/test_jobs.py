"""Test batch job output and crash recovery end to end."""

import datetime
from pathlib import Path

import pytest

from gazeloom.cli import main
from gazeloom.jobs.refresh import FeatureRefresh
from gazeloom.plans.live_sql import REFRESH_RECORDING_FEATURES
from gazeloom.plans.samples_sql import COHORT_LABELS
from gazeloom.runtime import get_shared_folder
from gazeloom.sources.store import read_latest_version
from gazeloom.sources.tables import load
from tests import made_up
from tests.compare import assert_matches_sql


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def test_cli_lists_and_runs_queries(spark, small_study, tmp_path, capsys):
    main(["list"])
    assert "recording_features" in capsys.readouterr().out
    main(["query", "cohort_labels", small_study, "--output-dir", str(tmp_path)])
    assert_matches_sql(
        read_latest_version(spark, str(tmp_path), "cohort_labels"),
        COHORT_LABELS,
        small_study,
    )


def test_monthly_refresh_recovers_from_crashes_and_is_idempotent(
    spark, messy_study, tmp_path, monkeypatch
):
    samples_df = load(spark, messy_study, "gaze_samples")
    months = [
        datetime.date(2023, 11, 1),
        datetime.date(2023, 12, 1),
        datetime.date(2024, 1, 1),
    ]
    for month in months:
        failing_job = FeatureRefresh(samples_df, str(tmp_path))
        monkeypatch.setattr(failing_job.features, "write", stop)
        with pytest.raises(SimulatedCrash):
            failing_job.apply(month)
        job = FeatureRefresh(samples_df, str(tmp_path))
        job.apply(month)
        samples_to_date_sql = f"SELECT * FROM main.gaze_samples WHERE exported_at < DATE '{month}' + INTERVAL 1 MONTH"
        features_df = job.catch_up(before=month + datetime.timedelta(days=1))
        assert_matches_sql(
            features_df,
            f"WITH gaze_samples AS ({samples_to_date_sql}) {REFRESH_RECORDING_FEATURES}",
            messy_study,
        )
    assert job.finished_months() == months
    assert (
        FeatureRefresh(samples_df, str(tmp_path / "unused")).result().dtypes
        == job.result().dtypes
    )
    with pytest.raises(ValueError, match="2023-10 cannot follow"):
        job.apply(datetime.date(2023, 10, 1))


def test_refresh_includes_late_arriving_rows_for_processed_month(spark, tmp_path):
    def make_sample(file_name, row_number, recording, month_day):
        sample = {
            "participant": "P",
            "recording": recording,
            "pupil_right": f"{row_number},0",
            "pupil_left": "3,0",
        }
        return {
            **sample,
            "file_name": file_name,
            "row_in_file": row_number,
            "exported_at": datetime.datetime(2024, *month_day),
        }

    rows = [
        make_sample("b.csv", 1, "R1", (3, 2)),
        make_sample("b.csv", 5, "R1", (4, 1)),
    ]
    for late_rows in (
        [],
        [
            make_sample("a.csv", 1, "R2", (3, 20)),
            make_sample("b.csv", 2, "R1", (3, 21)),
        ],
    ):
        data_dir = made_up.write_tables(
            tmp_path, gaze_samples=(rows := rows + late_rows)
        )
        job = FeatureRefresh(
            load(spark, data_dir, "gaze_samples"), str(tmp_path / "job")
        )
        assert_matches_sql(job.catch_up(), REFRESH_RECORDING_FEATURES, data_dir)
    job.catch_up()
    assert job.features.next_version() == 3
