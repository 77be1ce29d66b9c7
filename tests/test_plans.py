"""Test query plan properties that determine how the jobs scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from gazeloom import runtime
from gazeloom.features.order import PER_RECORDING, with_chunk_columns, has_recording_key
from gazeloom.features.recordings import feature_steps
from gazeloom.plans import features, movements, samples, scores
from gazeloom.sources.tables import load
from gazeloom.streaming import sample_log
from tests.running import get_query_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_feature_plan_prunes_columns_pushes_filters_and_shuffles_once(
    spark, small_study
):
    chunks_df = PER_RECORDING.gather(
        with_chunk_columns(
            load(spark, small_study, "gaze_samples").where(has_recording_key())
        )
    )
    plan = get_query_plan(feature_steps().summarise(chunks_df, PER_RECORDING))
    assert count_shuffles(plan) == 1
    assert "PushedFilters: [IsNotNull(participant), IsNotNull(recording)]" in plan
    assert not re.search("event_value|gaze_x|sampled_at|Python|SortAggregate", plan)


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (features.recording_features, 1),
        (scores.labelled_features_literal, 1),
        (scores.correlation_matrix, 1),
        (movements.fixation_episodes_literal, 2),
        (samples.pupil_deltas, 2),
    ],
)
def test_gaze_samples_scan_count(spark, small_study, monkeypatch, query, n_scans):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_query_plan(query(spark, small_study)))
    assert "".join(plans).count("gaze_samples.parquet") == n_scans


def test_single_file_recording_is_partitioned_without_skew(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    key_exprs = ["'rig' AS participant", "'run' AS recording", "'rig.csv' AS file_name"]
    chunks_df = PER_RECORDING.gather(
        with_chunk_columns(
            spark.range(2_000_000).selectExpr(*key_exprs, "id AS row_in_file")
        )
    )
    partition_sizes = [
        size for _, size in chunks_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize("limit", [1000, 100])
def test_micro_batch_reads_only_matching_range_of_sample_log(
    spark, tmp_path, limit_groups, limit
):
    limit_groups(limit)
    log = sample_log.SampleLog(spark, str(tmp_path), piece_ids=100)
    for batch_id, (start, end) in enumerate([(-300, 0), (100, 450), (440, 460)]):
        batch_df = spark.range(start, end).selectExpr(
            "id AS sample_id", "'P' AS participant", "'R' AS recording"
        )
        new_samples_df = log.admit(batch_df, batch_id)
    chunks_df = log.whole_pieces(new_samples_df)
    assert (new_samples_df.count(), chunks_df.count()) == (10, 60)
    assert not any("/version=0/" in path for path in chunks_df.inputFiles())
    assert re.search(
        r"PushedFilters: .*Equal(To)?\(piece_no,4\)", get_query_plan(chunks_df)
    )


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert runtime.unique_folder_path(spark, "job").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in runtime.checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_tuned_restores_config_and_preserves_explicit_settings(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.tuned(spark, {explicit_key: "3", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
