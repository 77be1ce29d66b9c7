"""Tests that shuffle partition counts scale with input size, regardless of the session's partition setting."""

import re

import pytest

from gazeloom.features import fixations, movements, order, recordings
from gazeloom.features.comparisons import compare_feature_variants
from gazeloom.names import FEATURES
from gazeloom.operators.pieces import SequenceLayout, get_chunk_last_rows
from gazeloom.operators.timeline import number_rows
from gazeloom.runtime import TASK_ROWS_SETTING
from tests.running import get_query_plan


@pytest.mark.parametrize(
    "operator",
    [
        movements.count_transitions,
        fixations.episodes,
        fixations.episode_exits,
        fixations.episode_durations,
        fixations.fixation_statistics,
        recordings.literal_features,
        order.number_samples,
    ],
)
def test_sample_sort_respects_rows_per_task(spark, setting, monkeypatch, operator):
    setting(TASK_ROWS_SETTING, 100)
    # Synthetic samples: 50 files with 26 rows each.
    samples_df = spark.range(1_300).selectExpr(
        "concat('P', id % 5) AS participant",
        "concat('R', id % 2) AS recording",
        "concat(id % 50, '.csv') AS file_name",
        "id DIV 50 AS row_in_file",
        "'3,1' AS pupil_right",
        "'3,2' AS pupil_left",
        "IF(id % 3 = 0, 'Saccade', 'Fixation') AS movement_type",
        "200D AS duration",
    )
    plans = []
    original_checkpoint = type(samples_df).checkpoint
    monkeypatch.setattr(
        type(samples_df),
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_query_plan(operator(samples_df)))
    n_tasks = max(13, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"hashpartitioning\(.*piece_no#\w+, {n_tasks}\), REPARTITION_BY_NUM",
        "".join(plans),
    )


def test_get_chunk_last_rows_does_not_sort_input_splits_for_string_columns(
    spark, monkeypatch
):
    input_df = spark.range(30).selectExpr(
        "id DIV 10 AS piece_no", "id", "concat('t', id) AS text"
    )
    plans = []
    original_checkpoint = type(input_df).checkpoint
    monkeypatch.setattr(
        type(input_df),
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    last_rows_df = get_chunk_last_rows(
        input_df, SequenceLayout((), ("piece_no",), ("id",)), ["text"]
    )
    assert sorted(last_rows_df.collect()) == [
        (0, 9, "t9"),
        (1, 19, "t19"),
        (2, 29, "t29"),
    ]
    assert (
        re.findall(r"^\(\d+\) (Sort|Exchange)\b", plans[0], re.MULTILINE)[0]
        == "Exchange"
    )


def test_sorting_many_short_timelines_respects_rows_per_task(
    spark, setting, limit_groups
):
    setting(TASK_ROWS_SETTING, 100)
    limit_groups(50)
    numbered_df = number_rows(
        spark.range(1_300).selectExpr("id", "id DIV 4 AS key"),
        "number",
        ["id"],
        ["key"],
    )
    assert sorted(numbered_df.collect()) == [
        (row_id, row_id // 4, row_id % 4 + 1) for row_id in range(1_300)
    ]
    assert numbered_df.rdd.getNumPartitions() == max(
        13, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    ("n_tasks", "own_size", "n_splits"),
    [(200, None, 1), (201, None, 4), (201, "32m", 2)],
)
def test_buffered_shuffle_uses_small_input_splits(
    spark, tmp_path, n_tasks, own_size, n_splits
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 1)
    # Each of the 16 small files counts as 4 MB, regardless of the number of cores.
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    if own_size:
        session.conf.set("spark.sql.files.maxPartitionBytes", own_size)
    session.range(n_tasks, numPartitions=16).write.parquet(
        input_path := str(tmp_path / "rows")
    )
    input_df = session.read.parquet(input_path).selectExpr(
        "id AS piece_no", "id", "spark_partition_id() AS split"
    )
    shuffled_rows = (
        SequenceLayout((), ("piece_no",), ("id",)).gather(input_df).collect()
    )
    assert sorted(row.id for row in shuffled_rows) == list(range(n_tasks))
    assert len({row.split for row in shuffled_rows}) == n_splits


def test_wide_timelines_use_more_partitions_than_narrow_timelines(
    spark, setting, limit_groups
):
    setting(TASK_ROWS_SETTING, 100)
    limit_groups(50)
    value_exprs = [f"id + {i} AS figure_{i}" for i in range(22)]
    wide_df = spark.range(1_300).selectExpr("id", "id DIV 4 AS key", *value_exprs)
    numbered_df = number_rows(wide_df, "number", ["id"], ["key"])
    assert sorted(numbered_df.select("id", "number").collect()) == [
        (row_id, row_id % 4 + 1) for row_id in range(1_300)
    ]
    assert numbered_df.rdd.getNumPartitions() == max(
        3 * 13, spark.sparkContext.defaultParallelism
    )


def test_literal_feature_aggregation_respects_rows_per_task(
    spark, setting, limit_groups
):
    setting(TASK_ROWS_SETTING, 20)
    limit_groups(50)
    # Synthetic samples: 60 recordings with two files each. Each has one saccade, in the first row of its second file.
    samples_df = spark.range(240).selectExpr(
        "'P' AS participant",
        "format_string('R%02d', id DIV 4) AS recording",
        "format_string('%03d.csv', id DIV 2) AS file_name",
        "id % 2 AS row_in_file",
        "'3,1' AS pupil_right",
        "'3,2' AS pupil_left",
        "IF(id % 4 = 2, 'Saccade', 'Fixation') AS movement_type",
        "IF(id = 239, 500D, 200D) AS duration",
    )
    features_df = recordings.literal_features(samples_df)
    last_shuffle = re.findall(
        r"hashpartitioning\(.*, (\d+)\), (\w+)", get_query_plan(features_df)
    )[-1]
    assert int(last_shuffle[0]) > 8 and last_shuffle[1] == "REPARTITION_BY_NUM"
    expected = [
        (f"R{recording_idx:02}", 1, 350 if recording_idx == 59 else 200)
        for recording_idx in range(60)
    ]
    assert (
        sorted(
            features_df.select("recording", "saccade_count", "mean_duration").collect()
        )
        == expected
    )


def test_feature_variant_comparison_respects_rows_per_task(spark, setting):
    setting(TASK_ROWS_SETTING, 100)
    key_exprs = ["concat('P', id % 5) AS participant", "concat('R', id) AS recording"]
    features_df, literal_features_df = (
        spark.range(650).selectExpr(
            *key_exprs, *[f"id + {offset} AS {name}" for name in FEATURES]
        )
        for offset in (0, 2)
    )
    comparison_df = compare_feature_variants(features_df, literal_features_df)
    n_tasks = max(13, spark.sparkContext.defaultParallelism)
    assert (
        len(
            re.findall(
                rf"recording#\w+, {n_tasks}\), REPARTITION_BY_NUM",
                get_query_plan(comparison_df),
            )
        )
        == 2
    )
    assert comparison_df.select("n_both", "mean_gap", "max_gap").collect() == [
        (650, 2, 2)
    ] * len(FEATURES)
