"""Test that forest training bounds driver results, shuffle size and disk usage without changing the trees."""

import re
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr
from gazeloom.models.trees import forests, settings
from gazeloom.models.trees.forests import (
    FitSpec,
    compute_feature_importances,
    predict_held_out,
)
from gazeloom.models.trees.passes import ForestPasses
from gazeloom.runtime import TASK_ROWS_SETTING
from tests.compare import approx
from tests.running import get_query_plan

FEATURE_NAMES = ["a", "b", "c", "coarse", "flat"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data with noisy labels, which produce deep trees."""
    rng = np.random.default_rng(2)
    x = np.column_stack(
        [rng.normal(size=(900, 3)), rng.integers(2, size=900), np.ones(900)]
    )
    label = np.rint(3 * x[:, 0] + 2 * rng.normal(size=900))
    return spark.createDataFrame(
        pd.DataFrame(x, columns=FEATURE_NAMES).assign(label=label, key=range(900))
    ).fillna(0)


def collect_predictions(df, config):
    fits = [
        FitSpec(FEATURE_NAMES, expr("key % 3 = 0")),
        FitSpec(FEATURE_NAMES[:2], expr("key % 3 = 1")),
    ]
    return sorted(
        predict_held_out(df, ["key"], fits, config)
        .select("fit", "key", "prediction")
        .collect()
    )


def spy_on_calls(monkeypatch, method_name):
    """Patch a ``ForestPasses`` method and return a list that records each call's arguments and result."""
    calls = []
    original = getattr(ForestPasses, method_name)

    def record_call(passes, *args):
        calls.append((*args, original(passes, *args)))
        return calls[-1][-1]

    monkeypatch.setattr(ForestPasses, method_name, record_call)
    return calls


def test_driver_collects_only_top_levels_of_deep_trees(rows, monkeypatch):
    outcome_calls = spy_on_calls(monkeypatch, "outcomes")
    compute_feature_importances(
        rows, ["key"], FEATURE_NAMES, replace(settings.FOREST_CLASSIFIER, n_trees=5)
    )
    assert sum(outcomes.num_rows for _, outcomes in outcome_calls) < 5 * 30


@pytest.mark.parametrize(
    "kind",
    [settings.FOREST_CLASSIFIER, settings.FOREST_REGRESSOR],
    ids=["gini", "squared error"],
)
def test_task_local_subtrees_match_histogram_based_subtrees(rows, monkeypatch, kind):
    config = replace(kind, n_trees=3, max_depth=9)
    subtree_calls = spy_on_calls(monkeypatch, "subtree_votes")
    predictions = collect_predictions(rows, config)
    importances = (
        compute_feature_importances(rows, ["key"], FEATURE_NAMES, config)
        .toPandas()
        .importance
    )
    assert subtree_calls
    monkeypatch.setattr(forests, "MAX_ROWS", 0)
    assert predictions == collect_predictions(rows, config)
    assert importances.to_numpy() == approx(
        compute_feature_importances(rows, ["key"], FEATURE_NAMES, config)
        .toPandas()
        .importance,
        tolerance=1e-12,
    )


def test_tree_batching_bounds_shuffles_without_changing_predictions(rows, monkeypatch):
    config = replace(settings.FOREST_REGRESSOR, n_trees=3)
    expected = collect_predictions(rows, config)
    monkeypatch.setattr(forests, "WAVE_MEMBERS_PER_CORE", 1)
    monkeypatch.setattr(forests, "FEWEST_TREES_PER_WAVE", 2)
    subtree_calls = spy_on_calls(monkeypatch, "subtree_votes")
    assert collect_predictions(rows, config) == expected
    assert [len(small_nodes.router.trees) for small_nodes, _, _ in subtree_calls] == [
        2,
        2,
        2,
    ]


def test_training_passes_clean_up_shuffle_files(spark, rows):
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    config = replace(settings.FOREST_REGRESSOR, n_trees=3)
    fits = [FitSpec(FEATURE_NAMES, expr("key % 3 = 0"))]
    passes = forests.prepare_training(
        rows.withColumn("row_id", col("key")), ["key"], fits, config
    )
    existing_files = list_shuffle_files()
    assert [votes for batch in forests._grow_trees(passes) for votes in batch.votes()]
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def test_shallow_leaf_votes_count_towards_node_limit(rows, monkeypatch, setting):
    setting(forests.NODE_LIMIT_SETTING, 800)
    outcome_calls = spy_on_calls(monkeypatch, "outcomes")
    collect_predictions(rows, replace(settings.EXTRA_TREES, n_trees=15, max_depth=0))
    assert max(outcomes.num_rows for _, outcomes in outcome_calls) <= 800 // 3


def test_vote_aggregation_uses_single_shuffle_sized_by_vote_count(spark, rows, setting):
    setting(TASK_ROWS_SETTING, 10)
    stump = replace(settings.TREE_CLASSIFIER, max_depth=0)
    binary_label_df = rows.withColumn("label", col("key") % 2)
    plan = get_query_plan(
        predict_held_out(
            binary_label_df,
            ["key"],
            [FitSpec(FEATURE_NAMES, expr("key % 3 = 0"))],
            stump,
        )
    )
    assert re.search(
        rf"hashpartitioning\(row_id#\w+, {max(60, spark.sparkContext.defaultParallelism)}\)",
        plan,
    )
    assert "hashpartitioning(fit" not in plan
