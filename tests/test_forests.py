"""Test tree models against a brute-force reference and check invariance to partitioning and batching."""

import functools
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from gazeloom.models.trees import forests, settings
from gazeloom.models.trees.forests import (
    FitSpec,
    compute_feature_importances,
    predict_held_out,
)
from gazeloom.models.trees.settings import ForestSettings
from gazeloom.names import FEATURES, RECORDING
from gazeloom.plans.inputs import load_design_matrix
from gazeloom.runtime import run_concurrently
from tests import brute_force
from tests.compare import approx, to_sorted_pandas
from tests.running import get_query_plan

FEATURE_NAMES = ["strong", "weak", "noise", "flat"]
PARAMETRIZE_LIMITS = pytest.mark.parametrize(
    "limit", [10_000, 90], ids=["two tasks", "five tasks"]
)


class SyntheticDataset:
    """Synthetic data with features on a grid coarser than the histogram bins, so splits are exact."""

    def __init__(self, spark, classifies, n_rows=400):
        rng = np.random.default_rng(1)
        self.x = np.column_stack(
            [rng.integers(40, size=(n_rows, 3)) / 10, np.ones(n_rows)]
        )
        self.y = 100 + 8 * self.x[:, 0] - 3 * self.x[:, 1] + rng.normal(size=n_rows)
        self.y = self.y.round(-1) if classifies else self.y
        self.held_out = np.arange(n_rows) % 4 == 0
        pdf = pd.DataFrame(self.x, columns=FEATURE_NAMES).assign(
            label=self.y, key=range(n_rows), fold=1 - self.held_out
        )
        # Make the columns non-nullable to match the real model input.
        self.rows = spark.createDataFrame(pdf).fillna(0)
        self.training = self.x[~self.held_out], self.y[~self.held_out]

    def predict(self, forest, df=None):
        predictions_df = predict_held_out(
            df or self.rows, ["key"], [FitSpec(FEATURE_NAMES, col("fold") == 0)], forest
        )
        return predictions_df.toPandas().sort_values("key").prediction.to_numpy()

    def relative_error(self, predictions):
        return brute_force.rmse(predictions, self.y[self.held_out]) / self.y.std()


@PARAMETRIZE_LIMITS
@pytest.mark.parametrize("classifies", [True, False], ids=["gini", "squared error"])
def test_tree_matches_brute_force(spark, limit_groups, limit, classifies):
    limit_groups(limit)
    data = SyntheticDataset(spark, classifies)
    reference_tree = brute_force.tree(*data.training, depth=3, classifies=classifies)
    assert data.predict(ForestSettings(classifies, max_depth=3)) == approx(
        [reference_tree(row) for row in data.x[data.held_out]]
    )


def test_forests_on_study_data_are_invariant_to_limits_and_partitioning(
    spark, study, limit_groups, setting
):
    design_df = load_design_matrix(spark, study)
    fit_specs = [FitSpec(FEATURES, expr("pmod(hash(participant), 4) = 0"))]
    presets = (
        settings.EXTRA_TREES,
        settings.FOREST_CLASSIFIER,
        settings.FOREST_REGRESSOR,
    )
    small_forests = [replace(forest, n_trees=4) for forest in presets]

    def collect_predictions(df, forest):
        return to_sorted_pandas(
            predict_held_out(df, RECORDING, fit_specs, forest)
        ).prediction.tolist()

    def run_models(df):
        calls = [
            functools.partial(collect_predictions, df, forest)
            for forest in small_forests
        ]
        calls.append(
            lambda: compute_feature_importances(
                df, RECORDING, FEATURES, small_forests[1]
            )
            .toPandas()
            .importance
        )
        return run_concurrently(spark, calls)

    *expected_predictions, expected_importances = run_models(design_df)
    limit_groups(200)
    setting(forests.NODE_LIMIT_SETTING, 1_600)
    *predictions, importances = run_models(design_df.repartition(7))
    assert predictions == expected_predictions
    assert importances.to_numpy() == approx(expected_importances, tolerance=1e-12)


@PARAMETRIZE_LIMITS
def test_feature_importance_equals_normalized_gini_decrease(spark, limit_groups, limit):
    limit_groups(limit)
    data = SyntheticDataset(spark, classifies=True)

    def enumerate_gains(x, y, depth):
        """Return the per-feature gains for every way of breaking exact ties between splits."""
        if depth == 0 or y.min() == y.max():
            return [np.zeros(len(FEATURE_NAMES))]
        return [
            gain * np.eye(len(FEATURE_NAMES))[feature] + left_gains + right_gains
            for gain, feature, threshold in brute_force.find_best_splits(
                x, y, classifies=True
            )
            for left_gains in enumerate_gains(
                x[x[:, feature] <= threshold], y[x[:, feature] <= threshold], depth - 1
            )
            for right_gains in enumerate_gains(
                x[x[:, feature] > threshold], y[x[:, feature] > threshold], depth - 1
            )
        ]

    result = compute_feature_importances(
        data.rows, ["key"], FEATURE_NAMES, ForestSettings(classifies=True, max_depth=3)
    ).toPandas()
    importances = result.set_index("feature").importance[FEATURE_NAMES].to_numpy()
    assert any(
        importances == approx(gains / gains.sum())
        for gains in enumerate_gains(data.x, data.y, depth=3)
    )


@PARAMETRIZE_LIMITS
@pytest.mark.parametrize(
    "forest",
    [settings.EXTRA_TREES, settings.FOREST_CLASSIFIER, settings.FOREST_REGRESSOR],
    ids=["extra", "classifier", "regressor"],
)
def test_ensembles_have_low_held_out_error(spark, limit_groups, limit, forest):
    limit_groups(limit)
    data = SyntheticDataset(spark, forest.classifies)
    predictions = data.predict(forest)
    assert data.relative_error(predictions) < 0.5
    assert not forest.classifies or set(predictions) <= set(data.training[1])


def test_fully_grown_tree_fits_training_data_exactly(spark):
    data = SyntheticDataset(spark, classifies=True)
    deduplicated_df = data.rows.dropDuplicates(FEATURE_NAMES)
    train_test_df = deduplicated_df.withColumn("fold", lit(1)).unionByName(
        deduplicated_df.withColumn("fold", lit(0))
    )
    feature_sampling_settings = ForestSettings(classifies=True, samples_features=True)
    predictions_df = predict_held_out(
        train_test_df,
        ["key"],
        [FitSpec(FEATURE_NAMES, col("fold") == 0)],
        feature_sampling_settings,
    )
    assert (
        predictions_df.selectExpr("count(*)", "count_if(prediction = label)").first()
        == (deduplicated_df.count(),) * 2
    )


def test_predictions_are_invariant_to_partitioning_batching_and_held_out_labels(
    spark, monkeypatch
):
    data = SyntheticDataset(spark, classifies=False)
    forest = replace(settings.FOREST_REGRESSOR, n_trees=40)
    expected = data.predict(forest)
    monkeypatch.setattr(forests, "MEMBERS_PER_TASK", 5_000)
    masked_labels_df = data.rows.withColumn(
        "label", expr("IF(fold = 0, 0, label)")
    ).repartition(5)
    assert data.predict(forest, masked_labels_df) == approx(expected)
    assert data.predict(replace(forest, seed=51)) != approx(expected)


def test_partitions_respect_row_limit_and_only_histograms_are_shuffled(
    spark, limit_groups, monkeypatch
):
    limit_groups(700)
    select_exprs = [
        "id AS row_id",
        "IF(id % 3 = 0, 0, id) AS key",
        "id % 7 AS a",
        "id % 5 AS b",
        "id % 2 AS label",
    ]
    fit_specs = [FitSpec(["a", "b"], lit(False))]
    forest = ForestSettings(classifies=True, n_trees=50, max_depth=2)
    df = spark.range(3_000).selectExpr(*select_exprs)
    examples_df = forests.prepare_training(df, ["key"], fit_specs, forest).examples
    partition_sizes = [
        size for _, size in examples_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) <= 700

    plans, original_to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda level_df: plans.append(get_query_plan(level_df))
        or original_to_arrow(level_df),
    )
    compute_feature_importances(df, ["key"], ["a", "b"], forest)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join(plans))
    assert [re.findall(r"(\w+)#", columns) for columns in shuffle_inputs] == [
        ["stripe", "keys", "weights", "sums"]
    ] * 3
