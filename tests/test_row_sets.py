"""Test bitset-based counting against row-wise counting."""

from dataclasses import replace

import numpy as np
from pyspark.sql.functions import col

from gazeloom.models.trees import kernels, settings
from gazeloom.models.trees.bitsets import RowBitsets
from gazeloom.models.trees.forests import FitSpec, predict_held_out
from gazeloom.models.trees.histograms import Histogram
from gazeloom.models.trees.nodes import NodeTable


def test_bitset_split_histograms_and_extremes_match_row_wise_results():
    rng = np.random.default_rng(3)
    bins = rng.integers(256, size=(700, 3), dtype=np.uint8)
    targets = 2 * rng.integers(5, size=700)
    router = (
        NodeTable.roots(np.array([0]))
        .split(np.array([0]), np.array([1]), np.array([9]))
        .router(np.array([1, 2]))
    )
    features = np.array([[1, 0], [2, 1]])
    thresholds = np.array([[4, 255], [0, 100]])
    row_nodes = router.route(bins, np.arange(700), np.repeat(router.starts, 700))
    row_candidates = 2 * row_nodes + np.arange(2)[:, None]
    values = np.take_along_axis(bins, features[row_nodes], axis=1).T

    row_bitsets = RowBitsets(bins, targets)
    ((nodes, node_bitsets),) = row_bitsets.of_nodes(router, router.starts, 2)
    node_candidates = 2 * nodes[:, None] + np.arange(2)
    expected_histogram = Histogram.of(
        row_candidates,
        values > thresholds.take(row_candidates),
        targets,
        classifies=True,
    )
    np.testing.assert_equal(
        row_bitsets.sides(node_candidates, node_bitsets, features, thresholds),
        expected_histogram,
    )
    expected_extremes = kernels.count_extremes(None, row_candidates, values, targets)
    np.testing.assert_equal(
        row_bitsets.extremes(node_candidates, node_bitsets, features), expected_extremes
    )


def test_extra_trees_predictions_match_with_and_without_bitsets(spark, monkeypatch):
    df = spark.range(600).selectExpr(
        "id AS key", "id % 17 AS a", "sin(id) AS b", "id % 17 DIV 3 + id % 2 AS label"
    )
    fit_specs = [FitSpec(["a", "b"], col("key") % 3 == fold) for fold in range(2)]
    # This fit trains on fewer classes than the others.
    fit_specs.append(FitSpec(["a", "b"], col("label") < 2))

    def collect_predictions():
        return sorted(
            predict_held_out(
                df, ["key"], fit_specs, replace(settings.EXTRA_TREES, n_trees=7)
            ).collect()
        )

    bitset_predictions = collect_predictions()
    monkeypatch.setattr(settings, "SHALLOW_DEPTH", 0)
    assert bitset_predictions == collect_predictions()
