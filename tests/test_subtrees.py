"""Test task-local split finding for small nodes against an exhaustive threshold search."""

from dataclasses import replace

import numpy as np
import pytest

from gazeloom.models.trees import settings, subtrees
from gazeloom.models.trees.binning import N_BINS, Binning


def build_sample_subtree(forest, n_rows):
    """Fit a subtree on high-cardinality, low-cardinality and constant features; return (subtree, bins, sample)."""
    rng = np.random.default_rng(n_rows)
    bins = (rng.integers([N_BINS, 4, 1], size=(n_rows, 3)) * [1, 60, 1]).astype(
        np.uint8
    )
    targets = bins[:, 0] // 64 + bins[:, 1] // 60 + rng.integers(3, size=n_rows)
    sample = subtrees.Sample(
        np.zeros(n_rows, int), np.arange(n_rows), targets, rng.integers(1, 10, n_rows)
    )
    binning = Binning(
        range(3), list(map(np.unique, bins.T)), np.unique(targets), forest.classifies
    )
    return (
        subtrees.grow_subtrees(
            forest, binning, np.array([0]), np.array([1]), bins, sample
        ),
        bins,
        sample,
    )


@pytest.mark.parametrize("n_rows", [40, 900])
@pytest.mark.parametrize(
    "kind",
    [settings.TREE_CLASSIFIER, settings.TREE_REGRESSOR],
    ids=["gini", "squared error"],
)
def test_node_selects_split_with_highest_gain(kind, n_rows):
    (router, _, gains), bins, (_, _, targets, weights) = build_sample_subtree(
        replace(kind, max_depth=1), n_rows
    )

    def compute_purity(mask):
        sums = (
            np.bincount(targets[mask], weights[mask])
            if kind.classifies
            else targets[mask] @ weights[mask]
        )
        return np.sum(sums**2) / weights[mask].sum()

    def compute_gain(left_mask):
        return (
            compute_purity(left_mask)
            + compute_purity(~left_mask)
            - compute_purity(slice(None))
        )

    best_gain = max(
        compute_gain(column <= threshold)
        for column in bins.T
        for threshold in np.unique(column)[:-1]
    )
    assert [
        gains.sum(),
        compute_gain(bins[:, router.feature[0]] <= router.cut[0]),
    ] == pytest.approx([best_gain, best_gain], rel=1e-9)


def test_large_regression_nodes_skip_sorting_and_match_sort_based_splits(monkeypatch):
    max_node_sizes = []
    original_fn = subtrees._squared_error_cuts

    def record_max_node_size(rows, *args):
        max_node_sizes.append(np.bincount(rows.node).max())
        return original_fn(rows, *args)

    monkeypatch.setattr(subtrees, "_squared_error_cuts", record_max_node_size)
    histogram_subtree, _, _ = build_sample_subtree(settings.TREE_REGRESSOR, 3_000)
    assert max(max_node_sizes) < N_BINS
    monkeypatch.setattr(subtrees, "FEWEST_COUNTED_ROWS", subtrees.MAX_ROWS)
    np.testing.assert_equal(
        histogram_subtree, build_sample_subtree(settings.TREE_REGRESSOR, 3_000)[0]
    )


def test_large_classifier_nodes_skip_sorting_and_match_sort_based_splits(monkeypatch):
    max_node_sizes = []
    original_fn = subtrees._gini_cuts

    def record_max_node_size(rows, runs, columns):
        max_node_sizes.append(runs.sizes.max())
        return original_fn(rows, runs, columns)

    monkeypatch.setattr(subtrees, "_gini_cuts", record_max_node_size)
    histogram_subtree, _, _ = build_sample_subtree(settings.FOREST_CLASSIFIER, 3_000)
    assert max(max_node_sizes) < N_BINS
    monkeypatch.setattr(subtrees, "FEWEST_COUNTED_ROWS", subtrees.MAX_ROWS)
    np.testing.assert_equal(
        histogram_subtree, build_sample_subtree(settings.FOREST_CLASSIFIER, 3_000)[0]
    )


def test_zero_gain_nodes_evaluate_remaining_features_in_one_pass(monkeypatch):
    calls, original_fn = [], subtrees._gini_cuts
    monkeypatch.setattr(
        subtrees, "_gini_cuts", lambda *args: calls.append(1) or original_fn(*args)
    )
    # Each of the 60 root nodes has two rows that differ in class and in two of the 15 features.
    forest = settings.FOREST_CLASSIFIER
    tree_ids = np.arange(60)
    row_ids = np.arange(120)
    bins = np.zeros((120, 15), np.uint8)
    binning = Binning(range(15), [np.arange(2)] * 15, np.arange(2), True)
    bins[1::2, [4, 11]] = 1
    sample = subtrees.Sample(row_ids // 2, row_ids, row_ids % 2, np.ones_like(row_ids))
    router = subtrees.grow_subtrees(
        forest, binning, tree_ids, np.ones_like(tree_ids), bins, sample
    ).router
    feature_orders = forest.feature_order(
        tree_ids, np.ones_like(tree_ids), binning.is_constant
    )
    assert router.feature[router.starts].tolist() == [
        order[np.isin(order, [4, 11])][0] for order in feature_orders
    ]
    assert len(calls) == 2


def test_classifiers_use_uint32_sort_keys_when_in_range(monkeypatch):
    key_dtypes = set()
    original_fn = subtrees._key_type
    monkeypatch.setattr(
        subtrees,
        "_key_type",
        lambda n_keys: key_dtypes.add(original_fn(n_keys)) or original_fn(n_keys),
    )
    uint32_subtree, _, _ = build_sample_subtree(settings.FOREST_CLASSIFIER, 3_000)
    assert (key_dtypes, original_fn(2**32), original_fn(2**32 + 1)) == (
        {np.uint32},
        np.uint32,
        np.int64,
    )
    monkeypatch.setattr(subtrees, "_key_type", lambda n_keys: np.int64)
    np.testing.assert_equal(
        uint32_subtree, build_sample_subtree(settings.FOREST_CLASSIFIER, 3_000)[0]
    )
