"""Train multiple forests on the same rows at once to compute predictions or feature importances."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from gazeloom.models.trees.binning import N_BINS, binnings
from gazeloom.models.trees.histograms import MAX_TRIALS
from gazeloom.models.trees.kernels import TARGET_PARTS, ForestKernels, TreeLevel
from gazeloom.models.trees.nodes import NodeTable
from gazeloom.models.trees.passes import VOTE_SCHEMA, ForestPasses
from gazeloom.models.trees.settings import ForestSettings
from gazeloom.models.trees.subtrees import MAX_ROWS, SmallNodes
from gazeloom.runtime import (
    checkpoint,
    get_group_limit,
    create_empty_df,
    create_small_df,
    repartition_by_keys,
)

NODE_LIMIT_SETTING = "spark.gazeloom.maxTreeNodes"
DEFAULT_NODE_LIMIT = 8_000_000
MEMBERS_PER_TASK = 100_000
# Deep trees are trained in batches (waves) to limit how many shuffle files exist at once. A member is a (row, tree) pair.
WAVE_MEMBERS_PER_CORE = 4_000_000
FEWEST_TREES_PER_WAVE = 20
MEMBERS_PER_BUNDLE = 50_000


@dataclass(frozen=True)
class FitSpec:
    """Specification of one forest: its features and the rows to hold out from training for prediction.

    Fits that use the same ``held_out`` Column object share their bins.
    """

    features: Sequence[str]
    held_out: Column


def predict_held_out(
    rows: DataFrame,
    keys: Sequence[str],
    fits: Sequence[FitSpec],
    settings: ForestSettings,
) -> DataFrame:
    """Return each fit's held-out rows with added ``fit`` (index into ``fits``) and ``prediction`` columns.

    Classifiers predict the class with the highest mean leaf probability, breaking ties by lowest label.
    Regressors predict the mean over all trees. Random sampling depends on ``keys``, not on row order.
    """
    indexed_df = checkpoint(rows.withColumn("row_id", monotonically_increasing_id()))
    passes = prepare_training(indexed_df, keys, fits, settings)
    vote_dfs = [df for state in _grow_trees(passes) for df in state.votes()]
    all_votes_df = functools.reduce(
        DataFrame.union, vote_dfs, create_empty_df(rows.sparkSession, VOTE_SCHEMA)
    )
    # Each row has one vote per fit, tree batch and label. Partitioning by row lets the sum and argmax share one shuffle.
    totals_df = (
        repartition_by_keys(all_votes_df, ["row_id"], all_votes_df.count())
        .groupBy("fit", "row_id", "label")
        .sum("parts")
    )
    vote_sum = col("sum(parts)")
    if settings.classifies:
        top_label = max_by("label", struct(vote_sum, -col("label")))
        predictions_df = totals_df.groupBy("fit", "row_id").agg(
            top_label.alias("prediction")
        )
    else:
        scales = [
            {
                "fit": fit,
                "per_part": binning.step / TARGET_PARTS,
                "highest": binning.labels[-1],
            }
            for fit, binning in passes.kernels.binnings.items()
        ]
        scales = broadcast(
            create_small_df(
                rows.sparkSession, scales, "fit int, per_part double, highest double"
            )
        )
        mean = least(
            col("label") + vote_sum / settings.n_trees * col("per_part"), "highest"
        )
        predictions_df = totals_df.join(scales, "fit").select(
            "fit", "row_id", mean.alias("prediction")
        )
    return indexed_df.join(predictions_df, "row_id").drop("row_id")


def compute_feature_importances(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Return the mean and standard deviation across trees of each feature's normalized impurity decrease.

    Trees with no splits are excluded. If no tree has a split, all values are 0.
    """
    gains = np.zeros((settings.n_trees, len(features)))
    for state in _grow_trees(
        prepare_training(
            rows.withColumn("row_id", lit(0)),
            keys,
            [FitSpec(features, lit(False))],
            settings,
        )
    ):
        for tree, feature, gain in state.all_gains():
            np.add.at(gains, (tree, feature), gain)
    gains = gains[gains.any(axis=1)]
    importances = (
        gains / gains.sum(axis=1, keepdims=True)
        if len(gains)
        else np.zeros((1, len(features)))
    )
    records = [
        {
            "feature": name,
            "importance": importance.mean(),
            "importance_std": importance.std(),
        }
        for name, importance in zip(features, importances.T)
    ]
    return create_small_df(
        rows.sparkSession,
        records,
        "feature string, importance double, importance_std double",
    )


def prepare_training(
    rows: DataFrame,
    keys: Sequence[str],
    fits: Sequence[FitSpec],
    settings: ForestSettings,
) -> ForestPasses:
    """Repartition the rows without replicating them, and compute the bins for each fit."""
    spark, n_rows = rows.sparkSession, rows.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        n_rows * len(fits) * settings.n_trees // MEMBERS_PER_TASK,
    )
    n_partitions = max(2, parallelism, math.ceil(n_rows / get_group_limit(spark)))
    feature_names = list(dict.fromkeys(name for fit in fits for name in fit.features))
    examples_df = rows.select(
        "row_id",
        xxhash64(*keys).alias("row_hash"),
        col("label").cast("double"),
        array(*feature_names).cast("array<double>").alias("x"),
        array(*[fit.held_out for fit in fits]).alias("held_out"),
    )
    examples_df = checkpoint(examples_df.repartition(n_partitions))
    feature_idx = [[feature_names.index(name) for name in fit.features] for fit in fits]
    bin_source_fits = [
        [other.held_out is fit.held_out for other in fits].index(True) for fit in fits
    ]
    kernels = ForestKernels(
        settings,
        binnings(
            examples_df, feature_idx, settings.classifies, n_rows, bin_source_fits
        ),
    )
    return ForestPasses(examples_df, kernels, n_partitions, n_rows)


@dataclass
class _GrowthState:
    """Training state for part of a forest: ``open`` nodes sorted by tree, and how many features each has ``tried``.

    ``ballots`` (leaf, target, parts) and ``gains`` (tree, feature, gain) accumulate each level's leaf votes and
    split gains. ``small`` (node, row count) lists the nodes whose subtrees will be grown locally within tasks.
    """

    passes: ForestPasses
    nodes: NodeTable
    open: np.ndarray
    tried: np.ndarray
    ballots: list[np.ndarray] = field(default_factory=list)
    gains: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    small: list[np.ndarray] = field(default_factory=list)

    @property
    def size(self) -> int:
        return len(self.nodes.tree) + sum(
            leaf_votes.shape[1] for leaf_votes in self.ballots
        )

    def deepen(self) -> None:
        """Split each open node, make it a leaf, or leave it open to retry with other features."""
        level, n_tried = self._level()
        outcomes = self.passes.outcomes(level)
        node, slot, cut, gain, target, scores, *child_sizes = (
            column.to_numpy() for column in outcomes.columns
        )
        if (is_leaf := slot < 0).any():
            self.ballots.append(np.stack([self.open[node], target, scores])[:, is_leaf])

        parents = self.open[node[~is_leaf]]
        feature = level.features[node, slot][~is_leaf]
        self.gains.append((self.nodes.tree[parents], feature, gain[~is_leaf]))
        children = len(self.nodes.tree) + np.arange(2 * len(parents))
        self.nodes = self.nodes.split(parents, feature, cut[~is_leaf])
        sizes = np.stack(child_sizes, axis=1)[~is_leaf].ravel()
        if (
            self.passes.kernels.forest.finishes_in_tasks
            and (is_small := sizes <= self._most_small_rows).any()
        ):
            self.small.append(np.stack([children, sizes])[:, is_small])
            children = children[~is_small]
        next_open = np.concatenate([np.delete(self.open, node), children])
        next_tried = np.concatenate([np.delete(n_tried, node), np.zeros_like(children)])
        order = np.argsort(self.nodes.tree[next_open], kind="stable")
        self.open, self.tried = next_open[order], next_tried[order]

    def votes(self) -> Iterator[DataFrame]:
        """Yield the votes from the current leaves and from the small nodes' subtrees."""
        if self.ballots:
            leaf_votes = np.concatenate(self.ballots, axis=1)
            is_leaf_start = np.append(True, leaf_votes[0, 1:] != leaf_votes[0, :-1])
            yield self.passes.votes(
                self.nodes.router(leaf_votes[0, is_leaf_start]),
                leaf_votes[0],
                leaf_votes[1:],
            )
        if self.small:
            yield self.passes.subtree_votes(*self._bundled())

    def all_gains(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the gains from the current splits and from the small nodes' subtrees."""
        yield from self.gains
        if self.small:
            yield tuple(
                column.to_numpy()
                for column in self.passes.subtree_gains(*self._bundled()).columns
            )

    def parts(self, max_open: int) -> Iterator[_GrowthState]:
        """Yield a state for each chunk of open nodes, containing only those nodes and their ancestors."""
        for start in range(0, len(self.open), max_open):
            chunk = slice(start, start + max_open)
            yield _GrowthState(
                self.passes, *self.nodes.leading_to(self.open[chunk]), self.tried[chunk]
            )

    @property
    def _most_small_rows(self) -> int:
        return min(
            get_group_limit(self.passes.examples.sparkSession),
            MAX_ROWS,
            self.passes.n_rows // 2,
        )

    def _bundled(self) -> tuple[SmallNodes, int]:
        """Pack small nodes into single-fit bundles within the group limit; return them with the total member count."""
        small_nodes = np.concatenate(self.small, axis=1)
        node_idx, sizes = small_nodes[
            :, np.argsort(self.nodes.tree[small_nodes[0]], kind="stable")
        ]
        tree = self.nodes.tree[node_idx]
        max_members = min(
            MEMBERS_PER_BUNDLE, get_group_limit(self.passes.examples.sparkSession)
        )
        is_bundle_start = (
            np.diff(tree // self.passes.kernels.forest.n_trees, prepend=-1) > 0
        )
        bundle_size = 0
        for i, size in enumerate(sizes.tolist()):
            is_bundle_start[i] |= bundle_size + size > max_members
            bundle_size = size if is_bundle_start[i] else bundle_size + size
        bundle_ids = np.cumsum(is_bundle_start, dtype=np.int32) - 1
        return SmallNodes(
            self.nodes.router(node_idx), tree, self.nodes.number[node_idx], bundle_ids
        ), int(sizes.sum())

    def _level(self) -> tuple[TreeLevel, np.ndarray]:
        """Return the next trials for the open nodes and each node's updated count of tried features."""
        settings = self.passes.kernels.forest
        tree = self.nodes.tree[self.open]
        node_number = self.nodes.number[self.open]
        fits = tree // settings.n_trees
        must_close = node_number >> settings.max_depth > 0
        feature_counts = {
            fit: len(self.passes.kernels.binnings[fit].columns)
            for fit in np.unique(fits)
        }
        n_slots = (
            1
            if must_close.all()
            else settings.features_per_split(max(feature_counts.values()))
        )
        features = np.zeros((len(tree), n_slots), np.int16)
        n_tried = self.tried.copy()
        may_retry = ~must_close
        for fit, n_features in feature_counts.items():
            fit_slice = slice(*np.searchsorted(fits, [fit, fit + 1]))
            order = settings.feature_order(
                tree[fit_slice],
                node_number[fit_slice],
                self.passes.kernels.binnings[fit].is_constant,
            )
            features[fit_slice] = np.take_along_axis(
                order,
                (self.tried[fit_slice, None] + np.arange(n_slots)) % n_features,
                axis=1,
            )
            n_tried[fit_slice] += settings.features_per_split(n_features)
            may_retry[fit_slice] &= n_tried[fit_slice] < n_features

        level = TreeLevel(self.nodes.router(self.open), features, must_close, may_retry)
        if must_close.all():
            # A cut above every bin reduces the histograms to the totals needed for leaves.
            level = level._replace(cuts=np.full(features.shape, N_BINS - 1, np.uint8))
        elif settings.random_thresholds:
            draws = settings.draws(tree, node_number, -1 - features)
            level = level._replace(cuts=self.passes.random_cuts(level, fits, draws))
        return level, n_tried


def _grow_trees(passes: ForestPasses) -> Iterator[_GrowthState]:
    """Grow all trees in bounded chunks, yielding each chunk's state before discarding it.

    Even the upper levels of a deep tree scale with the training data, so when a chunk reaches the node limit, its
    open nodes are split into groups processed sequentially. This bounds broadcast size without changing the trees.
    """
    n_trees = passes.kernels.forest.n_trees
    node_limit = int(
        passes.examples.sparkSession.conf.get(
            NODE_LIMIT_SETTING, str(DEFAULT_NODE_LIMIT)
        )
    )
    max_features = max(
        (len(binning.columns) for binning in passes.kernels.binnings.values()),
        default=1,
    )
    # A node that becomes a leaf returns one vote per label to the driver.
    max_labels = max(
        (len(binning.labels) for binning in passes.kernels.binnings.values()), default=1
    )
    max_open = max(
        1, min(node_limit // max(8, 3 * max_labels), MAX_TRIALS // max_features)
    )
    trees = np.array(
        [
            fit * n_trees + tree
            for fit in passes.kernels.binnings
            for tree in range(n_trees)
        ],
        int,
    )
    initial_state = _GrowthState(
        passes, NodeTable.roots(trees), np.arange(len(trees)), np.zeros_like(trees)
    )
    pending = list(
        initial_state.parts(min(max_open, _trees_per_batch(passes, len(trees))))
    )
    while pending:
        state = pending.pop()
        state.deepen()
        while 0 < len(state.open) <= max_open and state.size < node_limit:
            state.deepen()
        yield state
        pending += state.parts(max_open)


def _trees_per_batch(passes: ForestPasses, n_trees: int) -> int:
    """Return the number of trees to grow at once across all fits, keeping batches evenly sized."""
    if not n_trees or not passes.kernels.forest.finishes_in_tasks:
        return max(n_trees, 1)
    n_members = (
        WAVE_MEMBERS_PER_CORE
        * passes.examples.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(
        n_trees
        / math.ceil(n_trees / max(FEWEST_TREES_PER_WAVE, n_members // passes.n_rows))
    )
