"""Executor-side kernels that process partition rows and merged histograms."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gazeloom.models.trees.binning import N_BINS, SHARE_PARTS, TARGET_PARTS, Binning
from gazeloom.models.trees.bitsets import RowBitsets
from gazeloom.models.trees.histograms import Histogram, Runs, packed, unpacked
from gazeloom.models.trees.nodes import NodeRouter
from gazeloom.models.trees.settings import ForestSettings
from gazeloom.models.trees.subtrees import Sample, SmallNodes, Subtrees, grow_subtrees

# A block holds rows from one bundle. ``values`` contains targets for training rows and row IDs for held-out rows.
BLOCK_COLUMN_NAMES = ("bundle", "held_out", "nodes", "values", "weights", "bins")
_MEMBERS_PER_BATCH = 1 << 16
_ENTRIES_PER_BATCH = 1 << 21
# Each class occupies at least one word in every bitset.
_MAX_BITSET_CLASSES = 1 << 10


class Members(NamedTuple):
    """A batch of (row, tree) pairs for one fit: row ``bins``, and each pair's ``row``, destination ``node`` and ``weight``."""

    bins: np.ndarray
    row: np.ndarray
    node: np.ndarray
    weight: np.ndarray


class TreeLevel(NamedTuple):
    """The open nodes sorted by tree, with their router and candidate ``features``.

    ``must_close`` flags nodes that must become leaves, and ``may_retry`` flags those with untried features.
    With random thresholds, ``cuts`` holds the single cut for each trial.
    """

    router: NodeRouter
    features: np.ndarray
    must_close: np.ndarray
    may_retry: np.ndarray
    cuts: np.ndarray | None = None


HistogramFn = Callable[[TreeLevel, np.ndarray, np.ndarray, np.ndarray], Histogram]
FinalizeFn = Callable[[TreeLevel, Histogram], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class ForestKernels:
    """Executor-side operations for a forest's fits. Tree ``t`` of fit ``f`` has ID ``f * n_trees + t``."""

    forest: ForestSettings
    binnings: Mapping[int, Binning]

    def histograms(
        self,
        batches: Iterator[pa.RecordBatch],
        level: TreeLevel,
        histogram_fn: HistogramFn,
    ) -> Iterator[Histogram]:
        """Route training rows to the open nodes and yield partial histograms for each batch of trees."""
        n_slots = level.features.shape[1]
        for fit, rows in self.rows_by_fit(batches, level.router, held_out=False):
            targets = self.binnings[fit].targets(rows["label"].to_numpy())
            slots = np.arange(n_slots)[
                : self.forest.features_per_split(len(self.binnings[fit].columns)), None
            ]
            if (
                self.forest.counts_in_bits
                and len(self.binnings[fit].labels) <= _MAX_BITSET_CLASSES
            ):
                row_bitsets = RowBitsets(
                    self.binnings[fit].bins(_to_matrix(rows["x"])), targets
                )
                yield from self._counted_in_bits(fit, row_bitsets, level, slots.ravel())
                continue
            members = self._members(
                fit, rows, level.router, _MEMBERS_PER_BATCH, self.forest.bootstrap
            )
            for bins, row, node, weight in members:
                if self.forest.bootstrap:
                    sample_idx = np.repeat(np.arange(len(row)), weight)
                    row = row.take(sample_idx)
                    node = node.take(sample_idx)
                trials = node * n_slots + slots
                yield histogram_fn(
                    level,
                    trials,
                    bins.take(row * bins.shape[1] + level.features.take(trials)),
                    targets[row],
                )

    def count_targets(
        self,
        level: TreeLevel,
        trials: np.ndarray,
        bins: np.ndarray,
        targets: np.ndarray,
    ) -> Histogram:
        """Build a target histogram by bin, or by side of the cut if cuts are set."""
        sides_or_bins = bins if level.cuts is None else bins > level.cuts.take(trials)
        return Histogram.of(trials, sides_or_bins, targets, self.forest.classifies)

    def decide(
        self, level: TreeLevel, histogram: Histogram
    ) -> Iterator[pa.RecordBatch]:
        """Yield the best split for each splittable node, breaking ties by lowest slot, and then the leaf votes."""
        n_slots = level.features.shape[1]
        (node, slot), bins = np.divmod(histogram.trials, n_slots), histogram.bins
        cut_idx, gain = histogram.gains()
        is_best = (
            (gain == Runs.of(node[cut_idx]).overall(np.maximum, gain))
            & (gain > 0)
            & ~level.must_close[node[cut_idx]]
        )
        first_per_node = Runs.of(node[cut_idx[is_best]]).starts
        best = cut_idx[is_best][first_per_node]
        gain = gain[is_best][first_per_node]
        cut = (
            (bins[best] + bins[best + 1]) // 2
            if level.cuts is None
            else level.cuts[node[best], slot[best]]
        )
        trial_runs = Runs.of(histogram.trials)
        n_left = trial_runs.so_far(histogram.weights)[best]
        n_total = trial_runs.overall(np.add, histogram.weights)[best]
        yield _build_outcome_batch(
            node[best],
            slot=slot[best],
            cut=cut,
            gain=gain,
            n_low=n_left,
            n_high=n_total - n_left,
        )

        totals = histogram.without_bins((slot == 0) & ~np.isin(node, node[best]))
        unsplit_nodes = totals.trials // n_slots
        node_weight = Runs.of(unsplit_nodes).overall(np.add, totals.weights)
        is_leaf = ~level.may_retry[unsplit_nodes]
        if self.forest.classifies:
            scores = totals.weights / node_weight * SHARE_PARTS
            is_leaf = is_leaf | (totals.weights == node_weight)
        else:
            scores = totals.sums / node_weight * TARGET_PARTS
        yield _build_outcome_batch(
            unsplit_nodes, slot=-1, target=totals.classes, parts=np.rint(scores)
        ).filter(is_leaf)

    def tally(
        self,
        fit: int,
        rows: pa.RecordBatch,
        router: NodeRouter,
        leaf_runs: Runs,
        target: np.ndarray,
        scores: np.ndarray,
    ) -> pa.RecordBatch:
        """Sum the votes of the leaves reached by each of a fit's rows."""
        labels = self.binnings[fit].labels
        totals = np.zeros((rows.num_rows, len(labels)), np.int64)
        max_labels = max(len(binning.labels) for binning in self.binnings.values())
        if (
            self.forest.counts_in_bits
            and len(leaf_runs.sizes) * max_labels <= 4 * _ENTRIES_PER_BATCH
        ):
            # Shallow leaves contain most classes, so add their votes as dense vectors, one tree at a time.
            dense_votes = np.zeros((len(leaf_runs.sizes), max_labels), np.int64)
            dense_votes[
                np.repeat(np.arange(len(dense_votes)), leaf_runs.sizes), target
            ] = scores
            for _, row, leaf, _ in self._members(fit, rows, router, 1, resamples=False):
                totals[
                    slice(None) if len(row) == len(totals) else row
                ] += dense_votes.take(leaf, axis=0)[:, : len(labels)]
        else:
            batch_size = _ENTRIES_PER_BATCH // leaf_runs.sizes.max()
            for _, row, leaf, _ in self._members(
                fit, rows, router, batch_size, resamples=False
            ):
                vote_idx, sizes = _leaf_vote_indices(leaf_runs, leaf)
                np.add.at(
                    totals.ravel(),
                    np.repeat(row * len(labels), sizes) + target[vote_idx],
                    scores[vote_idx],
                )
        row, label_idx = np.nonzero(
            totals if self.forest.classifies else totals[:, :1] >= 0
        )
        return _build_vote_batch(
            fit,
            rows["row_id"].to_numpy()[row],
            labels[label_idx],
            totals[row, label_idx],
        )

    def blocks(
        self, batches: Iterator[pa.RecordBatch], small_nodes: SmallNodes
    ) -> Iterator[pa.RecordBatch]:
        """Yield the training and held-out rows that reach the small nodes, binned and packed by bundle."""
        for batch in _coalesce_batches(batches):
            for held_out in (False, True):
                for fit, rows in self.rows_by_fit(
                    [batch], small_nodes.router, held_out
                ):
                    labels = rows["label"].to_numpy()
                    resamples = self.forest.bootstrap and not held_out
                    values = (
                        rows["row_id"].to_numpy()
                        if held_out
                        else self.binnings[fit].targets(labels)
                    )
                    for members in self._members(
                        fit, rows, small_nodes.router, _MEMBERS_PER_BATCH, resamples
                    ):
                        yield _pack_blocks(
                            members, values, small_nodes.bundle, held_out
                        )

    def subtree_votes(
        self, batches: Iterator[pa.RecordBatch], small_nodes: SmallNodes
    ) -> Iterator[pa.RecordBatch]:
        """Grow each bundle's subtrees and yield leaf votes for its held-out rows, one block at a time."""
        for (
            fit,
            first_node,
            (router, (vote_leaves, target, scores), _),
            blocks,
        ) in self._subtrees(batches, small_nodes):
            leaf_runs = Runs.of(vote_leaves)
            batch_size = _ENTRIES_PER_BATCH // leaf_runs.sizes.max()
            for block in blocks:
                root = unpacked(block["nodes"]) - first_node
                row_id = unpacked(block["values"])
                bins = np.frombuffer(block["bins"], np.uint8).reshape(len(root), -1)
                leaf = router.route(bins, np.arange(len(root)), router.starts[root])
                for start in range(0, len(leaf), batch_size):
                    vote_idx, sizes = _leaf_vote_indices(
                        leaf_runs, leaf[start : start + batch_size]
                    )
                    vote_row_ids = np.repeat(row_id[start : start + batch_size], sizes)
                    yield _build_vote_batch(
                        fit,
                        vote_row_ids,
                        self.binnings[fit].labels[target[vote_idx]],
                        scores[vote_idx],
                    )

    def subtree_gains(
        self, batches: Iterator[pa.RecordBatch], small_nodes: SmallNodes
    ) -> Iterator[pa.RecordBatch]:
        """Grow each bundle's subtrees and yield the gain per subtree and feature."""
        for _, _, (router, _, gains), _ in self._subtrees(batches, small_nodes):
            root, feature = np.nonzero(gains)
            yield pa.record_batch(
                {
                    "tree": router.trees[root],
                    "feature": feature,
                    "gain": gains[root, feature],
                }
            )

    def rows_by_fit(
        self, batches: Iterable[pa.RecordBatch], router: NodeRouter, held_out: bool
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield each fit in the router with its held-out or training rows, in batches of bounded size."""
        for batch in _coalesce_batches(batches):
            held_out_mask = _to_matrix(batch["held_out"])
            for fit in np.unique(router.trees // self.forest.n_trees).tolist():
                rows = batch.filter(held_out_mask[:, fit] == held_out)
                batch_size = (
                    _ENTRIES_PER_BATCH // len(self.binnings[fit].labels)
                    if held_out
                    else 2 * _MEMBERS_PER_BATCH
                )
                yield from (
                    (fit, rows.slice(start, batch_size))
                    for start in range(0, rows.num_rows, batch_size)
                )

    def _counted_in_bits(
        self, fit: int, row_bitsets: RowBitsets, level: TreeLevel, slots: np.ndarray
    ) -> Iterator[Histogram]:
        """Yield histograms of each trial's minimum and maximum bin, or of class counts per side once cuts are set."""
        starts = level.router.starts[level.router.trees // self.forest.n_trees == fit]
        for nodes, node_bitsets in row_bitsets.of_nodes(
            level.router, starts, len(level.features)
        ):
            trials = nodes[:, None] * level.features.shape[1] + slots
            if level.cuts is None:
                histogram = row_bitsets.extremes(
                    trials, node_bitsets, level.features.take(trials)
                )
            else:
                histogram = row_bitsets.sides(
                    trials,
                    node_bitsets,
                    level.features.take(trials),
                    level.cuts.take(trials),
                )
            if len(histogram.keys):
                yield histogram

    def _subtrees(
        self, batches: Iterator[pa.RecordBatch], small_nodes: SmallNodes
    ) -> Iterator[tuple[int, int, Subtrees, Iterable[dict]]]:
        """Yield (fit, first node, subtrees, held-out blocks) per bundle. A bundle's training blocks must come first."""
        blocks = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for bundle_id, bundle_blocks in itertools.groupby(
            blocks, lambda block: block["bundle"]
        ):
            training_blocks, held_out_blocks = [], []
            for block in bundle_blocks:
                if block["held_out"]:
                    held_out_blocks = itertools.chain([block], bundle_blocks)
                    break
                training_blocks.append(block)
            node, target, weight = (
                np.concatenate([unpacked(block[name]) for block in training_blocks])
                for name in ("nodes", "values", "weights")
            )
            bins = np.frombuffer(
                b"".join(block["bins"] for block in training_blocks), np.uint8
            ).reshape(len(node), -1)
            first_node, end_node = np.searchsorted(
                small_nodes.bundle, [bundle_id, bundle_id + 1]
            )
            trees = small_nodes.tree[first_node:end_node]
            node_numbers = small_nodes.number[first_node:end_node]
            fit = trees[0] // self.forest.n_trees
            sample = Sample(node - first_node, np.arange(len(node)), target, weight)
            yield fit, first_node, grow_subtrees(
                self.forest, self.binnings[fit], trees, node_numbers, bins, sample
            ), held_out_blocks

    def _members(
        self,
        fit: int,
        rows: pa.RecordBatch,
        router: NodeRouter,
        batch_size: int,
        resamples: bool,
    ) -> Iterator[Members]:
        """Route rows through a fit's trees, about ``batch_size`` members at a time. Resampling reweights and drops rows."""
        first_tree, end_tree = np.searchsorted(
            router.trees, [fit * self.forest.n_trees, (fit + 1) * self.forest.n_trees]
        )
        bins = self.binnings[fit].bins(_to_matrix(rows["x"]))
        trees_per_batch = max(1, batch_size // rows.num_rows)
        for start in range(first_tree, end_tree, trees_per_batch):
            trees = router.trees[start : min(start + trees_per_batch, end_tree)]
            if resamples:
                sample_counts = self.forest.times_drawn(
                    trees, rows["row_hash"].to_numpy()
                )
            else:
                sample_counts = np.ones((len(trees), rows.num_rows), np.uint8)
            tree = (sample_idx := np.flatnonzero(sample_counts > 0)) // rows.num_rows
            row = sample_idx - tree * rows.num_rows
            node = router.route(bins, row, router.starts[start + tree])
            routed_idx = np.flatnonzero(node >= 0)
            if len(routed_idx):
                yield Members(
                    bins,
                    row[routed_idx],
                    node[routed_idx],
                    sample_counts.take(sample_idx[routed_idx]),
                )


def merged(batches: Iterator[pa.RecordBatch]) -> Histogram:
    """Merge shuffled histograms incrementally to limit the number of buffered entries."""
    histograms, n_unmerged = [], 0
    for batch in batches:
        for values in zip(*batch.select(Histogram._fields).columns):
            key_deltas, weights, sums = (unpacked(value.as_py()) for value in values)
            histograms.append(Histogram(np.cumsum(key_deltas), weights, sums))
            if (
                n_unmerged := n_unmerged + len(histograms[-1].keys)
            ) > _ENTRIES_PER_BATCH + len(histograms[0].keys):
                histograms = [Histogram.merged(histograms)]
                n_unmerged = 0
    return Histogram.merged(histograms)


def count_extremes(
    level: TreeLevel, trials: np.ndarray, bins: np.ndarray, targets: np.ndarray
) -> Histogram:
    """Build a histogram of only each trial's minimum and maximum bin."""
    first_trial = trials.min()
    is_present = np.zeros((trials.max() - first_trial + 1, N_BINS), bool)
    is_present.put((trials - first_trial) * N_BINS + bins, True)
    trial_idx = np.flatnonzero(is_present.any(axis=1))
    bin_bounds = [
        is_present[trial_idx].argmax(axis=1),
        N_BINS - 1 - is_present[trial_idx, ::-1].argmax(axis=1),
    ]
    return Histogram.of(
        trial_idx + first_trial,
        np.array(bin_bounds),
        np.zeros_like(trial_idx),
        classifies=True,
    )


def ranges(level: TreeLevel, histogram: Histogram) -> Iterator[pa.RecordBatch]:
    (starts, sizes), bins = Runs.of(histogram.trials), histogram.bins
    yield pa.record_batch(
        {
            "trial": histogram.trials[starts],
            "low": bins[starts],
            "high": bins[starts + sizes - 1],
        }
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since histogram size barely grows with the row count."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _MEMBERS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _pack_blocks(
    members: Members, values: np.ndarray, node_to_bundle: np.ndarray, held_out: bool
) -> pa.RecordBatch:
    sort_key = members.node - members.node.min()
    order = np.argsort(
        sort_key.astype(np.min_scalar_type(sort_key.max())), kind="stable"
    )
    row, node, weight = (column.take(order) for column in members[1:])
    starts, _ = Runs.of(bundle_ids := node_to_bundle.take(node))
    packed_columns = [
        [packed(chunk) for chunk in np.split(column, starts[1:])]
        for column in (node, values.take(row), weight)
    ]
    bins = [
        chunk.tobytes()
        for chunk in np.split(members.bins.take(row, axis=0), starts[1:])
    ]
    return pa.record_batch(
        [bundle_ids[starts], np.full(len(starts), held_out), *packed_columns, bins],
        BLOCK_COLUMN_NAMES,
    )


def _leaf_vote_indices(
    leaf_runs: Runs, leaf_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated vote indices of the given leaves and the number of votes per leaf."""
    sizes = leaf_runs.sizes[leaf_idx]
    return (
        np.arange(sizes.sum())
        + np.repeat(leaf_runs.starts[leaf_idx] + sizes - np.cumsum(sizes), sizes),
        sizes,
    )


def _build_vote_batch(
    fit: int, row_id: np.ndarray, label: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    fits = np.full(len(row_id), fit, np.int32)
    return pa.record_batch(
        {"fit": fits, "row_id": row_id, "label": label, "parts": scores}
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _build_outcome_batch(
    node: np.ndarray, **columns: np.ndarray | int
) -> pa.RecordBatch:
    dtypes = {
        "node": "i4",
        "slot": "i2",
        "cut": "i2",
        "gain": "f8",
        "target": "i4",
        "parts": "i8",
    }
    dtypes |= {"n_low": "i8", "n_high": "i8"}
    columns["node"] = node
    return pa.record_batch(
        {
            name: np.full(len(node), columns.get(name, 0), dtype)
            for name, dtype in dtypes.items()
        }
    )
