"""Grow the subtrees of small nodes locally, in the tasks that receive their shuffled rows.

Deep in a tree, a node's histogram is as large as its rows. A small node's binned rows are therefore shuffled
once instead of once per level, and its whole subtree is grown in one task. Random draws, gains and
tie-breaking work the same way as in the levels above.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gazeloom.models.trees.binning import (
    BIN_BITS,
    N_BINS,
    SHARE_PARTS,
    TARGET_BITS,
    TARGET_PARTS,
    Binning,
)
from gazeloom.models.trees.histograms import Runs, gini_gain, squared_error_gain
from gazeloom.models.trees.nodes import NodeRouter
from gazeloom.models.trees.settings import ForestSettings

# A regressor's sort key packs, from high to low bits: node, bin, amount (the weighted target) and weight.
_WEIGHT_BITS, _AMOUNT_BITS = 4, TARGET_BITS + 3
_BIN_SHIFT = _AMOUNT_BITS + _WEIGHT_BITS
_NODE_SHIFT = BIN_BITS + _BIN_SHIFT
_WEIGHT_MASK = (1 << _WEIGHT_BITS) - 1
_AMOUNT_MASK = (1 << _AMOUNT_BITS) - 1
MAX_ROWS = 1 << (63 - _NODE_SHIFT)

# Minimum node size at which a dense histogram is cheaper than sorting the rows. Each class needs its own bins.
FEWEST_COUNTED_ROWS = 192
MIN_ROWS_PER_CLASS = 8

# For one feature per node: the rows' bins, sorted within each node, and the gain of splitting after each row, or 0.
_SplitCandidates = tuple[np.ndarray, np.ndarray]
# For one feature per node: the weight in each bin and the gain of splitting after it, both indexed by (node, bin).
_BinStats = tuple[np.ndarray, np.ndarray]
# Per node: the highest gain, with its slot and cut. Ties go to the earlier slot, then the lower cut.
_BestSplits = tuple[np.ndarray, np.ndarray, np.ndarray]


class SmallNodes(NamedTuple):
    """A router to the small nodes, with each node's ``tree``, ``number`` and ``bundle`` (its shuffle key)."""

    router: NodeRouter
    tree: np.ndarray
    number: np.ndarray
    bundle: np.ndarray


class Sample(NamedTuple):
    """Training rows, each with a ``node``, a ``row`` index into the bins, a ``target`` and a bootstrap ``weight``."""

    node: np.ndarray
    row: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    def take(self, indices: np.ndarray) -> Sample:
        return Sample(*[values.take(indices) for values in self])


class Subtrees(NamedTuple):
    """A root-to-leaf router, the leaf votes (``ballots``: leaf, target, parts), and the gains by root and feature."""

    router: NodeRouter
    ballots: np.ndarray
    gains: np.ndarray


def grow_subtrees(
    forest: ForestSettings,
    binning: Binning,
    trees: np.ndarray,
    node_id: np.ndarray,
    bins: np.ndarray,
    sample: Sample,
) -> Subtrees:
    """Grow full subtrees from the given nodes of one fit. The sample stays sorted by node and target throughout."""
    sample = sample.take(np.argsort(sample.node << TARGET_BITS | sample.target))
    root = np.arange(len(trees))
    gains = np.zeros((len(trees), bins.shape[1]))
    entries = []
    features = []
    cuts = []
    leaf_votes = []
    n_splits = 0
    n_leaves = 0
    bins = np.pad(
        bins, [(0, 0), (0, (1 << (bins.shape[1] - 1).bit_length()) - bins.shape[1])]
    )
    while len(root):
        # Reorder the bins to match the sample so that reads are sequential. Power-of-two row widths copy fastest.
        bins = bins.take(sample.row, axis=0)
        sample = sample._replace(row=np.arange(len(sample.row)))
        gain, feature, cut = _find_best_splits(
            forest, binning, trees[root], node_id, bins, sample
        )
        is_split = gain > 0
        parents = np.flatnonzero(is_split)
        rank = np.cumsum(is_split) - 1
        leaf_ids = n_leaves + np.arange(len(root)) - rank - 1
        entries.append(np.where(is_split, n_splits + rank, -2 - leaf_ids))
        features.append(feature[parents])
        cuts.append(cut[parents])
        np.add.at(gains.ravel(), root * gains.shape[1] + feature, gain)
        n_splits = n_splits + len(parents)
        n_leaves = n_leaves + len(root) - len(parents)

        is_active = is_split.take(sample.node)
        leaf_votes.append(
            _leaf_votes(
                sample.take(np.flatnonzero(~is_active)), leaf_ids, forest.classifies
            )
        )
        is_right = bins.take(
            sample.row * bins.shape[1] + feature.take(sample.node)
        ) > cut.take(sample.node)
        left = np.flatnonzero(is_active & ~is_right)
        right = np.flatnonzero(is_active & is_right)
        sample = sample._replace(node=rank.take(sample.node)).take(
            np.concatenate([left, right])
        )
        sample.node[len(left) :] += len(parents)
        root = np.tile(root[parents], 2)
        node_id = np.concatenate([2 * node_id[parents], 2 * node_id[parents] + 1])

    children = np.concatenate(
        [entries[0][:0], *[level.reshape(2, -1).T.ravel() for level in entries[1:]]]
    )
    router = NodeRouter(
        trees, entries[0], np.concatenate(features), np.concatenate(cuts), children
    )
    return Subtrees(router, np.concatenate(leaf_votes, axis=1), gains)


def _find_best_splits(
    forest: ForestSettings,
    binning: Binning,
    tree: np.ndarray,
    node_id: np.ndarray,
    bins: np.ndarray,
    sample: Sample,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gain, feature and cut of each node's best split. The gain is 0 for a leaf."""
    gain = np.zeros(len(tree))
    feature = np.zeros(len(tree), np.intp)
    cut = np.zeros(len(tree), np.uint8)
    (starts, sizes), n_features = Runs.of(sample.node), len(binning.columns)
    is_splittable = (sample.target[starts] != sample.target[starts + sizes - 1]) & (
        node_id >> forest.max_depth == 0
    )
    n_slots = forest.features_per_split(n_features)
    is_large = sizes >= FEWEST_COUNTED_ROWS
    if forest.classifies and is_large.any():
        n_classes = np.bincount(
            sample.node[Runs.of(sample.node << TARGET_BITS | sample.target).starts]
        )
        is_large &= sizes >= MIN_ROWS_PER_CLASS * n_classes

    def evaluate_splits(
        nodes: np.ndarray, slots: np.ndarray, use_histogram: bool
    ) -> None:
        """Evaluate one feature group per entry in ``nodes``, keeping each node's first group with a positive gain."""
        rows, runs = _slice_sample(sample, starts[nodes], sizes[nodes])
        offset = rows.row * bins.shape[1]
        columns = (bins.take(offset + slot.repeat(runs.sizes)) for slot in slots.T)
        if use_histogram:
            bin_stats = (
                _gini_bin_stats if forest.classifies else _squared_error_bin_stats
            )(rows, len(nodes), columns)
            best_gain, slot, best_cut = _best_histogram_splits(bin_stats, len(nodes))
        else:
            candidates = (_gini_cuts if forest.classifies else _squared_error_cuts)(
                rows, runs, columns
            )
            best_gain, slot, best_cut = _select_best_candidates(
                list(candidates), runs, rows.node
            )
        chosen = np.flatnonzero(best_gain > 0)
        split = nodes[chosen := chosen[Runs.of(nodes[chosen]).starts]]
        gain[split], feature[split], cut[split] = (
            best_gain[chosen],
            slots[chosen, slot[chosen]],
            best_cut[chosen],
        )

    fallback_groups = (
        np.arange(n_slots, math.ceil(n_features / n_slots) * n_slots).reshape(
            -1, n_slots
        )
        % n_features
    )
    for use_histogram in (False, True):
        if not len(
            nodes := np.flatnonzero(is_splittable & (is_large == use_histogram))
        ):
            continue
        order = forest.feature_order(tree[nodes], node_id[nodes], binning.is_constant)
        evaluate_splits(nodes, order[:, :n_slots], use_histogram)
        # Evaluate all fallback groups in one pass. Features that are constant within a node cannot split it.
        if len(fallback_groups) and (needs_retry := gain[nodes] == 0).any():
            nodes, slots = nodes[needs_retry], order[needs_retry][:, fallback_groups]
            rows, runs = _slice_sample(sample, starts[nodes], sizes[nodes])
            row_bins = bins.take(rows.row, axis=0)
            varies = np.logical_or.reduceat(
                row_bins != row_bins[runs.starts].repeat(runs.sizes, axis=0),
                runs.starts,
            )
            if (
                can_split := varies[np.arange(len(nodes))[:, None, None], slots].any(
                    axis=2
                )
            ).any():
                evaluate_splits(
                    nodes.repeat(can_split.sum(axis=1)), slots[can_split], use_histogram
                )
    return gain, feature, cut


def _slice_sample(
    sample: Sample, starts: np.ndarray, sizes: np.ndarray
) -> tuple[Sample, Runs]:
    """Extract the given row ranges into a new sample with one node per range."""
    runs = Runs(np.cumsum(sizes) - sizes, sizes)
    indices = np.arange(sizes.sum()) + (starts - runs.starts).repeat(sizes)
    return (
        Sample(
            np.arange(len(sizes)).repeat(sizes),
            *[values.take(indices) for values in sample[1:]],
        ),
        runs,
    )


def _select_best_candidates(
    candidates: list[_SplitCandidates], runs: Runs, node: np.ndarray
) -> _BestSplits:
    """Select each node's best split from the sorted candidates.

    A position belongs to the same node in every sort order, so the slots are first compared elementwise.
    """
    max_gains = np.zeros(len(node))
    for _, gain in candidates:
        np.maximum(max_gains, gain, out=max_gains)
    best_gain = np.maximum.reduceat(max_gains, runs.starts)
    gain_to_match = np.where(best_gain > 0, best_gain, np.inf).repeat(runs.sizes)
    packed_split = np.full(len(best_gain), len(candidates) * N_BINS - 1)
    for slot, (bins, gain) in enumerate(candidates):
        matches = np.flatnonzero(gain == gain_to_match)
        cut = (bins.take(matches).astype(np.intp) + bins.take(matches + 1)) >> 1
        np.minimum.at(packed_split, node.take(matches), slot << BIN_BITS | cut)
    return best_gain, packed_split >> BIN_BITS, packed_split & (N_BINS - 1)


def _best_histogram_splits(bin_stats: Iterator[_BinStats], n_nodes: int) -> _BestSplits:
    """Select each node's best split from its histograms. The histogram sums are exact even as floats."""
    best_gain = np.zeros(n_nodes)
    best_slot = np.zeros(n_nodes, np.intp)
    best_cut = np.zeros(n_nodes, np.intp)
    with np.errstate(invalid="ignore"):
        for slot, (weights, gains) in enumerate(bin_stats):
            # A split with an empty side has a NaN gain, and an empty bin repeats the previous bin's gain.
            low = np.fmax(gains, 0, out=gains).argmax(axis=1)
            better = np.flatnonzero(
                (gain := gains[np.arange(n_nodes), low]) > best_gain
            )
            high = (
                (weights[better] > 0) & (np.arange(N_BINS) > low[better, None])
            ).argmax(axis=1)
            best_gain[better], best_slot[better], best_cut[better] = (
                gain[better],
                slot,
                (low[better] + high) >> 1,
            )
    return best_gain, best_slot, best_cut


def _squared_error_bin_stats(
    rows: Sample, n_nodes: int, columns: Iterator[np.ndarray]
) -> Iterator[_BinStats]:
    node_offset = rows.node << BIN_BITS
    stats = (rows.weight.astype(float), (rows.weight * rows.target).astype(float))
    for column in columns:
        weights, sums = _build_histograms(node_offset + column, stats, n_nodes)
        left_weight = weights.cumsum(axis=1)
        left_sum = sums.cumsum(axis=1)
        yield weights, squared_error_gain(
            left_weight, left_weight[:, -1:], left_sum, left_sum[:, -1:]
        )


def _gini_bin_stats(
    rows: Sample, n_nodes: int, columns: Iterator[np.ndarray]
) -> Iterator[_BinStats]:
    starts, sizes = Runs.of(rows.node << TARGET_BITS | rows.target)
    class_id = np.arange(len(sizes)).repeat(sizes)
    node_offset = rows.node << BIN_BITS
    weight = rows.weight.astype(float)
    weight_int32 = rows.weight.astype(np.int32)
    product = weight * np.add.reduceat(weight, starts).repeat(sizes)
    for column in columns:
        # prefix[b] holds each class's cumulative weight below bin b. Bin b increases the squared
        # class weight by weight * (prefix[b] + prefix[b + 1]).
        prefix = np.zeros((N_BINS + 1, len(sizes)), np.int32)
        idx = column.astype(np.intp) * len(sizes) + class_id
        np.add.at(prefix[1:].ravel(), idx, weight_int32)
        _cumsum_bins_in_place(prefix[1:])
        square_deltas = weight * (prefix.take(idx) + prefix[1:].take(idx))
        histograms = _build_histograms(
            node_offset + column, (weight, square_deltas, product), n_nodes
        )
        left_weight, squares, products = (
            histogram.cumsum(axis=1) for histogram in histograms
        )
        yield histograms[0], gini_gain(
            left_weight, left_weight[:, -1:], squares, products, squares[:, -1:]
        )


def _build_histograms(
    flat_idx: np.ndarray, stats: tuple[np.ndarray, ...], n_nodes: int
) -> list[np.ndarray]:
    return [
        np.bincount(flat_idx, values, n_nodes * N_BINS).reshape(-1, N_BINS)
        for values in stats
    ]


def _cumsum_bins_in_place(counts: np.ndarray) -> None:
    """Compute cumulative sums over the bins in place. A two-level scan of whole rows is far faster than ``cumsum``."""
    blocks = counts.reshape(1 << BIN_BITS // 2, -1, counts.shape[1])
    for i in range(1, blocks.shape[1]):
        blocks[:, i] += blocks[:, i - 1]
    for prev_block, block in itertools.pairwise(blocks):
        block += prev_block[-1]


def _squared_error_cuts(
    rows: Sample, runs: Runs, columns: Iterator[np.ndarray]
) -> Iterator[_SplitCandidates]:
    (starts, sizes), weighted_target = runs, rows.weight * rows.target
    total_weight = np.add.reduceat(rows.weight, starts)
    total_sum = np.add.reduceat(weighted_target, starts)
    (node_total, has_next), node_sum = _node_weight_and_has_next(
        total_weight, runs
    ), total_sum.astype(float).repeat(sizes)
    base_keys = rows.node << _NODE_SHIFT | weighted_target << _WEIGHT_BITS | rows.weight
    for column in columns:
        keys, bins = _sorted_by_bin(column, base_keys)
        left_weight = _segmented_cumsum(
            keys & _WEIGHT_MASK, starts, total_weight
        ).astype(float)
        left_sum = _segmented_cumsum(
            keys >> _WEIGHT_BITS & _AMOUNT_MASK, starts, total_sum
        ).astype(float)
        yield _cuts_between_bins(
            bins,
            squared_error_gain(left_weight, node_total, left_sum, node_sum),
            has_next,
        )


def _gini_cuts(
    rows: Sample, runs: Runs, columns: Iterator[np.ndarray]
) -> Iterator[_SplitCandidates]:
    (starts, sizes), classes = runs, Runs.of(rows.node << TARGET_BITS | rows.target)
    total_weight = np.add.reduceat(rows.weight, starts)
    class_weights = np.add.reduceat(rows.weight, classes.starts)
    class_total = class_weights.repeat(classes.sizes)
    squares = np.add.reduceat(rows.weight * class_total, starts)
    (node_total, has_next), node_squares = _node_weight_and_has_next(
        total_weight, runs
    ), squares.repeat(sizes)
    class_id = np.arange(len(class_weights), dtype=np.int32).repeat(classes.sizes)
    class_base_keys = class_id << BIN_BITS + _WEIGHT_BITS | rows.weight.astype(np.int32)
    # These sort keys pack a node, a bin and the row's index within the node.
    node_start = starts.repeat(sizes)
    idx_bits = int(sizes.max() - 1).bit_length()
    key_type = _key_type(len(sizes) << BIN_BITS + idx_bits)
    node_base_keys = (
        rows.node << BIN_BITS + idx_bits | np.arange(len(node_start)) - node_start
    ).astype(key_type)
    for column in columns:
        # Sort by bin within each class to get each row's contribution to the left side's sum of squared class weights.
        class_keys = column.astype(np.int32) << _WEIGHT_BITS | class_base_keys
        class_keys.sort()
        weight = (class_keys & _WEIGHT_MASK).astype(np.int64)
        square_deltas = weight * (
            2 * _segmented_cumsum(weight.copy(), classes.starts, class_weights) - weight
        )
        keys = (class_keys >> _WEIGHT_BITS & (N_BINS - 1)).astype(
            key_type
        ) << idx_bits | node_base_keys
        keys.sort()
        idx = node_start + (keys & (1 << idx_bits) - 1)
        bins = (keys >> idx_bits).astype(np.uint8)
        left_squares = _segmented_cumsum(square_deltas.take(idx), starts, squares)
        products = _segmented_cumsum((weight * class_total).take(idx), starts, squares)
        left_weight = _segmented_cumsum(weight.take(idx), starts, total_weight).astype(
            float
        )
        yield _cuts_between_bins(
            bins,
            gini_gain(left_weight, node_total, left_squares, products, node_squares),
            has_next,
        )


def _key_type(n_keys: int) -> type:
    """Return a 32-bit dtype if the keys fit, since narrower keys sort faster."""
    return np.uint32 if n_keys <= 1 << 32 else np.int64


def _sorted_by_bin(
    column: np.ndarray, base_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = column.astype(np.int64)
    keys <<= _BIN_SHIFT
    keys |= base_keys
    keys.sort()
    return keys, (keys >> _BIN_SHIFT).astype(np.uint8)


def _node_weight_and_has_next(
    total_weight: np.ndarray, runs: Runs
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, its node's total weight and whether another row follows in that node.

    The total is incremented on each node's last row so that the right side of a split never has zero weight.
    """
    node_total = total_weight.astype(float).repeat(runs.sizes)
    has_next = np.ones(runs.sizes.sum(), bool)
    node_total[last := runs.starts + runs.sizes - 1] += 1
    has_next[last] = False
    return node_total, has_next


def _cuts_between_bins(
    bins: np.ndarray, gain: np.ndarray, has_next: np.ndarray
) -> _SplitCandidates:
    gain *= np.append(bins[1:] != bins[:-1], False) & has_next
    return bins, gain


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Overwrite ``values`` with their cumulative sums within each segment, given the segment ``totals``."""
    values[starts[1:]] -= totals[:-1]
    return np.cumsum(values, out=values)


def _leaf_votes(rows: Sample, leaf_ids: np.ndarray, classifies: bool) -> np.ndarray:
    starts, _ = Runs.of(
        rows.node << TARGET_BITS | rows.target if classifies else rows.node
    )
    node = rows.node[starts]
    weight = np.add.reduceat(rows.weight, starts)
    if classifies:
        target = rows.target[starts]
        votes = weight / np.bincount(node, weight)[node] * SHARE_PARTS
    else:
        target = np.zeros_like(node)
        votes = (
            np.add.reduceat(rows.weight * rows.target, starts) / weight * TARGET_PARTS
        )
    return np.stack([leaf_ids[node], target, np.rint(votes).astype(np.int64)])
