"""Bitset-based counting for shallow trees with random thresholds, 64 rows at a time.

These trees all train on the same rows and evaluate a single cut per trial, so each task precomputes which rows are
at or below every possible cut. A node's rows are then a bitset intersection, and its row count is a popcount.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gazeloom.models.trees.binning import BIN_BITS, N_BINS, TARGET_BITS
from gazeloom.models.trees.histograms import TRIAL_SHIFT, Histogram, Runs
from gazeloom.models.trees.nodes import NodeRouter

_WORD_BITS = 64
_WORDS_PER_BATCH = 1 << 16


class RowBitsets:
    """Bitmap index over a task's training rows. Each class occupies its own range of words."""

    def __init__(self, bins: np.ndarray, targets: np.ndarray) -> None:
        order = np.argsort(targets, kind="stable")
        starts, sizes = Runs.of(targets[order])
        n_words = -(-sizes // _WORD_BITS)
        self.classes = targets[order[starts]]
        self.first_words = np.cumsum(n_words) - n_words
        bit_idx = np.arange(len(order)) + np.repeat(
            self.first_words * _WORD_BITS - starts, sizes
        )
        word_idx = bit_idx // _WORD_BITS
        bit_mask = np.uint64(1) << (bit_idx % _WORD_BITS).astype(np.uint64)
        self.up_to = np.zeros((bins.shape[1], N_BINS, n_words.sum()), np.uint64)
        for feature_bitsets, feature_bins in zip(
            self.up_to, bins[order].T.astype(np.intp)
        ):
            np.add.at(
                feature_bitsets.ravel(),
                feature_bins * feature_bitsets.shape[1] + word_idx,
                bit_mask,
            )
        for cut in range(1, N_BINS):
            self.up_to[:, cut] |= self.up_to[:, cut - 1]

    def of_nodes(
        self, router: NodeRouter, starts: np.ndarray, n_nodes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted destination nodes under ``starts`` and their row bitsets, in batches of trees."""
        all_rows = self.up_to[0, -1]
        batch_size = max(
            1, _WORDS_PER_BATCH * len(router.trees) // (len(all_rows) * n_nodes)
        )
        for offset in range(0, len(starts), batch_size):
            frontier = starts[offset : offset + batch_size]
            reached = []
            bitsets = np.tile(all_rows, (len(frontier), 1))
            while len(frontier):
                reached.append((-2 - frontier[frontier < -1], bitsets[frontier < -1]))
                frontier, bitsets = frontier[frontier >= 0], bitsets[frontier >= 0]
                left = (
                    bitsets & self.up_to[router.feature[frontier], router.cut[frontier]]
                )
                frontier = router.ways[np.concatenate([2 * frontier, 2 * frontier + 1])]
                bitsets = np.concatenate([left, bitsets ^ left])
            nodes, bitsets = map(np.concatenate, zip(*reached))
            order = np.argsort(nodes)
            yield nodes[order], bitsets[order]

    def sides(
        self,
        trials: np.ndarray,
        bitsets: np.ndarray,
        features: np.ndarray,
        cuts: np.ndarray,
    ) -> Histogram:
        """Build a histogram of class counts on each side of every trial's cut."""
        left_counts = self._per_class(self.up_to[features, cuts] & bitsets[:, None])
        weights = np.stack(
            [left_counts, self._per_class(bitsets)[:, None] - left_counts], axis=2
        )
        keys = trials[:, :, None, None] << TRIAL_SHIFT | (
            np.arange(2)[:, None] << TARGET_BITS | self.classes
        )
        nonzero_idx = np.flatnonzero(weights > 0)
        return Histogram(
            keys.take(nonzero_idx),
            weights.take(nonzero_idx).astype(np.int64),
            nonzero_idx[:0],
        )

    def extremes(
        self, trials: np.ndarray, bitsets: np.ndarray, features: np.ndarray
    ) -> Histogram:
        """Build a histogram of only each trial's minimum and maximum bin, found by binary search."""
        min_bin = np.zeros_like(trials)
        max_bin = np.zeros_like(trials)
        for step in 1 << np.arange(BIN_BITS)[::-1]:
            below = self.up_to[features, min_bin + step - 1]
            below &= bitsets[:, None]
            min_bin += step * (below.max(axis=2) == 0)
            above = self.up_to[features, max_bin + step - 1]
            np.invert(above, out=above)
            above &= bitsets[:, None]
            max_bin += step * (above.max(axis=2) > 0)
        has_rows = bitsets.max(axis=1) > 0
        return Histogram.of(
            trials[has_rows],
            np.stack([min_bin[has_rows], max_bin[has_rows]]),
            np.int64(0),
            classifies=True,
        )

    def _per_class(self, bitsets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.bitwise_count(bitsets), self.first_words, axis=-1, dtype=np.int32
        )
