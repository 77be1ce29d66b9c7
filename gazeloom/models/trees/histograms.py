"""Sparse target histograms and split gain computation.

A *trial* is one candidate feature for splitting one node. Each histogram key encodes the trial, bin and
class, from most to least significant bits. Regressors use a single class and sum their targets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from gazeloom.models.trees.binning import BIN_BITS, N_BINS, TARGET_BITS

TRIAL_SHIFT = BIN_BITS + TARGET_BITS
MAX_TRIALS = 1 << (63 - TRIAL_SHIFT)
_TARGET_MASK = (1 << TARGET_BITS) - 1
_HEADER = "<qii"


def packed(values: np.ndarray) -> bytes:
    """Encode non-negative integers compactly: subtract the minimum, drop common trailing zero bits and downcast."""
    min_value = values.min() if len(values) else 0
    used_bits = int(np.bitwise_or.reduce(values := values - min_value)) or 1
    shift = (used_bits & -used_bits).bit_length() - 1
    encoded = (values >> shift).astype(np.min_scalar_type(used_bits >> shift))
    return struct.pack(_HEADER, min_value, shift, encoded.itemsize) + encoded.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """Decode integers encoded by :func:`packed`."""
    min_value, shift, itemsize = struct.unpack_from(_HEADER, data)
    return (
        np.frombuffer(data, f"u{itemsize}", offset=struct.calcsize(_HEADER)).astype(
            np.int64
        )
        << shift
    ) + min_value


def squared_error_gain(
    n_left: np.ndarray, n_total: np.ndarray, left_sum: np.ndarray, total_sum: np.ndarray
) -> np.ndarray:
    """The decrease in squared error, from the weights and sums of targets on the left and in all."""
    n_right = n_total - n_left
    return (
        (left_sum / n_left - (total_sum - left_sum) / n_right) ** 2
        * (n_left * n_right)
        / n_total
    )


def gini_gain(
    n_left: np.ndarray,
    n_total: np.ndarray,
    left_squares: np.ndarray,
    products: np.ndarray,
    total_squares: np.ndarray,
) -> np.ndarray:
    """Compute the decrease in Gini impurity from summed squares and products of left-child and parent class weights."""
    right_squares = total_squares - 2 * products + left_squares
    return (
        left_squares / n_left
        + right_squares / (n_total - n_left)
        - total_squares / n_total
    )


class Runs(NamedTuple):
    """Start offsets and lengths of the runs of consecutive equal values in an array."""

    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Runs:
        starts = np.flatnonzero(
            np.append(True, values[1:] != values[:-1])[: len(values)]
        )
        return cls(starts, np.diff(starts, append=len(values)))

    def so_far(self, values: np.ndarray) -> np.ndarray:
        """Return the cumulative sum within each run."""
        totals = np.cumsum(values)
        return totals - np.repeat(totals[self.starts] - values[self.starts], self.sizes)

    def overall(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each run with ``ufunc`` and repeat the result for every entry in the run."""
        return np.repeat(ufunc.reduceat(values, self.starts), self.sizes)


class Histogram(NamedTuple):
    """Sparse histogram of sorted ``keys``, their row ``weights`` and, for regression only, their target ``sums``."""

    keys: np.ndarray
    weights: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, trials: np.ndarray, bins: np.ndarray, targets: np.ndarray, classifies: bool
    ) -> Histogram:
        """Build a histogram from rows with unit weight."""
        keys = np.sort((trials << BIN_BITS | bins) << TARGET_BITS | targets, axis=None)
        if classifies:
            starts, sizes = Runs.of(keys)
            return cls(keys[starts], sizes, keys[:0])
        starts, sizes = Runs.of(keys >> TARGET_BITS)
        return cls(
            keys[starts] & ~_TARGET_MASK,
            sizes,
            np.add.reduceat(keys & _TARGET_MASK, starts),
        )

    @classmethod
    def merged(cls, histograms: Iterable[Histogram]) -> Histogram:
        keys, weights, sums = map(np.concatenate, zip(*histograms))
        order = np.argsort(keys, kind="stable")
        starts, _ = Runs.of(keys := keys[order])
        totals = [
            np.add.reduceat(values[order], starts) if len(values) else values
            for values in (weights, sums)
        ]
        return cls(keys[starts], *totals)

    @property
    def trials(self) -> np.ndarray:
        return self.keys >> TRIAL_SHIFT

    @property
    def bins(self) -> np.ndarray:
        return self.keys >> TARGET_BITS & (N_BINS - 1)

    @property
    def classes(self) -> np.ndarray:
        return self.keys & _TARGET_MASK

    def without_bins(self, mask: np.ndarray) -> Histogram:
        """Aggregate the entries selected by ``mask`` across bins."""
        sums = self.sums[mask] if len(self.sums) else self.sums
        keys = self.keys[mask] & ~((N_BINS - 1) << TARGET_BITS)
        return Histogram.merged([Histogram(keys, self.weights[mask], sums)])

    def gains(self) -> tuple[np.ndarray, np.ndarray]:
        """The entries after which a trial can be cut, and the decrease in Gini impurity or squared error there."""
        trial_runs = Runs.of(self.trials)
        n_left = trial_runs.so_far(self.weights)
        n_total = trial_runs.overall(np.add, self.weights)
        cut_idx = np.flatnonzero(
            (np.diff(self.keys >> TARGET_BITS) != 0) & (n_left < n_total)[:-1]
        )
        n_left = n_left[cut_idx].astype(float)
        n_total = n_total[cut_idx]
        if len(self.sums):
            left_sum = trial_runs.so_far(self.sums)[cut_idx]
            total_sum = trial_runs.overall(np.add, self.sums)[cut_idx]
            return cut_idx, squared_error_gain(n_left, n_total, left_sum, total_sum)

        class_order = np.argsort(self.classes.astype(np.uint16), kind="stable")
        class_runs = Runs.of(self.keys[class_order] & ~((N_BINS - 1) << TARGET_BITS))
        weights = self.weights[class_order]
        class_left = np.empty_like(weights)
        class_total = np.empty_like(weights)
        class_left[class_order], class_total[class_order] = class_runs.so_far(
            weights
        ), class_runs.overall(np.add, weights)
        # Moving an entry to the left child changes only its own class's squared weight on each side.
        left_squares = trial_runs.so_far(
            self.weights * (2 * class_left - self.weights)
        )[cut_idx]
        products = self.weights * class_total
        total_squares = trial_runs.overall(np.add, products)[cut_idx]
        return cut_idx, gini_gain(
            n_left,
            n_total,
            left_squares,
            trial_runs.so_far(products)[cut_idx],
            total_squares,
        )
