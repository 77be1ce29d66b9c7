"""Forest hyperparameters and the configurations that the study compares."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from gazeloom.functions.draws import splitmix64

MAX_DEPTH = 30
# Up to this depth, a tree has few enough nodes that its histograms stay small.
SHALLOW_DEPTH = 6
# Map each 16-bit random value to a row's bootstrap count, which is Poisson with mean 1 for a large table.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, np.arange(1 << 16) / (1 << 16)
).astype(np.uint8)


@dataclass(frozen=True)
class ForestSettings:
    """A classifier splits by Gini impurity, each distinct label being a class; a regressor by squared error.

    A node becomes a leaf at ``max_depth``, or when no cut of any feature gains anything.
    """

    classifies: bool
    n_trees: int = 1
    max_depth: int = MAX_DEPTH
    bootstrap: bool = False
    samples_features: bool = False
    random_thresholds: bool = False
    seed: int = 50

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"The depth must be from 0 to {MAX_DEPTH}.")

    @property
    def finishes_in_tasks(self) -> bool:
        """Whether the subtrees of small nodes are grown locally from shuffled rows instead of from histograms."""
        return self.max_depth > SHALLOW_DEPTH and not self.random_thresholds

    @property
    def counts_in_bits(self) -> bool:
        """Whether to represent rows as bitsets, which works best when nodes are few and share their rows."""
        return (
            self.max_depth <= SHALLOW_DEPTH
            and self.random_thresholds
            and self.classifies
            and not self.bootstrap
        )

    def features_per_split(self, n_features: int) -> int:
        """Return the number of candidate features per split: ``n_features``, or its square root when sampling.

        If no candidate has a positive gain, the next group of features is tried.
        """
        return math.isqrt(n_features) if self.samples_features else n_features

    def times_drawn(self, trees: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Return how many times each row occurs in each tree's bootstrap sample."""
        return _BOOTSTRAP_COUNT_LOOKUP[
            splitmix64(self._seeds(trees)[:, None] + row_hashes.view(np.uint64)).astype(
                np.uint16
            )
        ]

    def draws(
        self, trees: np.ndarray, numbers: np.ndarray, stream_ids: np.ndarray
    ) -> np.ndarray:
        """Return a deterministic uniform value in [0, 1) for each node and each of its random streams."""
        node_seeds = splitmix64(self._seeds(trees) + numbers.astype(np.uint64))
        return (
            splitmix64(node_seeds[:, None] + stream_ids.astype(np.uint64)) >> 11
        ) / 2.0**53

    def feature_order(
        self, trees: np.ndarray, numbers: np.ndarray, is_constant: list[bool]
    ) -> np.ndarray:
        """Return a random feature evaluation order for each node, with constant features last."""
        return np.argsort(
            self.draws(trees, numbers, np.arange(len(is_constant))) + is_constant,
            axis=1,
        )

    def _seeds(self, trees: np.ndarray) -> np.ndarray:
        return splitmix64((trees % self.n_trees).astype(np.int64) + (self.seed << 32))


EXTRA_TREES = ForestSettings(
    classifies=True,
    n_trees=1000,
    max_depth=4,
    samples_features=True,
    random_thresholds=True,
)
TREE_CLASSIFIER = ForestSettings(classifies=True)
FOREST_CLASSIFIER = ForestSettings(
    classifies=True, n_trees=100, bootstrap=True, samples_features=True
)
TREE_REGRESSOR = ForestSettings(classifies=False)
FOREST_REGRESSOR = ForestSettings(classifies=False, n_trees=100, bootstrap=True)
