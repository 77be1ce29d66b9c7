"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

If the tokens of two sets are hashed into the same buckets, the sum of the per-bucket minimum counts is
an upper bound on their overlap. Replacing a point with the upper corner of its bounding box cannot
decrease that bound, so a single check can prune all pairs between two boxes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gazeloom.llm.linking import Pairs, union_components

FANOUT = 8
MAX_CELLS_PER_BATCH = 1 << 21


class _BoundingBoxes(NamedTuple):
    """One level of the tree: each box's upper corner, set size range and tile range."""

    corner: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray

    def parents(self) -> _BoundingBoxes:
        reducers = np.maximum, np.minimum, np.maximum, np.minimum, np.maximum
        return _BoundingBoxes(
            *[
                _reduce_by_parent(reducer, values)
                for reducer, values in zip(reducers, self)
            ]
        )


def _reduce_by_parent(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reducer.reduceat(values, np.arange(0, len(values), FANOUT))


class CountTree:
    """A packed R-tree over the rows of ``counts``. Candidate pairs share a tile and may reach ``percent`` Jaccard similarity."""

    def __init__(self, counts: np.ndarray, tiles: np.ndarray, percent: int) -> None:
        sizes = counts.sum(axis=1, dtype=np.int64)
        self._percent = percent
        self._order = np.lexsort((counts[:, ::2].sum(axis=1), sizes, tiles))
        self._levels = [
            _BoundingBoxes(
                *[
                    values[self._order]
                    for values in (counts, sizes, sizes, tiles, tiles)
                ]
            )
        ]
        while len(self._levels) == 1 or len(self._levels[-1].corner) > 1:
            self._levels.append(self._levels[-1].parents())

    def surviving_pairs(self) -> Iterator[Pairs]:
        """Yield each candidate pair of rows exactly once, in batches of bounded size."""
        for left, right in self._join(self._common_roots(np.arange(len(self._order)))):
            yield self._order[left], self._order[right]

    def neighbourhoods(self) -> np.ndarray:
        """Return the representative of each row's connected component in the candidate pair graph.

        Boxes already in the same component are skipped, so large near-duplicate clusters take roughly linear time.
        """
        roots = np.arange(len(self._order))
        common_roots = self._common_roots(roots)
        for left, right in self._join(common_roots):
            roots = union_components(roots, left, right)
            common_roots[:] = self._common_roots(roots)
        return self._order[roots][np.argsort(self._order)]

    def _common_roots(self, roots: np.ndarray) -> list[np.ndarray]:
        """For each box on each level, return the component root shared by all its points, or -1 if they differ."""
        common_roots = [roots]
        for _ in self._levels[1:]:
            min_root = _reduce_by_parent(np.minimum, common_roots[-1])
            max_root = _reduce_by_parent(np.maximum, common_roots[-1])
            common_roots.append(np.where(min_root == max_root, min_root, -1))
        return common_roots

    def _join(self, common_roots: list[np.ndarray]) -> Iterator[Pairs]:
        """Self-join the tree using a depth-first traversal."""
        batch_size = max(
            1, MAX_CELLS_PER_BATCH // (FANOUT**2 * self._levels[0].corner.shape[1])
        )
        stack = [(len(self._levels) - 2, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, *parents = stack.pop()
            left, right = self._surviving_children(
                self._levels[height], common_roots[height], *parents
            )
            if height:
                for start in reversed(range(0, len(left), batch_size)):
                    stack.append(
                        (
                            height - 1,
                            left[start : start + batch_size],
                            right[start : start + batch_size],
                        )
                    )
            elif len(left):
                yield left, right

    def _surviving_children(
        self,
        boxes: _BoundingBoxes,
        common_roots: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Pairs:
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        left = (FANOUT * left[:, None] + left_offsets).ravel()
        right = (FANOUT * right[:, None] + right_offsets).ravel()
        is_valid = (left <= right) & (right < len(common_roots))
        left, right = left[is_valid], right[is_valid]

        should_compare = (common_roots[left] != common_roots[right]) | (
            common_roots[left] < 0
        )
        should_compare &= boxes.last_tile[left] >= boxes.first_tile[right]
        left = left[should_compare]
        right = right[should_compare]

        max_overlap = np.minimum(boxes.corner[left], boxes.corner[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(boxes.most_size[left], boxes.most_size[right])
        )
        is_candidate = 100 * max_overlap >= self._percent * (
            boxes.least_size[left] + boxes.least_size[right] - max_overlap
        )
        return left[is_candidate], right[is_candidate]
