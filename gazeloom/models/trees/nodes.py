"""Node storage and row routing for trees during training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NO_ROUTE = -1


class NodeRouter(NamedTuple):
    """Routing table of the splits that lead to a set of destination nodes.

    ``starts`` has one entry per tree in ``trees``, and ``ways`` has two per split (left and right). An entry is
    a split index, -1 if no destination is reachable, or ``-2 - i`` for the ``i``-th destination node.
    """

    trees: np.ndarray
    starts: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    ways: np.ndarray

    def route(
        self, bins: np.ndarray, row_idx: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Route rows of ``bins`` starting from ``entries`` and return each row's destination index, or -1 if none."""
        reached = entries.astype(np.intp)
        active_idx = np.arange(len(entries))
        offset = row_idx * bins.shape[1]
        entries = reached
        while len(entries):
            if (is_active := entries >= 0).all():
                entries = self.ways.take(
                    2 * entries
                    + (
                        bins.take(offset + self.feature.take(entries))
                        > self.cut.take(entries)
                    )
                )
            else:
                reached[active_idx], remaining = entries, np.flatnonzero(is_active)
                active_idx = active_idx.take(remaining)
                offset = offset.take(remaining)
                entries = entries.take(remaining)
        return -2 - reached


class NodeTable(NamedTuple):
    """Columnar table of tree nodes in which parents precede their children.

    Within each ``tree``, the root has ``number`` 1 and the children of ``n`` are ``2n`` and ``2n + 1``. A row goes
    to the right child (``2n + 1``) if its bin for the parent's ``feature`` is greater than the parent's ``cut``.
    """

    tree: np.ndarray
    number: np.ndarray
    parent: np.ndarray
    feature: np.ndarray
    cut: np.ndarray

    @classmethod
    def unsplit(
        cls, tree: np.ndarray, number: np.ndarray, parent: np.ndarray
    ) -> NodeTable:
        columns = [values.astype(np.int32) for values in (tree, number, parent)]
        return cls(
            *columns, np.zeros(len(tree), np.int16), np.zeros(len(tree), np.uint8)
        )

    @classmethod
    def roots(cls, trees: np.ndarray) -> NodeTable:
        return cls.unsplit(trees, np.ones(len(trees)), np.full(len(trees), _NO_ROUTE))

    def split(
        self, node_idx: np.ndarray, feature: np.ndarray, cut: np.ndarray
    ) -> NodeTable:
        """Return a new table with two children appended for each of the given nodes."""
        parent = np.repeat(node_idx, 2)
        children = NodeTable.unsplit(
            self.tree[parent],
            2 * self.number[parent] + np.arange(len(parent)) % 2,
            parent,
        )
        extended = NodeTable(*map(np.concatenate, zip(self, children)))
        extended.feature[node_idx], extended.cut[node_idx] = feature, cut
        return extended

    def leading_to(self, node_idx: np.ndarray) -> tuple[NodeTable, np.ndarray]:
        """Return a table pruned to the given nodes and their ancestors, along with the given nodes' new indices."""
        keep_mask = self._is_above(node_idx)
        keep_mask[node_idx] = True
        new_idx = np.append(
            np.cumsum(keep_mask, dtype=np.int32) - 1, np.int32(_NO_ROUTE)
        )
        pruned = NodeTable(*[values[keep_mask] for values in self])
        return pruned._replace(parent=new_idx[pruned.parent]), new_idx[node_idx]

    def router(self, node_idx: np.ndarray) -> NodeRouter:
        """Build a router to the given nodes, which must have no children."""
        splits = np.flatnonzero(self._is_above(node_idx))
        nodes = np.concatenate([splits, node_idx])
        entries = np.empty(len(self.tree), np.intp)
        entries[splits], entries[node_idx] = np.arange(len(splits)), -2 - np.arange(
            len(node_idx)
        )
        roots = nodes[self.number[nodes] == 1]
        children = nodes[self.number[nodes] > 1]
        roots = roots[np.argsort(self.tree[roots])]
        branches = np.full(2 * len(splits), _NO_ROUTE)
        branches[2 * entries[self.parent[children]] + self.number[children] % 2] = (
            entries[children]
        )
        return NodeRouter(
            self.tree[roots],
            entries[roots],
            self.feature[splits],
            self.cut[splits],
            branches,
        )

    def _is_above(self, node_idx: np.ndarray) -> np.ndarray:
        # The last element is a sentinel for the roots' parent index (-1).
        is_ancestor = np.append(np.zeros(len(self.tree), bool), True)
        while len(node_idx):
            node_idx = self.parent[node_idx]
            node_idx = node_idx[
                ~is_ancestor[node_idx] & np.append(True, node_idx[1:] != node_idx[:-1])
            ]
            is_ancestor[node_idx] = True
        return is_ancestor[:-1]
