"""Shared similarity join helpers: exact duplicate grouping, candidate block tiling and connected components.

Identical items are collapsed into one *node*. Potentially similar nodes share a *block*. Large blocks are
split into chunks, and each pair of chunks forms a *tile* of bounded size. Tasks emit a tile's links as a
spanning forest plus a link count per node, so pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from gazeloom.llm.tasks import sliced, rebatch_by_key
from gazeloom.operators.lookup import lookup_join
from gazeloom.runtime import checkpoint_to_parquet

LINK_SUMMARY_SCHEMA = "node long, root long, links long"
Pairs = tuple[np.ndarray, np.ndarray]


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Checkpoint the items and add a ``row`` id, a ``node`` id and the duplicate group size, ``copies``.

    The node is the minimum row id with the same ``fingerprint``. An item with a null fingerprint is its own node.
    """
    items = checkpoint_to_parquet(
        items.withColumn("row", monotonically_increasing_id())
    )
    groups = items.dropna(subset="fingerprint").groupBy("fingerprint")
    duplicates = groups.agg(
        F.min("row").alias("node"), count("*").alias("copies")
    ).where("copies > 1")
    joined = lookup_join(items, duplicates, ["fingerprint"], "left")
    return joined.withColumns(
        {"node": coalesce("node", "row"), "copies": coalesce("copies", lit(1))}
    )


def prune_blocks(postings: DataFrame) -> DataFrame:
    """Drop single-node blocks from (``block``, ``node``) postings and deduplicate blocks, keeping the lowest id."""
    aggs = {
        "size": count("*"),
        "low": F.min("node"),
        "high": F.max("node"),
        "mix": bit_xor(xxhash64("node")),
    }
    block_stats = postings.groupBy("block").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    blocks = checkpoint_to_parquet(
        block_stats.where("low < high")
        .groupBy(*aggs)
        .agg(F.min("block").alias("block"))
    )
    # Most blocks have two nodes, which can be recovered from the min and max without a join.
    pair_postings = blocks.where("size = 2").selectExpr(
        "block", "explode(array(low, high)) AS node"
    )
    other_postings = lookup_join(
        postings,
        blocks.where("size > 2").select("block"),
        ["block"],
        "left_semi",
        is_stored=True,
    )
    return checkpoint_to_parquet(pair_postings.unionByName(other_postings))


def assign_tiles(members: DataFrame, chunk_fraction: Column) -> DataFrame:
    """Assign materialized block members to tiles, returning ``node``, ``block``, ``tile`` and ``side``.

    ``chunk_fraction`` is the fraction of a chunk that each member occupies. Any two members of a block
    share exactly one tile in which their sides sum to 0.
    """
    # Cap the fraction: an oversized member cannot be split, so extra chunks would only replicate it further.
    n_chunks = ceil(F.sum(least(chunk_fraction, lit(0.5))))
    large_blocks = (
        members.groupBy("block").agg(n_chunks.alias("n_chunks")).where("n_chunks > 1")
    )
    return (
        lookup_join(members, large_blocks, ["block"], "left")
        .fillna(1, "n_chunks")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_chunks) AS own",
            "explode(sequence(0L, n_chunks - 1)) AS other",
        )
        .selectExpr(
            "node",
            "block",
            "xxhash64(block, least(own, other), greatest(own, other)) AS tile",
            "CAST(sign(own - other) AS TINYINT) AS side",
        )
    )


def search_tiles(
    df: DataFrame, payload_column: str, search_fn: Callable[[pa.RecordBatch], Iterator]
) -> DataFrame:
    """Apply ``search_fn`` to batches of complete tiles, sorted by tile and node.

    Its output must match :data:`LINK_SUMMARY_SCHEMA`.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(sliced(batches, payload_column), "tile"):
            yield from search_fn(tiles)

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(search_partition, LINK_SUMMARY_SCHEMA)
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find ``roots`` (minimum index per component) after linking ``left`` with ``right``."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def summarize_links(members: pa.RecordBatch, links: Iterable[Pairs]) -> pa.RecordBatch:
    """Return each linked member's ``node``, the minimum node in its component and its number of linked items."""
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right in links:
        roots = union_components(roots, left, right)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": n_links}
    ).filter(n_links > 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one star graph per component, rooted at its minimum node.

    Each iteration makes every node's minimum neighbour its parent, moves its other edges to that parent,
    and halves the path to the root (Liu and Tarjan 2019). The number of edges never grows.
    """

    def canonicalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
        oriented = edges.selectExpr(
            f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
        )
        return checkpoint_to_parquet(oriented.where("node != root").distinct())

    edges = canonicalize_edges(edges, "node", "root")
    while True:
        parents = checkpoint_to_parquet(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        with_parents = lookup_join(edges, parents, ["node"], is_stored=True)
        with_parents = lookup_join(
            with_parents,
            parents.toDF("root", "above"),
            ["root"],
            "left",
            is_stored=True,
        )
        if with_parents.where("root != parent OR above IS NOT NULL").isEmpty():
            return edges
        edges = canonicalize_edges(
            with_parents, "IF(root = parent, node, parent)", "coalesce(above, root)"
        )


def with_components(items: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` (true for one row per component)."""
    links = checkpoint_to_parquet(links)
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(links), "node", "left")
    )
    items = lookup_join(items, linked_nodes, ["node"], "left").withColumns(
        {
            "root": coalesce("root", "node"),
            "n_links": F.expr("copies - 1 + coalesce(links, 0)"),
        }
    )
    sort_key = struct(
        isnull(id_column).alias("is_nameless"),
        col(id_column).alias("id"),
        "fingerprint",
        "row",
    )
    canonical_rows = (
        items.where("n_links > 0").groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return lookup_join(items, canonical_rows, ["root"], "left").withColumns(
        {
            "component_id": coalesce("first.id", id_column),
            "kept": F.expr("first IS NULL OR first.row = row"),
        }
    )
