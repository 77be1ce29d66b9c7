"""Exact Jaccard similarity self-join on documents' word shingles, using count-vector R-trees.

1. Shingles are hashed into groups. Each set's per-group counts form a point, and its rarest groups
   provide the blocking keys. Any two similar sets share at least one block.
2. An R-tree over each block's points finds candidate pairs whose overlap bound meets the threshold
   and groups them into connected components. Only the short count vectors are shuffled for this step.
3. Each set with a candidate pair is shuffled once, to its component. There an R-tree enumerates the
   candidate pairs, which are verified by exact overlap.

No caps or sampling are applied. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, inline, lit

from gazeloom.llm import linking
from gazeloom.llm.corpus import select_key_and_text
from gazeloom.llm.count_tree import MAX_CELLS_PER_BATCH, CountTree
from gazeloom.llm.linking import Pairs, summarize_links
from gazeloom.llm.reductions import STRIPE_SCHEMA, split_into_stripes, total
from gazeloom.llm.shingles import (
    COUNT_TYPE,
    LEVEL_MASK,
    SKETCH_CELLS,
    Similarity,
    count_vector,
    sketch_cells,
)
from gazeloom.llm.tasks import iter_matrices_by_length, run_offsets, sliced
from gazeloom.operators.lookup import lookup_join
from gazeloom.runtime import checkpoint_to_parquet

CHUNK_SETS = 2_048
CHUNK_BYTES = 4 << 20
_POINTS_TYPE = pa.list_(
    pa.struct(
        {"level": pa.int64(), "counts": pa.binary(), "blocks": pa.list_(pa.int64())}
    )
)
_PROFILE_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, n_shingles long, fingerprint binary,"
    " points array<struct<level: long, counts: binary, blocks: array<long>>>"
)


def find_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), chunk_sets: int = CHUNK_SETS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and ``row_key`` for each row.

    ``n_links`` counts the other rows at or above the similarity threshold, including identical texts and
    duplicate rows. ``component_id`` is the minimum id in the connected component, and one row with that id
    is marked ``kept``; null ids sort last. Null or blank texts have no shingles and match nothing.
    Each task compares about two chunks of ``chunk_sets`` sets at a time; this does not affect the result.
    """
    texts = select_key_and_text(docs)
    items = linking.group_exact_duplicates(
        _build_profiles(texts, similarity, _compute_frequency_ranks(texts, similarity))
    )
    nodes = items.where("row = node")
    members = _build_candidate_blocks(nodes, similarity, chunk_sets)
    links = _verify_candidates(texts, members, similarity, chunk_sets)
    result = linking.with_components(
        items.withColumn("doc_id", col("row_key.doc_id")), links, "doc_id"
    )
    return result.select(
        "doc_id", "n_shingles", "component_id", "n_links", "kept", "row_key"
    )


def _compute_frequency_ranks(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Rank sketch cells by the corpus-wide frequency of their shingles. The ranking only affects performance."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(SKETCH_CELLS, np.int64)
        for batch in sliced(batches, "text"):
            shingles = np.concatenate(
                [similarity.shingles(text) for text in batch["text"].to_pylist()]
            )
            np.add.at(sketch, sketch_cells(shingles), 1)
        if sketch.any():
            yield split_into_stripes(sketch)

    return np.argsort(
        np.argsort(
            total(
                texts.select("text").mapInArrow(count_shingles, STRIPE_SCHEMA),
                SKETCH_CELLS,
            )
        )
    ).astype(np.int32)


def _build_profiles(
    texts: DataFrame, similarity: Similarity, frequency_ranks: np.ndarray
) -> DataFrame:
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(frequency_ranks)

    def build_points(shingles: np.ndarray) -> list[tuple]:
        return [
            (
                level,
                count_vector(shingles, level).tobytes(),
                similarity.blocks(shingles, level, broadcast_ranks.value),
            )
            for level in similarity.levels(len(shingles))
        ]

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "points": pa.array(map(build_points, sets), _POINTS_TYPE),
                }
            )

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _build_candidate_blocks(
    nodes: DataFrame, similarity: Similarity, chunk_sets: int
) -> DataFrame:
    """Return the nodes in at least one candidate pair, with their candidate-graph component as ``block``."""

    def link_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for indices, counts in iter_matrices_by_length(tiles["counts"], COUNT_TYPE):
            node = tiles["node"].to_numpy()[indices]
            root = node[
                CountTree(
                    counts, tiles["tile"].to_numpy()[indices], similarity.percent
                ).neighbourhoods()
            ]
            yield pa.record_batch(
                {"node": node, "root": root, "links": np.zeros_like(node)}
            ).filter(node != root)

    points = nodes.select("node", inline("points"))
    postings = linking.prune_blocks(
        points.select(explode("blocks").alias("block"), "node")
    )
    level = col("block").bitwiseAND(LEVEL_MASK)
    tiles = linking.assign_tiles(
        postings, greatest(lit(1 / chunk_sets), F.pow(2, level) / CHUNK_BYTES)
    )
    tiled_points = (
        tiles.withColumn("level", level)
        .join(points, ["node", "level"])
        .select("tile", "node", "counts")
    )
    components = linking.connected_components(
        linking.search_tiles(tiled_points, "counts", link_candidates)
    )
    members = components.selectExpr(
        "explode(array(node, root)) AS node", "root AS block"
    ).distinct()
    return checkpoint_to_parquet(
        lookup_join(
            nodes.select("node", "row_key", "n_shingles", "copies"), members, ["node"]
        )
    )


def _verify_candidates(
    texts: DataFrame, members: DataFrame, similarity: Similarity, chunk_sets: int
) -> DataFrame:
    def verify_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = [similarity.shingles(text) for text in tiles["text"].to_pylist()]
        sides = tiles["side"].to_numpy()
        links = (
            (start + left, start + right)
            for start, end in pairwise(run_offsets(tiles["tile"].to_numpy()))
            for left, right in _find_similar_pairs(
                sets[start:end], sides[start:end], similarity
            )
        )
        yield summarize_links(tiles, links)

    candidates = members.select("row_key", "node", "copies")
    candidate_texts = (
        lookup_join(texts, candidates, ["row_key"], is_stored=True)
        .drop("row_key")
        .dropDuplicates(["node"])
    )
    tiles = linking.assign_tiles(
        members, greatest(lit(1 / chunk_sets), 8 * col("n_shingles") / CHUNK_BYTES)
    )
    return linking.search_tiles(
        tiles.join(candidate_texts, "node"), "text", verify_tiles
    )


def _find_similar_pairs(
    sets: list[np.ndarray], sides: np.ndarray, similarity: Similarity
) -> Iterator[Pairs]:
    """Yield the pairs in one tile that meet the Jaccard threshold."""
    sizes = np.array(list(map(len, sets)))
    level = similarity.level(int(sizes.mean()))
    counts = np.stack([count_vector(shingles, level) for shingles in sets])
    bitmaps = _build_bitmaps(sets, sizes)
    batch_size = max(1, MAX_CELLS_PER_BATCH // bitmaps.shape[1])
    for candidates in CountTree(
        counts, np.zeros(len(sets), int), similarity.percent
    ).surviving_pairs():
        pairs = np.stack(candidates)
        pairs = pairs[:, sides[pairs].sum(axis=0) == 0]
        for start in range(0, pairs.shape[1], batch_size):
            left, right = pairs[:, start : start + batch_size]
            overlap = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            is_similar = 100 * overlap >= similarity.percent * (
                sizes[left] + sizes[right] - overlap
            )
            yield left[is_similar], right[is_similar]


def _build_bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in more than one set."""
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(doc_freq > 1)
    is_shared = (doc_freq > 1)[shingle_ids]
    word, shift = np.divmod(bit_positions[shingle_ids[is_shared]], 64)
    bitmaps = np.zeros((len(sets), bit_positions[-1] // 64 + 1), np.uint64)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    np.add.at(
        bitmaps.ravel(),
        set_indices * bitmaps.shape[1] + word,
        np.uint64(1) << shift.astype(np.uint64),
    )
    return bitmaps
