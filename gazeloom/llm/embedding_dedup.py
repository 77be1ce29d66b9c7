"""Near-duplicate embedding detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table quantizes several
Gaussian projections, and vectors that match on all of them share a bucket. Candidate pairs are verified
by exact cosine similarity, and each pair is counted only in the first table where it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gazeloom.llm import linking
from gazeloom.llm.linking import Pairs, summarize_links
from gazeloom.llm.tasks import (
    lengths_to_offsets,
    iter_matrices_by_length,
    sliced,
    unflatten,
)

CHUNK_VECTORS = 2_048
_ROWS_PER_BATCH = 128
# Bucket width as a multiple of the search radius, the maximum distance between matching unit vectors.
_BUCKET_WIDTH_IN_RADII = 4
# A bucket id stores the hash in this many low bits and the table index above them.
_HASH_BITS = 48
FEWEST_PROJECTIONS, MOST_PROJECTIONS = 12, 30
# Bucket members are shuffled with their vectors, so few of a vector's buckets should have random collisions.
_FALSE_POSITIVES_PER_BUCKET = 0.1


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, where ``ratio`` is bucket width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, each scaled by a power of two to avoid overflow and underflow, and their norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)


class PStableLSH:
    """LSH with enough tables that a pair exactly at ``min_cosine`` is missed with probability at most ``miss_rate``.

    More similar pairs are missed far less often. ``projections`` is per table. Each extra projection requires
    25% more tables and, at a cosine similarity of 0.95, reduces random collisions per table to a third.
    """

    def __init__(
        self,
        min_cosine: float = 0.95,
        projections: int = FEWEST_PROJECTIONS,
        miss_rate: float = 1e-3,
        seed: int = 0,
    ) -> None:
        if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
            raise ValueError("The cosine and the miss rate must lie between 0 and 1.")
        if not 0 < projections <= MOST_PROJECTIONS:
            raise ValueError(f"A table takes from 1 to {MOST_PROJECTIONS} projections.")
        self.min_cosine = min_cosine
        self.projections = projections
        self.miss_rate = miss_rate
        self.seed = seed
        self.interval = _BUCKET_WIDTH_IN_RADII * math.sqrt(2 - 2 * min_cosine)
        self.n_tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(
                -(_collision_probability(_BUCKET_WIDTH_IN_RADII) ** projections)
            )
        )
        self._drawn: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def sized_for(self, n_vectors: int) -> PStableLSH:
        """Return a copy with the same miss rate and enough projections to separate ``n_vectors`` unrelated vectors.

        With a fixed projection count, random collisions would grow quadratically with the number of vectors.
        """
        random_collision_prob = _collision_probability(self.interval / math.sqrt(2))
        required = math.ceil(
            math.log(
                _FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), random_collision_prob
            )
        )
        projections = min(max(self.projections, required), MOST_PROJECTIONS)
        return PStableLSH(self.min_cosine, projections, self.miss_rate, self.seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        directions, offsets, weights = self._draws(vectors.shape[1])
        vectors, norms = _scale_vectors(vectors)
        # Fixed-point rounding makes all sums exact, so bucket assignment is deterministic across machines.
        projected = np.rint(vectors / norms[:, None] * 2**20) @ directions / 2**32
        bins = np.floor(projected / self.interval + offsets).astype(np.int64)
        hashes = (
            (bins * weights)
            .reshape(len(vectors), self.n_tables, self.projections)
            .sum(axis=2)
        )
        return np.arange(self.n_tables) << _HASH_BITS | (hashes + vectors.shape[1]) % (
            1 << _HASH_BITS
        )

    def _draws(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            count = self.n_tables * self.projections
            directions = np.rint(rng.standard_normal((dimensions, count)) * 2**12)
            self._drawn[dimensions] = (
                directions,
                rng.random(count),
                rng.integers(1 << _HASH_BITS, size=count),
            )
        return self._drawn[dimensions]


def find_similar_vectors(
    embeddings: DataFrame,
    lsh: PStableLSH | None = None,
    chunk_vectors: int = CHUNK_VECTORS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found at or above the cosine threshold, including identical vectors
    and duplicate rows. ``component_id`` is the minimum id in the connected component, and one row with
    that id is marked ``kept``; null ids sort last. Vectors that are null, empty or zero, or contain a null
    or non-finite element, match nothing, and vectors of different dimensions never match. ``lsh`` is resized
    for the number of distinct vectors at the same miss rate. ``chunk_vectors`` only bounds task memory.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    element_type, dtype = ("float", "<f4") if is_float32 else ("double", "<f8")

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "vector"):
            for indices, vectors in iter_matrices_by_length(batch["vector"], dtype):
                node_ids = batch["node"].to_numpy()[indices]
                for start in range(0, len(indices), _ROWS_PER_BATCH):
                    rows = slice(start, start + _ROWS_PER_BATCH)
                    buckets = lsh.buckets(vectors[rows]).ravel()
                    yield pa.record_batch(
                        {
                            "block": buckets,
                            "node": np.repeat(node_ids[rows], lsh.n_tables),
                        }
                    )

    def verify_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for indices, vectors in iter_matrices_by_length(tiles["vector"], dtype):
            members = tiles.drop_columns("vector").take(indices)
            yield summarize_links(members, _find_unique_pairs(members, vectors, lsh))

    is_valid = "forall(v, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(v, x -> x != 0)"
    typed = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast(f"array<{element_type}>").alias("v"),
    )
    cleaned = typed.selectExpr("vec_id", f"IF({is_valid}, v, array()) AS vector")
    items = linking.group_exact_duplicates(
        cleaned.mapInArrow(
            _serialize_vectors, "vec_id long, vector binary, fingerprint binary"
        )
    )
    nodes = items.where("row = node AND fingerprint IS NOT NULL")

    lsh = (lsh or PStableLSH()).sized_for(nodes.count())
    # Bucket ids take several times the space of their vector, so recompute them instead of materializing them.
    postings = linking.prune_blocks(
        nodes.select("node", "vector").mapInArrow(
            assign_buckets, "block long, node long"
        )
    )
    tiles = linking.assign_tiles(postings, lit(1 / chunk_vectors)).join(
        nodes.select("node", "copies", "vector"), "node"
    )
    links = linking.search_tiles(tiles, "vector", verify_tiles)
    return linking.with_components(items, links, "vec_id").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _serialize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each ``vector`` to bytes and add a ``fingerprint``, which is null for empty vectors."""
    for batch in batches:
        lists = batch["vector"]
        vectors = unflatten(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )
        digests = [
            xxhash.xxh3_128_digest(vector) if vector else None
            for vector in vectors.to_pylist()
        ]
        yield batch.set_column(1, "vector", vectors).append_column(
            "fingerprint", pa.array(digests, pa.binary())
        )


def _find_similar_pairs(
    members: pa.RecordBatch, vectors: np.ndarray, min_cosine: float
) -> Iterator[Pairs]:
    """Yield each tile's candidate pairs whose cosine similarity is at least ``min_cosine``.

    Each matrix multiplication covers several small tiles or part of a large one.
    """
    tile_ids = members["tile"].to_numpy()
    sides = members["side"].to_numpy()
    vectors, norms = _scale_vectors(vectors)
    for start in range(0, len(tile_ids), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        cols = slice(start, np.searchsorted(tile_ids, tile_ids[rows][-1], "right"))
        cosines = vectors[rows] @ vectors[cols].T / np.outer(norms[rows], norms[cols])
        left, right = start + np.array(np.nonzero(cosines >= min_cosine))
        is_candidate = (
            (left < right)
            & (tile_ids[left] == tile_ids[right])
            & (sides[left] + sides[right] == 0)
        )
        if is_candidate.any():
            yield left[is_candidate], right[is_candidate]


def _find_unique_pairs(
    members: pa.RecordBatch, vectors: np.ndarray, lsh: PStableLSH
) -> Iterator[Pairs]:
    """Yield similar pairs that do not collide in an earlier table. Rehashing avoids shuffling all bucket ids."""
    table_ids = members["block"].to_numpy() >> _HASH_BITS
    buckets = np.zeros((len(table_ids), lsh.n_tables), np.int64)
    is_hashed = np.zeros(len(table_ids), bool)
    for left, right in _find_similar_pairs(members, vectors, lsh.min_cosine):
        unhashed = np.union1d(left[~is_hashed[left]], right[~is_hashed[right]])
        buckets[unhashed], is_hashed[unhashed] = lsh.buckets(vectors[unhashed]), True
        prior_table = 0
        while len(left) and prior_table < table_ids[left].max():
            is_new = (table_ids[left] <= prior_table) | (
                buckets[left, prior_table] != buckets[right, prior_table]
            )
            left = left[is_new]
            right = right[is_new]
            prior_table = prior_table + 1
        yield left, right
