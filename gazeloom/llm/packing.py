"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al. 2024).

Chunks are hash-partitioned into bounded-size shards, so every shard has a similar length distribution
and is packed independently. A segment tree over the remaining capacities finds the best-fit open sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from gazeloom.llm.corpus import select_id_and_text
from gazeloom.llm.subwords import ID_DTYPE, encode_batches, broadcast_encoder
from gazeloom.llm.tasks import lengths_to_offsets, flatten, unflatten
from gazeloom.runtime import checkpoint_to_parquet

CHUNKS_PER_SHARD = 100_000


class OpenBins:
    """Open bins indexed by a max segment tree. Leaf ``r`` is ``r`` if any bin has that remaining capacity, else 0."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        if len(self._bins[remaining]) == 1:
            self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._first_leaf
        if len(self._bins[remaining]) == 1:
            self._set_leaf(remaining, 0)
        return self._bins[remaining].pop(), remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        tree[node] = value
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to its best-fit bin in input order. Return zero-based bin ids and offsets within the bins."""
    open_bins = OpenBins(capacity)
    n_bins = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {capacity}."
            )
        bin_id, remaining = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents longer than ``capacity``.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and
    the packed ``ids``. Only a document's first chunk can be shorter than ``capacity``. A null or empty
    text yields one chunk containing ``end_id``, and duplicate rows yield duplicate chunks.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches, encoder.get(), end_id):
            ids, doc_offsets = flatten(batch["ids"], ID_DTYPE)
            n_chunks = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(batch.num_rows), n_chunks)
            chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_chunks)[doc_idx]
            chunk_offsets = np.concatenate(
                [
                    [0],
                    doc_offsets[doc_idx + 1]
                    - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity,
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(chunk_offsets),
                    "ids": unflatten(ids, chunk_offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    chunks_df: DataFrame, capacity: int, shard_pieces: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, preserving all other columns.

    Chunks within a sequence are contiguous from offset 0, but sequence ids are not consecutive.
    Ties on ``length`` are broken by ``doc_id`` and ``piece``. Packing uses only these three columns,
    so task memory does not depend on the size of the others.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    checkpointed_df = checkpoint_to_parquet(
        chunks_df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
        )
    )
    n_shards = max(1, math.ceil(checkpointed_df.count() / shard_pieces))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = np.array(
            best_fit(shard["length"].to_pylist(), capacity), np.int64
        )
        sequence_ids = bin_ids * n_shards + key[0].as_py()
        return pa.table(
            {"row_no": shard["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Shard by checkpointed row number rather than doc_id to avoid skew when many rows share an id.
    shard_key = pmod(xxhash64("row_no"), lit(n_shards)).alias("shard")
    shards = checkpointed_df.select(
        shard_key, "row_no", "row.length", "row.doc_id", "row.piece"
    ).groupBy("shard")
    assignments_df = shards.applyInArrow(
        pack_shard, "row_no long, sequence_id long, offset long"
    )
    return checkpointed_df.join(assignments_df, "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunks per ``sequence_id``, returning packed ``ids`` and the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
