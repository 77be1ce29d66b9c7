"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013).

Each value is split into chunks, least significant bits first. Level ``k`` stores the ``k``-th chunk of
every value that needs one, plus a continuation bitmap. The number of set bits before an index, read
from a rank directory, is that value's index on the next level. This allows random access to any value
in one step per level, without decoding its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gazeloom.llm.tasks import lengths_to_offsets

DEFAULT_WIDTHS = (8, 4, 4, 8, 8)
LEVEL_TYPE = "struct<width: int, size: bigint, chunks: binary, bitmap: binary, block_ranks: binary, word_ranks: binary>"
_WORD_BITS, _BLOCK_WORDS = 64, 4


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.concatenate([values, np.zeros(-len(values) % multiple, values.dtype)])


class Level(NamedTuple):
    """One level of the encoding: ``size`` chunks of ``width`` bits, a continuation bitmap and its rank directory.

    The directory counts the set bits before each 256-bit block, and before each 64-bit word within its block.
    The last level has no bitmap or directory.
    """

    width: int
    size: int
    chunks: bytes
    bitmap: bytes = b""
    block_ranks: bytes = b""
    word_ranks: bytes = b""

    @classmethod
    def of(cls, chunks: np.ndarray, width: int, has_next: np.ndarray) -> Level:
        lanes = _pad_to_multiple(chunks, 8 // width).reshape(-1, 8 // width).T
        packed = sum(
            lane << (width * index) for index, lane in enumerate(lanes)
        ).tobytes()
        if not has_next.any():
            return cls(width, len(chunks), packed)
        bitmap = np.packbits(
            _pad_to_multiple(has_next, _WORD_BITS * _BLOCK_WORDS), bitorder="little"
        )
        ranks = lengths_to_offsets(np.bitwise_count(bitmap.view("<u8")))[:-1].reshape(
            -1, _BLOCK_WORDS
        )
        block_ranks = ranks[:, :1]
        directory = (
            block_ranks.astype("<u4").tobytes(),
            (ranks - block_ranks).astype("u1").tobytes(),
        )
        return cls(width, len(chunks), packed, bitmap.tobytes(), *directory)

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        byte_index, shift = np.divmod(indices * self.width, 8)
        return (np.frombuffer(self.chunks, "u1")[byte_index] >> shift) & (
            (1 << self.width) - 1
        )

    def all_chunks(self) -> np.ndarray:
        packed = np.frombuffer(self.chunks, "u1")
        lanes = [
            (packed >> shift) & ((1 << self.width) - 1)
            for shift in range(0, 8, self.width)
        ]
        return np.stack(lanes, axis=1).ravel()[: self.size]

    def follow(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation mask for ``indices`` and the next-level indices of the values that continue."""
        word_index, shift = np.divmod(indices, _WORD_BITS)
        words = np.frombuffer(self.bitmap, "<u8")[word_index]
        bit_mask = np.uint64(1) << shift.astype(np.uint64)
        ranks = np.frombuffer(self.block_ranks, "<u4")[
            word_index // _BLOCK_WORDS
        ].astype(np.int64)
        ranks += np.frombuffer(self.word_ranks, "u1")[word_index]
        ranks += np.bitwise_count(words & (bit_mask - 1))
        has_next = (words & bit_mask) != 0
        return has_next, ranks[has_next]


def encode(values: np.ndarray, widths: Sequence[int] = DEFAULT_WIDTHS) -> list[Level]:
    """Encode unsigned 32-bit integers using as many levels as the largest value requires."""
    if not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("Chunks must be 1, 2, 4 or 8 bits wide.")
    levels = []
    for width in widths:
        high_bits = values >> width
        has_next = high_bits != 0
        levels.append(
            Level.of(values.astype("u1") & ((1 << width) - 1), width, has_next)
        )
        values = high_bits.compress(has_next)
        if not len(values):
            return levels
    raise ValueError(f"A number needs more than {sum(widths)} bits.")


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``, reading only their chunks."""
    values = np.zeros(len(indices), np.int64)
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[pending] |= level.chunks_at(indices) << shift
        if level.bitmap:
            has_next, indices = level.follow(indices)
            pending = pending[has_next]
            shift = shift + level.width
    return values


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order. A full scan reads each level sequentially, so it needs no rank lookups."""
    values = levels[-1].all_chunks().astype("<u4")
    for level in reversed(levels[:-1]):
        has_next = np.unpackbits(
            np.frombuffer(level.bitmap, "u1"), count=level.size, bitorder="little"
        )
        high_bits = np.zeros(level.size, "<u4")
        high_bits[np.flatnonzero(has_next.view(bool))] = values << level.width
        values = high_bits | level.all_chunks()
    return values
