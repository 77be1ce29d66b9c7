"""Word shingling and hash-based blocking keys for the Jaccard similarity join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

COUNT_TYPE = "<u2"
SKETCH_CELLS = 1 << 20
# The low bits of a blocking key store its level: log2 of the number of hash buckets.
LEVEL_MASK = 63
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FEWEST_LEVEL, _COARSER_FOR_COUNTS = 5, 2


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * _MULTIPLIER
    return values ^ (values >> 29)


def _hash_bucket_ids(shingles: np.ndarray, level: int) -> np.ndarray:
    return (shingles >> (64 - level)).view(np.int64)


def sketch_cells(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's cell index in the frequency sketch."""
    return (shingles % SKETCH_CELLS).view(np.int64)


def count_vector(shingles: np.ndarray, level: int) -> np.ndarray:
    """Count shingles per hash bucket, merging every four buckets at ``level`` to keep the vector short."""
    level -= _COARSER_FOR_COUNTS
    return np.bincount(_hash_bucket_ids(shingles, level), minlength=1 << level).astype(
        COUNT_TYPE
    )


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the percentage must be from 1 to 100."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes. A non-blank text with too few words yields one shingle.

        Lowercasing and whitespace splitting are ASCII-only.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = _mix_bits(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set of ``size`` shingles and any similar set."""
        return size * (100 - self.percent) // self.percent

    def level(self, size: int) -> int:
        """Return log2 of a bucket count that exceeds twice the maximum symmetric difference size."""
        return max(_FEWEST_LEVEL, self.most_differences(size).bit_length() + 1)

    def levels(self, size: int) -> range:
        """Return the levels at which to index a set of ``size`` shingles.

        Pairs are joined at the smaller set's level, so the range starts at that of the smallest possible match.
        """
        return (
            range(self.level(size * self.percent // 100), self.level(size) + 1)
            if size
            else range(0)
        )

    def blocks(
        self, shingles: np.ndarray, level: int, frequency_ranks: np.ndarray
    ) -> np.ndarray:
        """Hash the contents of a set's rarest buckets into blocking keys. Similar sets always share at least one key.

        This is prefix filtering: each differing shingle changes one bucket, so under any fixed ordering of
        bucket contents, two similar sets share one of their first ``most_differences + 1`` buckets.
        Ordering by ascending frequency keeps boilerplate from producing blocking keys.
        """
        shingle_buckets = _hash_bucket_ids(shingles, level)
        bucket_ids = np.arange(1 << level)
        bucket_hashes = bucket_ids.astype(np.uint64)
        bucket_ranks = np.full(1 << level, SKETCH_CELLS, frequency_ranks.dtype)
        np.add.at(bucket_hashes, shingle_buckets, shingles)
        np.minimum.at(
            bucket_ranks, shingle_buckets, frequency_ranks[sketch_cells(shingles)]
        )
        last_idx = min(self.most_differences(len(shingles)), len(bucket_ids) // 2 - 1)
        rarest_buckets = np.argpartition(
            bucket_ranks.astype(np.int64) << level | bucket_ids, last_idx
        )[: last_idx + 1]
        return (
            _mix_bits(bucket_hashes[rarest_buckets]).view(np.int64) & ~LEVEL_MASK
            | level
        )
