"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence equals the output of rank-ordered merging if and only if every adjacent pair re-encodes
to the same two tokens (Berglund and van der Merwe 2023). The encoder therefore picks the longest token
compatible with the previous one, and backtracks when there is none. Each prefix has only one valid
encoding, so a failed position is never retried.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gazeloom.llm.corpus import select_id_and_text
from gazeloom.llm.subwords import ID_DTYPE, CachedWordEncoder, encode_batches
from gazeloom.llm.tasks import WorkerSingleton, flatten, sliced, unflatten

# The GPT-2 pre-tokenisation pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PAIR_CACHE_SIZE = 1 << 18
_DECODED_SCHEMA = "doc_id long, ids binary, decoded binary"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_ranks(path: str) -> list[bytes]:
    """Read a file with one base64 token and its rank per line, and return the tokens in rank order."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if (
        set(tokens) != set(range(len(tokens)))
        or sum(len(token) == 1 for token in tokens.values()) != 256
    ):
        raise ValueError(
            f"{path} must rank its tokens from 0 without gaps and include all 256 bytes."
        )
    return [tokens[rank] for rank in range(len(tokens))]


class BacktrackingEncoder:
    """BPE encoder that stores tokens as Latin-1 strings (one character per byte) so the automaton can match them."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for rank, token in enumerate(tokens) if token
        }
        self._shorter = {
            token: self._longest_token_within(token) for token in self._ranks
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def __call__(self, texts: list[str]) -> list[list[int]]:
        ranks, tokenise = self._ranks, self._tokens_of
        return [
            [
                ranks[token]
                for match in self._split(text)
                for token in tokenise(match.encode().decode("latin-1"))
            ]
            for text in texts
        ]

    def _tokens_of(self, word: str) -> list[str]:
        if word in self._ranks:
            return [word]
        length = len(word)
        longest_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [""] * (length + 1)
        for last_index, (offset, token) in self._automaton.iter(word):
            longest_match[last_index - offset] = token

        tokens = [""]
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while position < length:
            if not token:
                failed_positions.add(position)
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif (
                end := position + len(token)
            ) not in failed_positions and is_compatible(tokens[-1], token):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = longest_prefix[token]
        return tokens[1:]

    def _longest_token_within(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether ``left + right`` re-encodes to the same tokens. ``left`` is empty at the start of a word."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and packed token ``ids`` per row, without special tokens. Null or empty text yields no ids."""
    return select_id_and_text(docs).mapInArrow(
        _make_batch_encoder(docs.sparkSession, ranks_path), "doc_id long, ids binary"
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` bytes per row. Null ids are treated as empty; unknown ids raise an error."""
    normalised = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return normalised.mapInArrow(
        _make_batch_decoder(encoded.sparkSession, ranks_path), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""
    encoder = _make_batch_encoder(docs.sparkSession, ranks_path)
    decoder = _make_batch_decoder(docs.sparkSession, ranks_path)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )


def _make_batch_encoder(spark: SparkSession, ranks_path: str) -> BatchTransform:
    encoder = WorkerSingleton(
        spark,
        lambda tokens: CachedWordEncoder(BacktrackingEncoder(tokens)),
        read_ranks(ranks_path),
    )
    return lambda batches: encode_batches(batches, encoder.get())


def _make_batch_decoder(spark: SparkSession, ranks_path: str) -> BatchTransform:
    vocabulary = WorkerSingleton(
        spark, lambda tokens: pa.array(tokens, pa.binary()), read_ranks(ranks_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "ids"):
            ids, row_offsets = flatten(batch["ids"], ID_DTYPE)
            data, token_offsets = flatten(vocabulary.get().take(ids))
            yield batch.append_column(
                "decoded", unflatten(data, token_offsets[row_offsets])
            )

    return decode_batches
