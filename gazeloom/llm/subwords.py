"""Tokenize texts into subword ids, serialized as binary values of little-endian 32-bit integers.

Most words in a corpus are repeats, so texts are split at boundaries the tokenizer would also split at.
Each distinct word is encoded once per worker and cached, and Arrow gathers the ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gazeloom.llm.tasks import (
    WorkerSingleton,
    lengths_to_offsets,
    flatten,
    sliced,
    unflatten,
)

ID_DTYPE = "<u4"
CACHE_BYTES = 48 << 20

Encoder = Callable[[pa.Array], pa.Array]
BatchEncodeFn = Callable[[list[str]], list[list[int]]]

# Tokenizer configurations in which no token spans a boundary from ``find_word_boundaries``.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPACE_PRESERVING_PIPELINE = (None, _BYTE_LEVEL)
_NORMALIZING_PIPELINE = (
    {"type": "Sequence", "normalizers": _NORMALIZERS},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_PRETOKENIZER, {**_BYTE_LEVEL, "use_regex": False}],
    },
)

# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single character (unlike U+0130).
_PLAIN_WORD = re.compile(
    r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f\u0400-\u045f]+"
)
# Byte-level vocabularies map Latin-1 whitespace and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

# Byte classes. A byte with class >= _VISIBLE always starts a non-whitespace character.
_OTHER, _SPACE, _NEWLINE, _VISIBLE, _LETTER, _STOP = range(6)


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isalpha():
        return _LETTER
    if byte in b".,;:!?":
        return _STOP
    if 0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or 0xE4 <= byte <= 0xF4:
        return _VISIBLE
    return {ord(" "): _SPACE, ord("\n"): _NEWLINE}.get(byte, _OTHER)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split texts into words.

    Texts are split before a word's leading space, around its leading newline and before its trailing punctuation.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    precedes_word = (byte_classes[1:] >= _VISIBLE) & ~is_boundary[1:-1]
    is_leading_newline = precedes_word & (byte_classes[:-1] == _NEWLINE)
    is_boundary[:-2] |= is_leading_newline | (
        precedes_word & (byte_classes[:-1] == _SPACE)
    )
    is_boundary[1:-1] |= is_leading_newline | (
        (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    )
    return np.flatnonzero(is_boundary)


def _encode_to_binary(encode_fn: BatchEncodeFn, texts: pa.Array) -> pa.Array:
    encoded_batches = [pa.array([], pa.binary())]
    for batch in batched(texts.to_numpy(zero_copy_only=False), 512):
        ids = encode_fn([text.decode(errors="replace") for text in batch])
        encoded_batches.append(
            unflatten(
                np.fromiter(chain.from_iterable(ids), ID_DTYPE),
                lengths_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(encoded_batches)


class CachedWordEncoder:
    """Encodes texts word by word, caching each word's token ids until the cache reaches ``cache_bytes``."""

    def __init__(
        self, encode_fn: BatchEncodeFn, cache_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode_each = encode_fn
        self._cache_bytes = cache_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        words = unflatten(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten(self._ids_of(words.dictionary).take(words.indices))
        return unflatten(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Building the hash table on the batch's few words and probing it with the cache is cheaper than the reverse.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        is_new = np.ones(len(words), bool)
        is_new[word_indices[cache_hits]] = False
        new_words = words.filter(is_new)
        new_ids = _encode_to_binary(self._encode_each, new_words)
        combined_ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        if self._words.nbytes + self._ids.nbytes < self._cache_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return combined_ids.take(
            np.argsort(
                np.concatenate([word_indices[cache_hits], np.flatnonzero(is_new)])
            )
        )


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from a ``tokenizers`` JSON definition. Special tokens in the input are encoded as plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    config = json.loads(tokenizer_json)
    pipeline = config["normalizer"], config["pre_tokenizer"]
    if pipeline not in (_SPACE_PRESERVING_PIPELINE, _NORMALIZING_PIPELINE) or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return lambda texts: _encode_to_binary(encode_texts, texts)
    tokenize = tokenizer.model.tokenize
    should_normalize = pipeline == _NORMALIZING_PIPELINE

    def encode_plain_word(word: str) -> list[int]:
        normalized = word.removeprefix(" ").lower() if should_normalize else word
        return [
            token.id
            for token in tokenize(
                normalized.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
        ]

    def encode_words(words: list[str]) -> list[list[int]]:
        """Encode words. Plain words bypass the normalizer and pre-tokenizer, which would dominate the runtime."""
        plain_matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            encode_texts(
                [word for word, is_plain in zip(words, plain_matches) if not is_plain]
            )
        )
        return [
            encode_plain_word(word) if is_plain else next(fallback_ids)
            for word, is_plain in zip(words, plain_matches)
        ]

    return CachedWordEncoder(encode_words)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Broadcast a tokenizer for workers to load with :func:`build_encoder`. Only the driver needs the file."""

    def build_worker_encoder(tokenizer_json: str) -> Encoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return build_encoder(tokenizer_json)

    return WorkerSingleton(
        spark, build_worker_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def append_end_token(ids: pa.Array, end_id: int) -> pa.Array:
    """Append ``end_id`` to each packed token sequence."""
    return pc.binary_join_element_wise(ids, np.array(end_id, ID_DTYPE).tobytes(), b"")


def encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Tokenize rows in bounded-size batches, dropping ``text`` and appending an ``ids`` column."""
    for batch in sliced(batches, "text"):
        ids = encoder(batch["text"])
        yield batch.drop_columns("text").append_column(
            "ids", ids if end_id is None else append_end_token(ids, end_id)
        )
