"""Naive reference implementations of the corpus operators."""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
from collections import Counter
from collections.abc import Callable, Sequence

from tokenizers import Tokenizer


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def reference_connected_components(
    ids: Sequence[int | None], items: Sequence, has_edge: Callable[..., bool]
) -> Counter:
    """Compare all pairs and return a Counter of (id, degree, minimum id in the component) tuples."""
    components = [{node} for node in range(len(ids))]
    degrees = Counter()
    for i, j in itertools.combinations(range(len(ids)), 2):
        if has_edge(items[i], items[j]):
            degrees.update([i, j])
            for node in (merged := components[i] | components[j]):
                components[node] = merged
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return Counter(
        (ids[node], degrees[node], min_ids[node]) for node in range(len(ids))
    )
