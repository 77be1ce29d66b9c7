"""Test cached per-word encoding against full-text reference tokenizers, and byte-level BPE round trips."""

import base64
import functools
import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gazeloom.llm import byte_bpe
from gazeloom.llm.subwords import CachedWordEncoder, build_encoder
from tests.llm.brute_force import reference_token_ids, pack_token_ids, tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, edge_case_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c.,!?'-_1aZsé̈ßΣİ日ก\u0085  　﻿😀",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "ing",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=8,
)


@functools.cache
def encoder(name):
    return build_encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_bpe_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@functools.cache
def both_encoders(name):
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    backtracking_encoder = byte_bpe.BacktrackingEncoder(
        byte_bpe.read_ranks(tokenizer_path(name))
    )
    return CachedWordEncoder(
        backtracking_encoder, cache_bytes=2_000
    ), reference_bpe_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(TEXTS)
@example(["a  ", "b\n", "c", *EDGE_CASE_TEXTS[1:]])
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    assert isinstance(encoder(name), CachedWordEncoder)
    actual = encoder(name)(pa.array(["skipped", *texts], pa.binary())[1:])
    assert actual.to_pylist() == [
        pack_token_ids(reference_token_ids(name, text)) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_european_characters_match_reference_at_any_word_position(name):
    texts = [f"{char} {char}{char} A{char} {char}b" for char in map(chr, range(0x530))]
    actual = encoder(name)(pa.array(texts, pa.binary()))
    assert actual.to_pylist() == [
        pack_token_ids(reference_token_ids(name, text)) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    actual = build_encoder(json.dumps(config))(pa.array([b"one, two."]))
    assert actual.to_pylist() == [
        pack_token_ids(reference_token_ids("byte_bpe_50k.json", " one, two."))
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(deadline=None, max_examples=300)
@given(TEXTS | st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=1))
@example([*EDGE_CASE_TEXTS[1:], "ab" * 20_000, "=" * 1_001, " " * 333])
def test_backtracking_encoder_matches_tiktoken(name, texts):
    cached_encoder, reference_encoder = both_encoders(name)
    assert cached_encoder(pa.array(texts, pa.binary())).to_pylist() == [
        pack_token_ids(reference_encoder(text)) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, min_size=8),
    st.lists(st.text("abc", max_size=40)),
)
def test_backtracking_encoder_matches_tiktoken_for_arbitrary_ranks(
    merged_tokens, texts
):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    reference_encoder = reference_bpe_encoder(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert byte_bpe.BacktrackingEncoder(tokens)(texts) == list(
        map(reference_encoder, texts)
    )


def test_byte_bpe_round_trips_edge_cases(spark):
    ranks_path, (_, reference_encoder) = tokenizer_path(
        "byte_bpe_50k.tiktoken"
    ), both_encoders("byte_bpe_50k.tiktoken")
    actual = byte_bpe.decode(
        byte_bpe.encode(documents(spark, edge_case_rows()), ranks_path), ranks_path
    ).collect()
    expected = [
        (doc_id, pack_token_ids(reference_encoder(text or "")), (text or "").encode())
        for doc_id, text in edge_case_rows()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert (
        byte_bpe.decode(
            spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids"), ranks_path
        )
        .first()
        .decoded
        == b""
    )


def test_rejects_incomplete_rank_file(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))
