"""Test directly addressable codes and the token store that uses them to persist a corpus."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gazeloom.llm import direct_codes
from gazeloom.llm.token_store import TokenStore
from tests.llm.brute_force import reference_token_ids, pack_token_ids, tokenizer_path
from tests.llm.made_up import documents, edge_case_rows, random_text

WIDTHS = st.sampled_from([direct_codes.DEFAULT_WIDTHS, (8,) * 4, (1, 2, 4, 8, 1, 8, 8)])


@given(st.integers(0, 1500), st.integers(0, 32), WIDTHS)
def test_full_decode_and_random_access_return_original_values(size, max_bits, widths):
    rng = np.random.default_rng(size)
    values = rng.integers(1 << rng.integers(max_bits + 1, size=size)).astype(np.uint32)
    levels = direct_codes.encode(values, widths)
    positions = rng.permutation(size)
    assert np.array_equal(direct_codes.decode(levels), values)
    assert np.array_equal(direct_codes.decode_at(levels, positions), values[positions])


def test_encodes_known_values_and_rejects_overflow():
    first, second, third = direct_codes.encode(
        np.array([0x5, 0x123, 0xFF, 0xC0DE], np.uint32)
    )
    assert (first.chunks, first.bitmap[0]) == (b"\x05\x23\xff\xde", 0b1010)
    assert (second.chunks, second.bitmap[0]) == (b"\x01", 0b10)
    assert (third.chunks, third.bitmap) == (b"\x0c", b"")
    with pytest.raises(ValueError, match="more than 8 bits"):
        direct_codes.encode(np.array([256], np.uint32), [4, 4])


def test_store_orders_documents_and_supports_random_access(
    spark, tmp_path, limit_groups
):
    limit_groups(10)
    rows = [
        *edge_case_rows(),
        *[(900 - seed, random_text(seed, seed)) for seed in range(80)],
    ]
    write_args = (
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path("word_bpe_49k.json"),
        1,
    )
    TokenStore.write(*write_args, segment_tokens=200)
    store, all_tokens, expected = TokenStore(spark, str(tmp_path)), [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*reference_token_ids("word_bpe_49k.json", text), 1]
        expected.append((doc_id, len(all_tokens), len(ids), pack_token_ids(ids)))
        all_tokens += ids
    assert sorted(store.documents().collect(), key=lambda row: row.start) == expected

    valid_positions = [*range(0, len(all_tokens), 37), len(all_tokens) - 1]
    positions_df = spark.createDataFrame(
        [(position,) for position in (*valid_positions, 0, -1, None, len(all_tokens))],
        "position long",
    )
    assert sorted(store.tokens_at(positions_df).collect()) == sorted(
        {(position, all_tokens[position]) for position in valid_positions}
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(*write_args)
