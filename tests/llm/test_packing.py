"""Test best-fit bin packing against a linear search, and packed sequences against reference token IDs."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gazeloom.llm import packing
from gazeloom.runtime import checkpoint
from tests.llm.brute_force import reference_token_ids, pack_token_ids, tokenizer_path
from tests.llm.made_up import documents, edge_case_rows, random_text
from tests.running import get_query_plan


@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=80), st.just(capacity)
        )
    )
)
def test_best_fit_selects_fullest_bin_with_room(case):
    (lengths, capacity), bin_loads = case, []
    for length, bin_index, offset in zip(
        lengths, *packing.best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += length


def test_best_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_fit([9], 8)


def test_chunking_and_packing_are_lossless_on_edge_cases(spark):
    boundary_rows = [(500 + size, " the" * size) for size in (62, 63, 64, 127)]
    rows = [
        *edge_case_rows(),
        *boundary_rows,
        *[(1000 + seed, random_text(seed, seed % 40)) for seed in range(400)],
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids("byte_bpe_50k.json", text), 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(0, end - 64)
            expected[
                doc_id, chunk_index, start, end - start, pack_token_ids(ids[start:end])
            ] += 1

    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows),
        tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
        capacity=64,
    )
    packed_df = checkpoint(packing.pack(chunks_df, 64, shard_pieces=500))
    actual = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert Counter(row[:5] for row in actual) == expected

    sequences = {}
    for row in actual:
        assert 4 * row.offset == len(sequences.setdefault(row.sequence_id, b""))
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.01 * sum(row.length for row in actual) / 64
    assert (
        dict(packing.build_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_passthrough_columns_bypass_packing_udf(spark):
    columns = ["CAST(NULL AS BIGINT) AS doc_id", "0 AS piece", "4L AS length"]
    conflicting_columns = ["id AS row_no", "-id AS shard", "'old' AS offset"]
    packed_df = packing.pack(
        spark.range(6).selectExpr(*columns, *conflicting_columns), capacity=8
    )
    [udf_input] = re.findall(
        r"\) FlatMapGroupsInArrow\nInput \[\d+\]: \[(.*)\]", get_query_plan(packed_df)
    )
    assert set(re.findall(r"(\w+)#", udf_input)) == {
        "shard",
        "row_no",
        "length",
        "doc_id",
        "piece",
    }
    actual = packed_df.collect()
    assert sorted((row.row_no, row.shard) for row in actual) == [
        (i, -i) for i in range(6)
    ]
    assert sorted((row.sequence_id, row.offset) for row in actual) == [
        (0, 0),
        (0, 4),
        (1, 0),
        (1, 4),
        (2, 0),
        (2, 4),
    ]
