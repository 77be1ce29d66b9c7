"""Test the predefined corpus queries against reference SQL and reference tokenizers."""

import hashlib
import itertools
import re
import zlib

import duckdb
import pyarrow as pa
import pytest

from gazeloom.llm import queries, queries_sql
from tests.llm.brute_force import reference_token_ids, pack_token_ids
from tests.llm.made_up import read_texts_by_id


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.lm_scores, queries_sql.WORD_BASELINE_SCORES),
    ],
    ids=["exact duplicates", "word baseline"],
)
def test_queries_match_reference_sql(spark, small_study, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_study}/documents.parquet'"
    )
    flags = [
        {"doc_id": doc_id, "held_out": zlib.crc32(b"%d" % doc_id) % 10 == 0}
        for doc_id in read_texts_by_id(small_study)
    ]
    connection.register("held_out_flags", pa.Table.from_pylist(flags))
    expected = connection.sql(f"FROM ({sql}) ORDER BY doc_id")
    actual = sorted(query(spark, small_study).select(expected.columns).collect())
    assert list(map(tuple, actual)) == [
        pytest.approx(row) for row in expected.fetchall()
    ]


def test_token_checksums_match_reference(spark, small_study):
    texts = dict(sorted(read_texts_by_id(small_study).items()))
    word_bpe_ids = [
        [*reference_token_ids("word_bpe_49k.json", text), 1] for text in texts.values()
    ]
    starts = itertools.accumulate(map(len, word_bpe_ids), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in zip(texts, starts, word_bpe_ids)
    ]
    assert sorted(queries.token_files(spark, small_study).collect()) == expected

    byte_bpe_ids = {
        doc_id: reference_token_ids("byte_bpe_50k.json", text)
        for doc_id, text in texts.items()
    }
    assert sorted(queries.bpe_round_trip(spark, small_study).collect()) == [
        (
            doc_id,
            len(byte_bpe_ids[doc_id]),
            *[
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(byte_bpe_ids[doc_id]), text.encode())
            ],
        )
        for doc_id, text in texts.items()
    ]

    plan = queries.packing_plan(spark, small_study).collect()
    n_tokens = sum(map(len, byte_bpe_ids.values())) + len(byte_bpe_ids)
    assert all(
        row.ids_crc32
        == zlib.crc32(
            pack_token_ids([*byte_bpe_ids[row.doc_id], 2][row.start :][: row.length])
        )
        for row in plan
    )
    assert sum(row.length for row in plan) == n_tokens
    assert len({row.sequence_id for row in plan}) < 1.03 * n_tokens / 1024
