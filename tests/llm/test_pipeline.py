"""Test that each corpus pipeline stage drops or redacts only the rows it targets."""

from collections import Counter

import corpus_pipeline
from gazeloom.runtime import checkpoint_to_parquet
from tests.llm.made_up import (
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    write_corpus,
)


def test_stages_drop_or_redact_only_targeted_rows(spark, tmp_path):
    # The insult and the password are synthetic test data.
    labelled = [
        (1000 + seed, random_text(1000 + seed, 60) + " blockhead" * (seed % 6 == 0))
        for seed in range(300)
    ]
    original = random_text(5, 300)
    toxic_row = (2000, random_text(6, 80) + " blockhead")
    secret_row = (2004, "the password: opensesame")
    rows = [
        *edge_case_rows(),
        *labelled,
        toxic_row,
        (2001, original),
        (2002, original),
        (2003, replace_words(original, 3, 0)),
        secret_row,
    ]
    data_dir = write_corpus(
        tmp_path,
        labels=[(doc_id, int("blockhead" in text)) for doc_id, text in labelled],
    )
    removed_by_stage = {
        "toxicity": [toxic_row, *labelled[::6]],
        "exact_dedup": [
            (2001, original),
            (100, random_text(1, 40)),
            (-3, None),
            (None, None),
        ],
        "jaccard_join": [(2003, replace_words(original, 3, 0))],
        "secret_scan": [secret_row],
    }

    rows_with_length = [(doc_id, text, len(text or "")) for doc_id, text in rows]
    docs, expected = documents(
        spark, rows_with_length, "doc_id long, text string, n_chars int"
    ), Counter(rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = checkpoint_to_parquet(stage(spark, docs, data_dir))
        expected -= Counter(removed_by_stage[name])
        if name == "secret_scan":
            expected[2004, "the password: <SECRET>"] = 1
        assert result.dtypes == docs.dtypes
        assert (
            Counter(map(tuple, result.select("doc_id", "text").collect())) == expected
        ), name
        docs = result
    assert docs.where("n_chars != length(text)").isEmpty()
    first_chunks = pack(spark, docs, data_dir).where("piece = 0").collect()
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        doc_id for doc_id, _ in expected.elements()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
