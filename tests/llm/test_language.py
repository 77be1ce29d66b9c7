"""Tests for compression-based language identification: held-out accuracy, rejection and edge cases."""

import zlib

import pyarrow.parquet as pq

from gazeloom.llm import language, queries
from tests.llm.made_up import documents, edge_case_rows, random_text

# Alphabets of two synthetic test languages.
LETTERS_BY_LANGUAGE = {"aa": "aeiklm", "oo": "ourstv"}


def test_held_out_accuracy(spark, study):
    labels_by_id = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{study}/documents.parquet").to_pylist()
    }
    predictions = queries.language_id(spark, study).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels_by_id[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_classifies_on_full_text_and_rejects_low_margin_predictions(spark):
    examples = [
        (seed, random_text(seed, 80, letters), lang)
        for lang, letters in LETTERS_BY_LANGUAGE.items()
        for seed in range(300)
    ]
    examples += [
        (None, "a lake", "aa"),
        (1, None, "unseen"),
        (2, "123", "unseen"),
        (3, "no label", None),
    ]
    labelled_df = documents(spark, examples, "doc_id long, text string, lang string")
    dictionaries = language.fit_dictionaries(labelled_df, sample_size=100)
    assert list(dictionaries) == ["aa", "oo"] and all(
        len(content) <= 25_600 for content in dictionaries.values()
    )
    assert (
        language.fit_dictionaries(labelled_df.repartition(5), sample_size=100)
        == dictionaries
    )

    mostly_oo = f"{random_text(-1, 60, LETTERS_BY_LANGUAGE['aa'])} {random_text(1002, 900, LETTERS_BY_LANGUAGE['oo'])}"
    rows = [
        (1000, random_text(1001, 50, LETTERS_BY_LANGUAGE["aa"])),
        (1001, mostly_oo),
        (1002, "日本語のテキスト"),
        (1003, "12 + 34"),
    ]
    predictions = language.identify_language(
        documents(spark, [*rows, *edge_case_rows()]), dictionaries
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) + len(edge_case_rows())
    assert [by_id[doc_id].language for doc_id, _ in rows] == ["aa", "oo", "und", "und"]
    assert by_id[1002][1:] == ("aa", 0, "und")
    assert by_id[1003][1:] == by_id[-3][1:] == by_id[-2][1:] == ("und", 0, "und")


def test_handles_one_or_zero_languages():
    assert language.LanguageCompressors({"aa": b"a"}).closest(b"text") == ("aa", 1)
    assert language.LanguageCompressors({}).closest(b"text") == ("und", 0)
