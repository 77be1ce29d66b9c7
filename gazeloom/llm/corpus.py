"""Column conventions for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from gazeloom.operators.lookup import lookup_join
from gazeloom.runtime import checkpoint_to_parquet


def to_utf8_bytes(text: str | Column = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as non-null binary."""
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))


def is_held_out(n_buckets: int) -> Column:
    """Check whether ``doc_id`` hashes to the bucket held out for evaluation. Return false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_buckets == 0, lit(False))


def row_key() -> Column:
    """Build a null-safe join key from the id and a text hash, to distinguish documents with duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(to_utf8_bytes()).alias("text_hash"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select ``row_key``, along with ``text`` as non-null binary."""
    return docs.select(row_key().alias("row_key"), to_utf8_bytes().alias("text"))


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected by ``decisions`` (``row_key``, ``kept``), preserving all columns.

    Rows with the same id and text but conflicting decisions are deduplicated to exactly one row.
    """
    decisions_by_key = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("some"), bool_and("kept").alias("all")
    )
    affected_keys = checkpoint_to_parquet(decisions_by_key.where(~col("all")))
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    unaffected_docs = lookup_join(
        keyed_docs,
        affected_keys.select("row_key"),
        ["row_key"],
        "left_anti",
        is_stored=True,
    )
    conflicting_keys = affected_keys.where(col("some")).select("row_key")
    duplicates = lookup_join(
        keyed_docs, conflicting_keys, ["row_key"], "left_semi", is_stored=True
    )
    deduplicated = duplicates.groupBy("row_key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unaffected_docs.unionByName(deduplicated).select("row.*")
