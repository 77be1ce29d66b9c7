"""A smoothed word unigram model, used as the baseline for language-model scores.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end-of-text token.
Word counts stay in a DataFrame. A bounded set of the most frequent words is broadcast and the rest
are joined, so frequent words never skew the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from gazeloom.llm.corpus import select_key_and_text
from gazeloom.llm.tasks import lengths_to_offsets, sliced
from gazeloom.runtime import checkpoint_to_parquet

SMOOTHING = 0.1
BROADCAST_BYTES = 16 << 20
_SLICE_BYTES = 12 << 20
_DOC_COUNTS_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, n_words long, n_common long, log_common double,"
    " rare array<binary>"
)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts, returning a flat array of words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = word_lists.flatten().view(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


@dataclass(frozen=True)
class UnigramModel:
    """Checkpointed word ``counts`` (``word``, ``n``), plus the end-of-text, total and distinct token counts."""

    counts: DataFrame
    n_ends: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in all rows. A null or blank text contributes only an end-of-text token."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text", _SLICE_BYTES):
                yield pa.record_batch(
                    _words(batch["text"])[0].value_counts().flatten(), ["word", "n"]
                )

        partial_counts = (
            select_key_and_text(docs)
            .select("text")
            .mapInArrow(count_words, "word binary, n long")
        )
        counts = checkpoint_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        n_ends = docs.count()
        n_words, n_distinct = counts.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        return cls(counts, n_ends, n_words + n_ends, n_distinct + (n_ends > 0))

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``row_key``, ``n_tokens``, ``n_known`` (in vocabulary) and ``score`` (log10 probability) per row."""
        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            self._most_frequent(broadcast_bytes)
        )

        def score_frequent_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            log_freqs = np.log10(frequent_bc.value["n"].to_numpy() + SMOOTHING)
            for batch in sliced(batches, "text", _SLICE_BYTES):
                words, doc_idx = _words(batch["text"])
                vocab_idx = (
                    pc.index_in(words, value_set=frequent_bc.value["word"])
                    .fill_null(-1)
                    .to_numpy()
                )
                n_words, n_rare = (
                    np.bincount(idx, minlength=batch.num_rows)
                    for idx in (doc_idx, doc_idx[vocab_idx < 0])
                )
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"],
                        "n_words": n_words,
                        "n_common": n_words - n_rare,
                        "log_common": np.bincount(
                            doc_idx, np.append(log_freqs, 0)[vocab_idx], batch.num_rows
                        ).astype(float),
                        "rare": pa.ListArray.from_arrays(
                            lengths_to_offsets(n_rare), words.filter(vocab_idx < 0)
                        ),
                    }
                )

        doc_counts = select_key_and_text(docs).mapInArrow(
            score_frequent_words, _DOC_COUNTS_SCHEMA
        )
        doc_counts = checkpoint_to_parquet(
            doc_counts.withColumn("row", monotonically_increasing_id())
        )
        rare_counts = (
            doc_counts.select("row", explode("rare").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("n") + SMOOTHING)).alias("log_found"),
            )
        )
        n_tokens = col("n_words") + 1
        n_seen = col("n_common") + zeroifnull("n_found")
        log_unseen = (col("n_words") - n_seen) * np.log10(SMOOTHING)
        log_counts = (
            col("log_common")
            + zeroifnull("log_found")
            + log_unseen
            + np.log10(self.n_ends + SMOOTHING)
        )
        log_total = np.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return doc_counts.join(rare_counts, "row", "left").select(
            "row_key",
            n_tokens.alias("n_tokens"),
            (n_seen + int(self.n_ends > 0)).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("score"),
        )

    def _most_frequent(self, max_bytes: int) -> pa.Table:
        """Return the most frequent words, taking as many whole log2 frequency buckets as fit in ``max_bytes``."""
        bucket = floor(log2("n"))
        sizes = sorted(
            self.counts.groupBy(bucket).agg(F.sum(length("word") + 12)).collect(),
            reverse=True,
        )
        n_buckets = np.searchsorted(
            lengths_to_offsets([size for _, size in sizes])[1:], max_bytes, "right"
        )
        return (
            self.counts.where(bucket.isin([key for key, _ in sizes[:n_buckets]]))
            .toArrow()
            .combine_chunks()
        )
