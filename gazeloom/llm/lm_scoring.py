"""Train a causal self-attention language model on a corpus and score documents with it.

Texts are tokenized once. Training runs a single epoch split into a few rounds: in each round, every
bounded-size shard trains a local copy of the model, and the parameters are averaged. The model size
depends on the vocabulary size, not on the corpus size.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from gazeloom.llm.attention import Network, Windows
from gazeloom.llm.corpus import select_key_and_text
from gazeloom.llm.reductions import (
    STRIPE_SCHEMA,
    split_into_stripes,
    total,
    train_round,
)
from gazeloom.llm.subwords import ID_DTYPE, encode_batches, broadcast_encoder
from gazeloom.llm.tasks import flatten, sliced, unflatten
from gazeloom.runtime import checkpoint_to_parquet

SMOOTHING = 0.1
_CONTEXT_BUCKETS = 31
_CLUSTERING_PASSES = 10
_ROW_KEY_SCHEMA = "row_key struct<doc_id: long, text_hash: long>"


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters. Consecutive scoring windows share ``overlap`` tokens."""

    width: int = 16
    window: int = 16
    overlap: int = 4
    n_classes: int = 32
    rounds: int = 4
    shard_tokens: int = 2_000_000
    step: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("The overlap must be shorter than the window.")


@dataclass(frozen=True)
class SubwordCorpus:
    """A tokenized corpus, checkpointed as ``rows`` of ``doc_id``, ``row_key``, ``n_subwords`` and ``ids``.

    ``n_ids`` is the vocabulary size including the end-of-text token, which has the highest id.
    """

    rows: DataFrame
    n_ids: int

    @classmethod
    def of(cls, docs: DataFrame, tokenizer_path: str) -> SubwordCorpus:
        """Tokenize documents without truncation. A null or empty text yields only the end-of-text token."""
        end_id = Tokenizer.from_file(tokenizer_path).get_vocab_size()
        encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
        id_dtype = _id_type(end_id + 1)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in encode_batches(batches, encoder.get(), end_id):
                ids, offsets = flatten(batch["ids"], ID_DTYPE)
                packed_ids = unflatten(ids.astype(id_dtype), offsets)
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"],
                        "n_subwords": np.diff(offsets),
                        "ids": packed_ids,
                    }
                )

        encoded_df = checkpoint_to_parquet(
            select_key_and_text(docs).mapInArrow(
                encode_partition, f"{_ROW_KEY_SCHEMA}, n_subwords long, ids binary"
            )
        )
        return cls(encoded_df.withColumn("doc_id", col("row_key.doc_id")), end_id + 1)

    def where(self, condition: Column) -> SubwordCorpus:
        """Filter the corpus by a condition on ``doc_id``."""
        return replace(self, rows=self.rows.where(condition))


@dataclass(frozen=True)
class LanguageModel:
    """A class-based language model: a trained network plus each token's log probability within its class."""

    network: Network
    parameters: np.ndarray
    log_shares: np.ndarray
    overlap: int

    def log10_chances(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text delimited by ``offsets``, including its end-of-text token."""
        windows = Windows.of(ids, offsets, self.network.window, self.overlap)
        class_log_probs = self.network.log_chances(
            self.network.weights(self.parameters), windows.tokens
        )
        return np.add.reduceat(
            class_log_probs[windows.counted] + self.log_shares[ids], offsets[:-1]
        ) / math.log(10)

    def score(self, corpus: SubwordCorpus) -> DataFrame:
        """Return ``doc_id``, ``row_key``, ``n_subwords``, ``score`` (log10 probability) and ``perplexity`` per row."""
        id_dtype = _id_type(corpus.n_ids)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "ids"):
                scores = self.log10_chances(*flatten(batch["ids"], id_dtype))
                yield batch.drop_columns("ids").append_column("score", pa.array(scores))

        encoded_df = corpus.rows.select("row_key", "n_subwords", "ids")
        scored_df = encoded_df.mapInArrow(
            score_partition, f"{_ROW_KEY_SCHEMA}, n_subwords long, score double"
        )
        return scored_df.selectExpr(
            "row_key.doc_id", "*", "pow(10, -score / n_subwords) AS perplexity"
        )


def train(corpus: SubwordCorpus, settings: Settings = Settings()) -> LanguageModel:
    """Train a language model on every token in ``corpus``. An empty corpus yields a uniform distribution.

    Duplicate rows (same id and text) all count towards token frequencies, but are deduplicated for network training.
    """
    context_counts = _count_contexts(corpus)
    id_dtype = _id_type(corpus.n_ids)
    token_class = _cluster_tokens(context_counts, settings.n_classes)
    token_counts = context_counts.sum(axis=1) + SMOOTHING
    class_counts = np.bincount(token_class, token_counts)
    network = Network(token_class, settings.width, settings.window)

    def update_parameters(
        parameters: np.ndarray, shard: pa.RecordBatch, learning_rate: float
    ) -> None:
        windows = Windows.of(
            *flatten(shard["ids"], id_dtype), settings.window, overlap=0
        )
        network.train(parameters, windows, learning_rate, settings.seed)

    parameters = network.initial(class_counts / class_counts.sum(), settings.seed)
    n_shards = max(
        2, math.ceil(context_counts.sum() / settings.rounds / settings.shard_tokens)
    )
    examples_df = corpus.rows.select(
        xxhash64("row_key", lit(settings.seed)).alias("draw"), "ids"
    )
    for round_idx in range(settings.rounds):
        round_df = examples_df.where(
            pmod(xxhash64("draw"), lit(settings.rounds)) == round_idx
        )
        learning_rate = settings.step / (1 + round_idx)
        parameters = train_round(
            round_df,
            n_shards,
            parameters,
            functools.partial(update_parameters, learning_rate=learning_rate),
        )
    return LanguageModel(
        network,
        parameters,
        np.log(token_counts / class_counts[token_class]),
        settings.overlap,
    )


def _id_type(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 1 << 16 else ID_DTYPE


def _count_contexts(corpus: SubwordCorpus) -> np.ndarray:
    """Count the occurrences of each token by the hash bucket of the preceding token."""
    size = corpus.n_ids * _CONTEXT_BUCKETS
    id_dtype = _id_type(corpus.n_ids)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in sliced(batches, "ids"):
            ids, _ = flatten(batch["ids"], id_dtype)
            np.add.at(
                counts,
                ids.astype(np.intp) * _CONTEXT_BUCKETS
                + np.roll(ids, 1) % _CONTEXT_BUCKETS,
                1,
            )
        if counts.any():
            yield split_into_stripes(counts)

    return total(
        corpus.rows.select("ids").mapInArrow(count_partition, STRIPE_SCHEMA), size
    ).reshape(corpus.n_ids, _CONTEXT_BUCKETS)


def _cluster_tokens(context_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens by context distribution with cross-entropy k-means, initialized from the most frequent tokens."""
    context_counts = context_counts.astype(np.float64)
    most_frequent = np.argsort(-context_counts.sum(axis=1), kind="stable")[:n_classes]
    centroids = context_counts[most_frequent]
    for _ in range(_CLUSTERING_PASSES):
        centroids += SMOOTHING
        token_class = (
            context_counts @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        centroids = np.stack(
            [
                np.bincount(token_class, bucket_counts, n_classes)
                for bucket_counts in context_counts.T
            ],
            axis=1,
        )
    # Assign one frequent token to each empty class so the network can distinguish those tokens.
    empty_classes = np.setdiff1d(np.arange(len(most_frequent)), token_class)
    token_class[most_frequent[: len(empty_classes)]] = empty_classes
    return np.unique(token_class, return_inverse=True)[1]
