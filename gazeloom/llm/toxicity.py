"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise factors capture words that are harmless alone but toxic in combination, such as an insult next to
the mention of a group. Most terms share hashed feature slots and are normalised to unit length, regardless of
text length. Terms that are significantly more frequent in toxic texts are *selected*: each gets a dedicated
slot with an unnormalised value, so a single insult is not diluted by thousands of other words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    log,
    when,
    xxhash64,
)

from gazeloom.llm import factorization
from gazeloom.llm.corpus import select_id_and_text, to_utf8_bytes
from gazeloom.llm.reductions import train_round
from gazeloom.llm.tasks import lengths_to_offsets, flatten, map_slices, unflatten
from gazeloom.runtime import checkpoint_to_parquet

N_SLOTS, SLOT_TYPE = 1 << 16, "<u2"
MAX_SELECTED_TERMS = 4_096
FULL_STRENGTH = 4
SHARD_ROWS = 4_096
_WORD = re.compile(r"\w+")


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit hashes of the distinct case-folded words in each text."""
    terms = [
        dict.fromkeys(_WORD.findall(text.decode(errors="replace").casefold()))
        for text in texts.to_pylist()
    ]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, chain.from_iterable(terms))),
        np.uint64,
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, terms))), hashes.view(np.int64)
    )


@dataclass(frozen=True)
class FeatureSlots:
    """A mapping from term hashes to feature slots.

    Slot 0 is the bias. Next come the selected terms, with their sorted hashes in ``marked`` and their
    feature values in ``strengths``. All other terms are hashed into the remaining slots.
    """

    marked: np.ndarray
    strengths: np.ndarray

    def of(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed slot indices."""
        terms = hashed_terms(texts)
        hashes = terms.values.to_numpy()
        offsets = terms.offsets.to_numpy()
        positions = np.searchsorted(self.marked, hashes)
        is_selected = np.append(self.marked, 0)[positions] == hashes
        slots = 1 + np.where(
            is_selected,
            positions,
            len(self.marked) + hashes % (N_SLOTS - 1 - len(self.marked)),
        )
        return unflatten(
            np.insert(slots.astype(SLOT_TYPE), offsets[:-1], 0),
            offsets + np.arange(len(offsets)),
        )

    def rows(self, packed: pa.Array) -> factorization.SparseRows:
        """Convert packed slot indices to sparse rows of feature values."""
        slots, offsets = flatten(packed, SLOT_TYPE)
        lengths = np.diff(offsets)
        values = np.repeat(lengths**-0.5, lengths).astype(np.float32)
        is_dedicated = slots <= len(self.marked)
        values[is_dedicated] = np.append(1, self.strengths)[slots[is_dedicated]]
        return factorization.SparseRows(slots, values, offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model, about a megabyte in size."""

    slots: FeatureSlots
    parameters: np.ndarray

    def score(self, spark: SparkSession, text: str | Column = "text") -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts are scored as having no words."""
        params_bc = spark.sparkContext.broadcast(self.parameters)
        encode = self.slots.of
        to_rows = self.slots.rows

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return map_slices(
                texts,
                lambda chunk: factorization.predict_proba(
                    params_bc.value, to_rows(encode(chunk))
                ),
            )

        return toxicity(to_utf8_bytes(text))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    n_factors: int = 4,
    rounds: int = 3,
    epochs: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents in ``labels`` (``doc_id``, ``toxic``), sampling at most ``max_labels`` by hash.

    Label rows containing a null are dropped, an id is toxic if any of its labels is, and identical
    texts are deduplicated. With no training examples, the model scores every text near 0.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic") > 0).cast("int").alias("label")
    )
    sampled = checkpoint_to_parquet(
        doc_labels.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_labels)
    )
    by_text = (
        select_id_and_text(docs)
        .join(broadcast(sampled), "doc_id")
        .groupBy(xxhash64("text"), "label")
    )
    deduped = checkpoint_to_parquet(
        by_text.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
        .distinct()
    )
    examples = select_id_and_text(docs).join(broadcast(deduped), "doc_id")

    n_rows, n_toxic = examples.select(count("*"), count_if(col("label") == 1)).first()
    slots = _select_terms(examples, n_rows, n_toxic)
    initial_params = factorization.initial(N_SLOTS, n_factors, seed)
    initial_params[0, 0] = math.log((n_toxic + 0.01) / (n_rows - n_toxic + 1))

    @arrow_udf("binary")
    def encode_slots(texts: pa.Array) -> pa.Array:
        return map_slices(texts, slots.of)

    def train_shard(parameters: np.ndarray, shard: pa.RecordBatch) -> None:
        rows = slots.rows(shard["slots"])
        labels = shard["label"].to_numpy()
        factorization.train(parameters.reshape(N_SLOTS, -1), rows, labels, epochs)

    shuffle_key = xxhash64("doc_id", "text", lit(seed)).alias("draw")
    encoded = checkpoint_to_parquet(
        examples.select(
            shuffle_key, "label", encode_slots("text").alias("slots")
        ).distinct()
    )
    parameters = initial_params.ravel()
    for _ in range(rounds):
        parameters = train_round(
            encoded, max(2, math.ceil(n_rows / SHARD_ROWS)), parameters, train_shard
        )
    return ToxicityModel(slots, parameters.reshape(N_SLOTS, -1))


def _select_terms(examples: DataFrame, n_rows: int, n_toxic: int) -> FeatureSlots:
    """Select terms with Dunning's log-likelihood ratio test.

    A term's strength grows with how far it lifts the toxic rate towards 1.
    """
    if not 0 < n_toxic < n_rows:
        return FeatureSlots(np.zeros(0, np.int64), np.zeros(0))

    @arrow_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return map_slices(texts, hashed_terms)

    base_rate = n_toxic / n_rows
    doc_freq = col("seen")
    toxic_freq = col("toxic")
    observed_and_expected = [
        (toxic_freq, doc_freq * base_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - base_rate)),
        (n_toxic - toxic_freq, (n_rows - doc_freq) * base_rate),
        (
            n_rows - n_toxic - doc_freq + toxic_freq,
            (n_rows - doc_freq) * (1 - base_rate),
        ),
    ]
    llr = 2 * sum(
        when(n > 0, n * log(n / expected)).otherwise(0)
        for n, expected in observed_and_expected
    )
    # Smooth more on larger training sets: they contain more rare terms that look toxic by chance,
    # and a long non-toxic text would accumulate many of them.
    lift = (toxic_freq - doc_freq * base_rate) / (
        (doc_freq + math.sqrt(n_toxic) / 4) * (1 - base_rate)
    )
    selected = (
        examples.select(explode_outer(extract_terms("text")).alias("term"), "label")
        .groupBy("term")
        .agg(count("term").alias("seen"), F.sum("label").alias("toxic"))
        .where(
            when(
                (doc_freq > 0) & (toxic_freq > doc_freq * base_rate),
                llr >= 2 * math.log(n_rows),
            )
        )
        .orderBy(llr.desc(), "term")
        .limit(MAX_SELECTED_TERMS)
        .select("term", (FULL_STRENGTH * lift * lift).alias("strength"))
        .toArrow()
        .sort_by("term")
    )
    return FeatureSlots(selected["term"].to_numpy(), selected["strength"].to_numpy())
