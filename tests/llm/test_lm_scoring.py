"""The attention model is a proper, causal language model that learns; the word baseline is exact."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from gazeloom.llm import lm_scoring
from gazeloom.llm.attention import Network, Windows
from gazeloom.llm.unigrams import UnigramModel
from tests.llm import brute_force
from tests.llm.made_up import documents, edge_case_rows, random_text

NETWORK = Network(token_class=np.array([0, 1, 2, 0, 1, 2, 2]), width=4, window=6)
IN_CLASS_LOG_PROBS = np.log([0.5, 0.25, 0.2, 0.5, 0.75, 0.3, 0.5])
END_TOKEN_ID = 6


def random_parameters():
    return np.random.default_rng(0).normal(
        0, 0.7, len(NETWORK.initial(np.ones(3) / 3, 0))
    )


def next_token_probability(weights, context, token):
    embedded = weights.embeddings[context]
    attention = np.exp(
        embedded @ (embedded[-1] @ weights.query_key)
        + weights.position_bias[len(embedded) - 1, : len(embedded)]
    )
    hidden = np.tanh(
        embedded[-1] + attention / attention.sum() @ embedded @ weights.value
    )
    exp_logits = np.exp(weights.output @ [*hidden[:-1], 1])
    return (
        exp_logits[NETWORK.token_class[token]]
        / exp_logits.sum()
        * math.exp(IN_CLASS_LOG_PROBS[token])
    )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_batched_scoring_matches_token_by_token_scoring(overlap):
    rng = random.Random(1)
    parameters = random_parameters()
    stride = NETWORK.window - overlap
    sequences = [
        [*rng.choices(range(END_TOKEN_ID), k=size), END_TOKEN_ID] for size in range(20)
    ]
    expected = []
    for sequence in sequences:
        starts = [
            max(0, position - overlap) // stride * stride
            for position in range(len(sequence))
        ]
        contexts = [
            [END_TOKEN_ID, *sequence][start : position + 1]
            for position, start in enumerate(starts)
        ]
        probs = [
            next_token_probability(NETWORK.weights(parameters), *step)
            for step in zip(contexts, sequence)
        ]
        expected.append(np.log10(probs).sum())
    model = lm_scoring.LanguageModel(NETWORK, parameters, IN_CLASS_LOG_PROBS, overlap)
    assert model.log10_chances(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    ) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one():
    tokens = np.array(
        [[END_TOKEN_ID, 0, 3, 1, 4, 2, next_token] for next_token in range(7)]
    )
    probs = np.exp(
        NETWORK.log_chances(NETWORK.weights(random_parameters()), tokens)[:, -1]
        + IN_CLASS_LOG_PROBS
    )
    assert probs.sum() == pytest.approx(1)


def test_gradients_match_finite_differences():
    parameters = random_parameters()
    tokens, loss_mask = Windows.of(
        np.array([0, 3, 1, END_TOKEN_ID, 2, 2, 5, 4, 0, 1, 3, END_TOKEN_ID]),
        np.array([0, 4, 12]),
        6,
        0,
    )

    def loss(params):
        return -NETWORK.log_chances(NETWORK.weights(params), tokens)[loss_mask].mean()

    *dense_grads, token_grads = NETWORK.gradients(
        NETWORK.weights(parameters), tokens, loss_mask
    )
    embedding_grads = np.eye(7)[tokens[:, :-1].ravel()].T @ token_grads
    perturbations = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert np.concatenate([*dense_grads, embedding_grads], axis=None) == pytest.approx(
        expected, abs=1e-6
    )


def test_model_learns_context_beyond_previous_token(spark):
    def make_text(seed, repeat_colour):
        rng = random.Random(seed)
        colours = ["red", "green", "blue", "black"]
        first_words = rng.choices(colours, k=200)
        return " ".join(
            f"{colour} is very {colour if repeat_colour else rng.choice(colours)} ."
            for colour in first_words
        )

    rows = [(1000 + seed, make_text(seed, True)) for seed in range(1500)]
    docs = documents(
        spark,
        [
            *rows,
            (500, make_text(-1, True)),
            (501, make_text(-1, False)),
            *edge_case_rows(),
        ],
    )
    corpus = lm_scoring.SubwordCorpus.of(
        docs, brute_force.tokenizer_path("word_bpe_49k.json")
    )
    model = lm_scoring.train(
        corpus.where(col("doc_id") >= 1000), lm_scoring.Settings(rounds=2)
    )
    scores = model.score(corpus).collect()
    assert len(scores) == docs.count() and all(
        -math.inf < row.score < 0 for row in scores
    )
    perplexity = {row.doc_id: row.perplexity for row in scores}
    # A bigram model faces a four-way choice for two of every five tokens, giving a perplexity of 4 ** (2 / 5).
    assert perplexity[500] < 1.6 < 4 ** (2 / 5) < perplexity[501]


@pytest.mark.parametrize("broadcast_bytes", [0, 300, 1 << 20])
def test_unigram_scores_match_reference_across_broadcast_limits(spark, broadcast_bytes):
    train_rows = [
        *edge_case_rows(),
        *[(200 + seed, random_text(seed, 50, "abC")) for seed in range(20)],
    ]
    rows = [*train_rows, (300, "never seen, never one")]
    counts = Counter(
        token for _, text in train_rows for token in [*brute_force.words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_per_doc = [
        np.array([counts[token] for token in [*brute_force.words(text), None]])
        for _, text in rows
    ]
    expected = [
        (len(freqs), np.count_nonzero(freqs), np.log10((freqs + 0.1) / total).sum())
        for freqs in freqs_per_doc
    ]
    actual = (
        UnigramModel.fit(documents(spark, train_rows))
        .score(documents(spark, rows), broadcast_bytes)
        .collect()
    )
    assert np.array(sorted(row[1:] for row in actual)) == pytest.approx(
        np.array(sorted(expected))
    )
