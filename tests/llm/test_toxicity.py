"""Test that the factorization machine learns interactions and the toxicity model generalizes to held-out data."""

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from gazeloom.llm import factorization, queries, toxicity
from gazeloom.llm.factorization import SparseRows
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    random_text,
    read_texts_by_id,
    write_corpus,
)

ROWS = SparseRows(
    np.array([0, 1, 3, 0, 2, 3, 4]),
    np.array([1, 0.5, 2, 1, 1, -1, 0.3]),
    np.array([0, 3, 7]),
)


def test_linear_time_prediction_matches_explicit_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(5, 4))
    terms = parameters[[0, 1, 3]] * np.array([[1], [0.5], [2]])
    logit = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in itertools.combinations(terms, 2)
    )
    assert factorization.predict_proba(parameters, ROWS)[0] == pytest.approx(
        1 / (1 + np.exp(-logit))
    )


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(0, 0.5, (5, 4))
    labels = np.array([1, 0])

    def loss(params):
        return -np.log(
            np.abs(1 - labels - factorization.predict_proba(params, ROWS))
        ).sum()

    perturbations = 1e-6 * np.eye(20).reshape(20, 5, 4)
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert factorization.gradient(parameters, ROWS, labels)[1].ravel() == pytest.approx(
        expected, abs=1e-6
    )


def test_learns_nonlinear_feature_interaction(spark):
    # Synthetic data: each of two harmless words is toxic only when paired with one of two fictional groups.
    rng = random.Random(0)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(3000)]
    rows = [
        (
            doc_id,
            f"{('soggy', 'dusty')[word]} {('Martians', 'Venusians')[group]} {random_text(doc_id, 6, 'abc')}",
        )
        for doc_id, (word, group) in enumerate(cases)
    ]
    labels = [
        (doc_id, int(word == group)) for doc_id, (word, group) in enumerate(cases)
    ]
    docs = documents(spark, rows)
    model = toxicity.fit(
        docs, spark.createDataFrame(labels[:2500], "doc_id long, toxic int")
    )
    scores = dict(docs.select("doc_id", model.score(spark)).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, label in labels[2500:]])
        > 0.95
    )


def test_handles_edge_cases_dirty_labels_and_single_insult_in_long_text(spark):
    # Synthetic data: "blockhead" is the only insult.
    rows = [
        (1000 + seed, random_text(seed, 40) + " Blockhead!" * (seed % 8 == 0))
        for seed in range(400)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (100, None),
        (1000, 0),
        (-3, 0),
    ]
    docs = documents(
        spark, [*rows, *edge_case_rows(), (5000, random_text(7, 20_000) + " blockhead")]
    )
    labels = documents(spark, labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = docs.select("doc_id", model.score(spark)).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        *range(1000, 1400, 8),
        5000,
    }
    assert np.array_equal(
        toxicity.fit(docs.repartition(5), labels).parameters, model.parameters
    )


def test_held_out_accuracy_without_label_leakage(spark, study, tmp_path):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, study).collect()
    }
    labels = [
        (row["doc_id"], row["toxic"])
        for row in pq.read_table(f"{study}/labels.parquet").to_pylist()
    ]
    held_out = [
        (scores[doc_id], label) for doc_id, label in labels if scores[doc_id].held_out
    ]
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.95
    clean_scores, toxic_scores = (
        [row.score for row, label in held_out if label == target] for target in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9

    flipped_labels = [
        (doc_id, label ^ scores[doc_id].held_out) for doc_id, label in labels
    ]
    data_dir = write_corpus(
        tmp_path, documents=list(read_texts_by_id(study).items()), labels=flipped_labels
    )
    assert {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    } == scores
