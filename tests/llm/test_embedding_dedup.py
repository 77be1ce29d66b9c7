"""Tests for LSH near-duplicate search against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from gazeloom.llm import queries
from gazeloom.llm.embedding_dedup import PStableLSH, find_similar_vectors
from tests.llm import brute_force
from tests.llm.made_up import documents, write_corpus


def make_pairs_with_cosine(cosine, n_pairs, seed):
    bases = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_pairs, 64, 2))).Q
    return (
        bases[:, :, 0],
        cosine * bases[:, :, 0] + math.sqrt(1 - cosine**2) * bases[:, :, 1],
    )


def is_link(one, other):
    def normalise(vector):
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    one, other = normalise(one), normalise(other)
    return (
        one is not None
        and other is not None
        and len(one) == len(other)
        and one @ other >= 0.95
    )


def test_matches_brute_force_on_clusters_duplicates_and_edge_cases(spark, limit_groups):
    limit_groups(40)
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    vectors = [
        *(centre + 0.25 * rng.normal(size=(90, 16))).tolist(),
        *[centre.tolist()] * 50,
        *rng.normal(size=(40, 16)).tolist(),
        *[[math.cos(step / 4), math.sin(step / 4)] for step in range(12)],
        *[[1.0, 0.0, 0.0, 0.0, 0.0], [19.0, 5.0, 3.0, 2.0, 1.0]],
        *[[1e300, 2e300, 0.0], [1e-300, 2e-300, 0.0]],
        *[None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]] * 2,
    ]
    ids = [None, 7, *rng.permutation(len(vectors) - 2).tolist()]
    embeddings_df = documents(
        spark, zip(ids, vectors), "vec_id long, embedding array<double>"
    )
    actual = find_similar_vectors(
        embeddings_df, PStableLSH(projections=4, miss_rate=1e-9), chunk_vectors=16
    ).collect()
    expected = brute_force.reference_connected_components(ids, vectors, is_link)
    assert (
        Counter((row.vec_id, row.n_links, row.component_id) for row in actual)
        == expected
    )


def test_query_finds_only_pairs_above_threshold(spark, tmp_path):
    vectors = np.concatenate(
        [
            *make_pairs_with_cosine(0.9501, 500, seed=1),
            *make_pairs_with_cosine(0.9499, 500, seed=2),
        ]
    )
    data_dir = write_corpus(tmp_path, embeddings=list(enumerate(vectors.tolist())))
    matched = [
        row
        for row in queries.embedding_duplicates(spark, data_dir).collect()
        if row.n_links
    ]
    assert len(matched) >= 990
    assert all(
        row == (row.vec_id, 1, row.vec_id % 500, row.vec_id < 500) and row.vec_id < 1000
        for row in matched
    )


def test_orthogonal_vectors_rarely_collide():
    left_buckets, right_buckets = map(
        PStableLSH().buckets, make_pairs_with_cosine(0.0, 5000, seed=3)
    )
    assert (left_buckets == right_buckets).any(axis=1).mean() < 0.002


@pytest.mark.parametrize("n_vectors", [0, 10**6, 10**9])
def test_lsh_recall_at_threshold_holds_for_any_corpus_size(n_vectors):
    left_buckets, right_buckets = map(
        PStableLSH().sized_for(n_vectors).buckets,
        make_pairs_with_cosine(0.95, 500, seed=4),
    )
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.99


def test_random_vector_collisions_stay_rare_as_corpus_grows():
    for n_vectors in (200, 2_000, 20_000):
        lsh = PStableLSH(projections=1, miss_rate=0.1).sized_for(n_vectors)
        buckets = lsh.buckets(np.random.default_rng(5).normal(size=(n_vectors, 256)))
        _, bucket_sizes = np.unique(buckets, return_counts=True)
        assert (bucket_sizes * (bucket_sizes - 1)).sum() / buckets.size < 0.15
