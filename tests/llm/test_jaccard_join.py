"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gazeloom.llm import queries
from gazeloom.llm.count_tree import CountTree
from gazeloom.llm.jaccard_join import find_similar_documents
from gazeloom.llm.shingles import SKETCH_CELLS, Similarity
from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    read_texts_by_id,
)

RARITY_SKETCH = np.random.default_rng(0).permutation(SKETCH_CELLS).astype(np.int32)


def assert_equals_all_pairs(actual, rows, similarity):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [brute_force.shingles(text, similarity.words) for _, text in rows]

    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < similarity.percent * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)

    expected = brute_force.reference_connected_components(ids, shingle_sets, is_similar)
    assert (
        Counter((row.doc_id, row.n_links, row.component_id) for row in actual)
        == expected
    )
    assert Counter((row.doc_id, row.n_shingles) for row in actual) == Counter(
        zip(ids, map(len, shingle_sets))
    )


def adversarial_rows():
    base_text = random_text(10, 200)
    boilerplate = random_text(11, 90)
    chain_words = random_text(12, 700).split()
    texts = [
        *[base_text] * 40,
        *[replace_words(base_text, 1 + seed % 5, seed) for seed in range(60)],
        *[
            f"{boilerplate} {random_text(100 + n_extra, n_extra)}"
            for n_extra in range(60)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)],
        *[
            " ".join(random_text(13, 140).split()[: size + 4])
            for size in (63, 64, 79, 80, 100, 125, 126, 128)
        ],
        *[random_text(200 + size, size) for size in range(30)],
    ]
    ids = 1000 + np.random.default_rng(1).permutation(len(texts))
    return [*edge_case_rows(), *zip(ids.tolist(), texts), (None, base_text.upper())]


def test_matches_brute_force_on_duplicates_chains_boilerplate_and_edge_cases(spark):
    actual = find_similar_documents(documents(spark, adversarial_rows())).collect()
    assert_equals_all_pairs(actual, adversarial_rows(), Similarity(5, 80))
    assert all(
        row.kept == (row.doc_id == row.component_id)
        for row in actual
        if row.doc_id != 100
    )
    assert sum(row.kept for row in actual if row.doc_id == 100) == 2


def test_tiling_skewed_blocks_preserves_results(spark, limit_groups):
    limit_groups(30)
    actual = find_similar_documents(
        documents(spark, adversarial_rows()), Similarity(3, 90), chunk_sets=8
    ).collect()
    assert_equals_all_pairs(actual, adversarial_rows(), Similarity(3, 90))


def test_near_duplicates_query_matches_brute_force(spark, small_study):
    actual = queries.near_duplicates(spark, small_study).collect()
    assert_equals_all_pairs(
        actual, list(read_texts_by_id(small_study).items()), Similarity(3, 90)
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 100), st.integers(1, 400), st.floats(0, 1), st.integers(0, 1000))
def test_sets_at_threshold_share_a_blocking_key(percent, n_shared, split, seed):
    # The number of groups grows with the inverse square of the threshold, so cap the set size for low thresholds.
    n_shared = min(n_shared, percent**2 // 8 + 1)
    similarity = Similarity(1, percent)
    n_unshared = n_shared * (100 - percent) // percent
    words = [f"{seed}w{i}" for i in range(n_shared + n_unshared)]
    n_left_only = round(split * n_unshared)
    shingle_sets = [
        similarity.shingles(" ".join(part).encode())
        for part in (words[: n_left_only + n_shared], words[n_left_only:])
    ]
    left_blocks, right_blocks = (
        {
            block
            for level in similarity.levels(len(hashes))
            for block in similarity.blocks(hashes, level, RARITY_SKETCH)
        }
        for hashes in shingle_sets
    )
    assert left_blocks & right_blocks


@pytest.mark.parametrize("n_points", [1, 2, 9, 300])
def test_count_tree_returns_exactly_the_pairs_within_bound(n_points):
    rng = np.random.default_rng(n_points)
    counts = rng.poisson(5, (20, 16))[rng.integers(20, size=n_points)] + rng.poisson(
        1, (n_points, 16)
    )
    tiles = rng.integers(3, size=n_points)
    expected = [
        (i, j)
        for i, j in itertools.combinations(range(n_points), 2)
        if tiles[i] == tiles[j]
        and 100 * counts[[i, j]].min(axis=0).sum()
        >= 85 * counts[[i, j]].max(axis=0).sum()
    ]
    tree = CountTree(counts.astype(np.uint16), tiles, 85)
    assert (
        sorted(
            tuple(sorted(pair))
            for pairs in tree.surviving_pairs()
            for pair in zip(*pairs)
        )
        == expected
    )

    edges = set(expected)
    roots = tree.neighbourhoods()
    components = brute_force.reference_connected_components(
        range(n_points), range(n_points), lambda *pair: pair in edges
    )
    assert all(
        np.flatnonzero(roots == roots[point])[0] == min_id
        for point, _, min_id in components
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        Similarity(percent=0)
