"""Tests for connected components, block tiling, rebatching and cross-task aggregation."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from gazeloom.llm import linking
from gazeloom.llm.reductions import train_round
from gazeloom.llm.tasks import rebatch_by_key


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *[(999, leaf) for leaf in range(500, 600)],
        (2000, 2000),
    ]
    roots = dict(
        linking.connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
    }


def test_skewed_block_splits_into_small_tiles_covering_each_pair_once(spark):
    block_df = spark.range(60).selectExpr("id AS node", "0L AS block")
    assignments = linking.assign_tiles(block_df, lit(1 / 10)).collect()
    pair_counts = Counter(
        frozenset([left.node, right.node])
        for left, right in itertools.combinations(assignments, 2)
        if left.tile == right.tile and left.side + right.side == 0
    )
    assert pair_counts == Counter(map(frozenset, itertools.combinations(range(60), 2)))
    assert max(Counter(row.tile for row in assignments).values()) <= 35


def test_rebatch_splits_on_key_boundaries():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [2], [2, 3, 4], [4, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4, 4, 4],
    ]


def test_train_round_averages_shards_and_deduplicates_examples(spark):
    def add_shard_sum(parameters, shard):
        parameters += sum(shard["draw"].to_pylist())

    examples = spark.createDataFrame(
        [(value,) for value in (1, 2, 3, 4, 4, 4)], "draw long"
    )
    assert set(
        train_round(examples, 2, np.ones(10_000, np.float32), add_shard_sum)
    ) == {1 + (4 + 6) / 2}
