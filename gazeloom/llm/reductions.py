"""Distributed summation of fixed-size vectors, and model training by parameter averaging.

Each task splits its vector into stripes, which are shuffled and summed by stripe. The values are
integers, so the sum is deterministic regardless of task completion order or retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from gazeloom.llm.tasks import iter_matrices_by_length, unflatten
from gazeloom.runtime import broadcast

STRIPE_SCHEMA = "stripe_start long, numbers binary"
_STRIPE_SIZE = 1 << 12
_FIXED_POINT_SCALE = 1 << 20


def split_into_stripes(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's integer vector into rows matching :data:`STRIPE_SCHEMA`."""
    starts = np.arange(0, len(vector), _STRIPE_SIZE)
    stripes = unflatten(vector.astype("<i8"), np.append(starts, len(vector)))
    return pa.record_batch({"stripe_start": starts, "numbers": stripes})


def total(stripes_df: DataFrame, size: int) -> np.ndarray:
    """Sum the striped vectors of length ``size`` element-wise. Return zeros if ``stripes_df`` is empty."""

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe_sum = sum(
            matrix.sum(axis=0)
            for batch in batches
            for _, matrix in iter_matrices_by_length(batch["numbers"], "<i8")
        )
        yield pa.record_batch(
            {"stripe_start": [key[0]], "numbers": [stripe_sum.tobytes()]}
        )

    vector = np.zeros(size, np.int64)
    for start, stripe_bytes in (
        stripes_df.groupBy("stripe_start")
        .applyInArrow(sum_stripe, STRIPE_SCHEMA)
        .collect()
    ):
        vector[start : start + _STRIPE_SIZE] = np.frombuffer(stripe_bytes, "<i8")
    return vector


def train_round(
    examples_df: DataFrame,
    n_shards: int,
    parameters: np.ndarray,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Run one round of iterative parameter mixing (McDonald, Hall and Mann 2010).

    Examples are sharded, and sorted within each shard, by the hash column ``draw``. For each shard,
    ``update_fn`` updates a copy of the parameters in place, and the mean of the copies is returned.
    Examples are deduplicated on ``draw`` so that heavily duplicated rows cannot inflate a shard.
    """

    def deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(np.unique(batch["draw"].to_numpy(), return_index=True)[1])

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_params = broadcast_params.value.copy()
        update_fn(
            local_params,
            deduplicate(pa.concat_batches(list(map(deduplicate, batches)))),
        )
        yield split_into_stripes(
            np.append(
                np.rint((local_params - broadcast_params.value) * _FIXED_POINT_SCALE), 1
            )
        )

    sharded_df = examples_df.withColumn(
        "shard", pmod("draw", lit(n_shards)).cast("int")
    )
    shards = sharded_df.repartitionById(n_shards, col("shard")).groupBy("shard")
    with broadcast(examples_df.sparkSession, parameters) as broadcast_params:
        totals = total(
            shards.applyInArrow(train_shard, STRIPE_SCHEMA), len(parameters) + 1
        )
    return parameters + (
        totals[:-1] / (_FIXED_POINT_SCALE * max(totals[-1], 1))
    ).astype(parameters.dtype)
