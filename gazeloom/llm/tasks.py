"""Helpers for code that runs inside Spark tasks: per-worker singletons and bounded-size Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast data and reuses in later tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *data: object) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Executors hold several off-heap copies of each batch. The setting is not restored, because lazy plans
    read it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and Arrow and glibc would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values in a non-empty array."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices in which ``column`` holds at most ``max_bytes``, excluding the last row."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch[column]).fill_null(0).to_numpy()
            )[:-1]
            for start, end in pairwise(run_offsets(byte_offsets // max_bytes)):
                yield batch.slice(start, end - start)
        release_memory()


def flatten(array: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a flat NumPy view of a binary array and each row's offsets in it. The array must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_matrices_by_length(
    array: pa.Array, dtype: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group binary values by length, and yield each group's row indices and its values as a matrix."""
    lengths = pc.binary_length(array).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, flatten(array.take(indices), dtype)[0].reshape(
            len(indices), length // np.dtype(dtype).itemsize
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that rows with the same key share a batch. Input batches must be non-empty and sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = run_offsets(batch[key].to_numpy())[-2]
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


def map_slices(
    values: pa.Array, function: Callable[[pa.Array], pa.Array | np.ndarray]
) -> pa.Array:
    """Apply a row-wise function to a non-empty string or binary array, one bounded-size slice at a time."""
    slices = sliced([pa.record_batch({"value": values})], "value")
    return pa.concat_arrays([pa.array(function(batch["value"])) for batch in slices])
