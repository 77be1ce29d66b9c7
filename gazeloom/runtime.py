"""Spark runtime utilities for all jobs: shared storage, size limits and session helpers."""

from __future__ import annotations

import atexit
import math
import pickle
import shutil
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
GROUP_LIMIT_SETTING = "spark.gazeloom.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000
TASK_ROWS_SETTING = "spark.gazeloom.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Spark's default 128 MB split holds over ten million samples, which take gigabytes of memory once decoded.
BUFFERED_SPLIT_SIZE = "16m"

# Spark's default file open cost of 4 MB is also its minimum split size. That is too high here: exports
# are a few kilobytes each, and 4 MB of Parquet holds almost a million samples.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}
# Without this, a job's shuffle files stay on disk until garbage collection runs on the driver.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_CONF_OVERRIDE_LOCK = threading.Lock()
_CONF_OVERRIDE_COUNTS: Counter[tuple[int, str]] = Counter()
_WORK_FILES: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("work_files")


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task may hold. Larger groups are split first."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def repartition_by_keys(df: DataFrame, keys: Iterable[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to keep rows per task bounded.

    AQE only coalesces partitions, based on their compressed size, so it cannot bound a sort's memory use.

    Above the bypass merge threshold (200 partitions by default), the shuffle write also sorts each input split
    in memory, so the split size is reduced unless already configured. It stays set because the scan is lazy.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if n_tasks <= 1:
        return df.repartition(*keys)
    uses_sort_shuffle = n_tasks > int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if uses_sort_shuffle and spark.conf.get(SPLIT_SETTING, None) is None:
        spark.conf.set(SPLIT_SETTING, BUFFERED_SPLIT_SIZE)
    return df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    If it is unset, local mode falls back to a temporary folder. On a cluster this raises an error,
    because a node-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="gazeloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _WORK_FILES.get([]).append((spark, folder))
    return folder


def remove_temp_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Recursively delete ``folders``. Only pass paths that this run generated itself."""
    for folder in folders:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def work_files() -> Iterator[None]:
    """On exit, delete the temporary files the block wrote to the shared folder. Results must be stored elsewhere."""
    token = _WORK_FILES.set(temp_folders := [])
    try:
        yield
    finally:
        _WORK_FILES.reset(token)
        for spark, folder in temp_folders:
            remove_temp_folders(spark, [folder])


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    with tuned(df.sparkSession, SMALL_SPLIT_SETTINGS):
        checkpointed_df = df.checkpoint()
    if (temp_folders := _WORK_FILES.get(None)) is not None:
        temp_folders.append(
            (
                df.sparkSession,
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )
        )
    return checkpointed_df


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but also delete the shuffle files. Intended for small aggregates of a large shuffle."""
    with tuned(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures the cleanup setting on creation, so create a new one.
        return checkpoint(df.select("*"))


def checkpoint_to_parquet(
    df: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet: slower to start, more compact, and with a known size.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    The result is read back with ``read_session``, which defaults to the session of ``df``.
    """
    folder = unique_folder_path(df.sparkSession, "rows")
    with tuned(df.sparkSession, SMALL_SPLIT_SETTINGS):
        df.write.parquet(folder)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder)


class _PickleByValue:
    """Serializes ``value`` with cloudpickle. Broadcasts use plain pickle, which needs its classes on the executors."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def broadcast(spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a value of bounded size and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(_PickleByValue(value))
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a model's terms. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_df(spark, [], schema)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    get_shared_folder(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply performance settings, unsetting each when the last thread using it exits.

    Settings already configured on the session are not overridden.
    """
    with _CONF_OVERRIDE_LOCK:
        override_keys = [
            key
            for key in settings
            if _CONF_OVERRIDE_COUNTS[id(spark), key]
            or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            spark.conf.set(key, settings[key])
            _CONF_OVERRIDE_COUNTS[id(spark), key] += 1
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            for key in override_keys:
                _CONF_OVERRIDE_COUNTS[id(spark), key] -= 1
                if not _CONF_OVERRIDE_COUNTS[id(spark), key]:
                    spark.conf.unset(key)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with each task, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
