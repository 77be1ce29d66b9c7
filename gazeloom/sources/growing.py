"""Incremental tables with tiered compaction, where a batch's cost scales with the data it touches.

A table is a short list of *runs*, each holding the rows of consecutive batches. Whenever a tier reaches
:data:`FAN_IN` runs, they are compacted into one run of the next tier. The run count and the write
amplification therefore grow only logarithmically with the number of batches.

Every row has a numeric bucketing key, ``place``, computed from its columns. Each run records its key range
and is partitioned by that key into buckets of bounded size, so a lookup reads only the buckets it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gazeloom.operators.lookup import lookup_join
from gazeloom.runtime import (
    checkpoint,
    get_group_limit,
    resolve_hadoop_path,
    remove_temp_folders,
)
from gazeloom.sources.folders import escape_glob
from gazeloom.sources.store import list_committed_writes, write_version

FAN_IN = 8
_SINGLE_BUCKET_PARTITION = "bucket=0"


class Run(NamedTuple):
    """Metadata for a run of batches ``first`` to ``last``, with bucketing keys from ``low`` to ``high``."""

    last: int
    folder: str
    first: int
    tier: int
    n_buckets: int
    low: int
    high: int


class AppendOnlyTable:
    """A table of batches appended in version order. The bucketing expression ``place`` must never change.

    Supports one writer at a time. A writer deletes its own compacted runs at the following compaction,
    which gives readers time to finish. Obsolete runs from earlier writers are ignored but not deleted.
    """

    def __init__(self, spark: SparkSession, path: str, place: Column) -> None:
        self.spark = spark
        self.path = path
        self.place = place
        writes = list_committed_writes(spark, path, _SINGLE_BUCKET_PARTITION)
        committed_runs = [
            Run(last, folder, *map(int, label.split("_")))
            for last, folder, label in writes
        ]
        self.runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (-run.last, run.first)):
            if not self.runs or run.last < self.runs[0].first:
                self.runs.insert(0, run)
        self._own_runs: list[Run] = []
        self._schema: StructType | None = None

    def next_version(self) -> int:
        """Return the next batch version, or 0 for a new table."""
        return self.runs[-1].last + 1 if self.runs else 0

    def append(self, version: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and append a batch unless the table has reached ``version``, then read back the latest batch."""
        if version >= self.next_version():
            self.write(version, compute())
        return self._scan(self.runs[-1:]).drop("version", "bucket")

    def write(self, version: int, rows: DataFrame) -> None:
        """Write a new batch. Compaction happens first, so the latest batch is always a separate run."""
        rows = checkpoint(rows)
        if self._is_due():
            self._remove_merged_runs()
        while self._is_due():
            input_runs = self.runs[-FAN_IN:]
            compacted_df = self._resolved(self._scan(input_runs), len(input_runs))
            self.runs[-FAN_IN:] = [
                self._write_run(
                    compacted_df,
                    input_runs[0].first,
                    input_runs[-1].last,
                    input_runs[0].tier + 1,
                )
            ]
        self.runs.append(self._write_run(rows, version, version, 0))

    def current(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all current rows, or those matching ``keys_df``, whose columns must determine the bucketing key."""
        if keys_df is None:
            return self._resolved(self._scan(self.runs), len(self.runs))
        keys_df = checkpoint(keys_df)
        max_buckets = max(run.n_buckets for run in self.runs)
        key_stats = (
            F.min(self.place),
            F.max(self.place),
            collect_set(pmod(self.place, lit(max_buckets))),
        )
        low, high, buckets = keys_df.select(*key_stats).first()
        runs = [
            run for run in self.runs if buckets and run.low <= high and low <= run.high
        ]
        run_buckets = [
            (run.last, ", ".join({str(bucket % run.n_buckets) for bucket in buckets}))
            for run in runs
        ]
        partition_filter = " OR ".join(
            f"version = {last} AND bucket IN ({bucket_ids})"
            for last, bucket_ids in run_buckets
        )
        pruned_df = (
            self._scan(runs or self.runs[-1:])
            .where(partition_filter or "FALSE")
            .where(self.place.between(low, high))
        )
        matched_df = lookup_join(
            pruned_df, keys_df, keys_df.columns, "left_semi", is_stored=True
        ).select(pruned_df.columns)
        return self._resolved(matched_df, len(runs))

    def _resolved(self, rows: DataFrame, n_runs: int) -> DataFrame:
        return rows.drop("version", "bucket")

    def _is_due(self) -> bool:
        return (
            len(self.runs) >= FAN_IN and self.runs[-FAN_IN].tier == self.runs[-1].tier
        )

    def _remove_merged_runs(self) -> None:
        for run in set(self._own_runs) - set(self.runs):
            self._own_runs.remove(run)
            remove_temp_folders(self.spark, [run.folder])
            # The version folder can only be empty here if this writer created it and all of its contents.
            file_system, path = resolve_hadoop_path(self.spark, run.folder)
            if not file_system.listStatus(path.getParent()):
                file_system.delete(path.getParent(), False)

    def _write_run(self, rows: DataFrame, first: int, last: int, tier: int) -> Run:
        n_rows, low, high = rows.select(
            count("*"), F.min(self.place), F.max(self.place)
        ).first()
        # With power-of-two bucket counts, a key's bucket in a small run can be derived from its bucket in a large one.
        n_buckets = (
            1
            << max(math.ceil(n_rows / get_group_limit(self.spark)) - 1, 0).bit_length()
        )
        metadata = (first, tier, n_buckets, *((low, high) if n_rows else (1, 0)))
        label = "_".join(map(str, metadata))
        if n_buckets == 1:
            folder = write_version(
                rows.write, self.path, last, label, _SINGLE_BUCKET_PARTITION
            )
        else:
            bucketed_df = rows.withColumn(
                "bucket", pmod(self.place, lit(n_buckets))
            ).hint("rebalance", "bucket")
            folder = write_version(
                bucketed_df.write.partitionBy("bucket"), self.path, last, label
            )
        self._schema = rows.schema
        self._own_runs.append(Run(last, folder, *metadata))
        return self._own_runs[-1]

    def _scan(self, runs: Sequence[Run]) -> DataFrame:
        if not runs:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*[escape_glob(run.folder) for run in runs]).drop("write")


class UpsertTable(AppendOnlyTable):
    """A table in which each batch replaces all earlier rows with the same ``keys``.

    Rows are bucketed by the hash of the first two key columns. The number of rows per key must be bounded.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path, xxhash64(*keys[:2]))
        self.keys = keys

    def upsert(self, version: int, compute_changes: Callable[[], DataFrame]) -> None:
        """Compute and upsert a batch's changes unless the table has reached ``version``."""
        if version >= self.next_version():
            self.write(version, compute_changes())

    def _resolved(self, rows: DataFrame, n_runs: int) -> DataFrame:
        if n_runs > 1:
            latest_version = F.max("version").over(Window.partitionBy(*self.keys))
            rows = (
                rows.withColumn("_newest", latest_version)
                .where("version = _newest")
                .drop("_newest")
            )
        return super()._resolved(rows, n_runs)
