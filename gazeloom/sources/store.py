"""Versioned Parquet result tables for rerunnable, resumable jobs.

Each write goes to a new folder, ``<table>/version=<n>/write=<id>``, and is committed once Spark
writes its ``_SUCCESS`` marker. Failed writes are therefore never visible, an existing version is
never written twice, and nothing is overwritten or deleted. Expiring old versions is left to the
storage retention policy.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gazeloom.runtime import resolve_hadoop_path
from gazeloom.sources.folders import escape_glob

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(.*/version=(\d+)/write=([^/]+)-\w+)(/[^/]+)?/_SUCCESS", re.DOTALL
)


def write_version(
    writer: DataFrameWriter,
    path: str,
    version: int,
    label: str,
    static_partition: str = "",
) -> str:
    """Write to a new folder of the table at ``path``, under ``static_partition`` if given, and return the folder."""
    folder = f"{path}/version={version}/write={label}-{uuid.uuid4().hex}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        f"{folder}/{static_partition}"
    )
    return folder


def list_committed_writes(
    spark: SparkSession, path: str, static_partition: str = ""
) -> list[tuple[int, str, str]]:
    """Return the version, folder and label of each committed write, sorted by version."""
    matches = []
    for marker in {"_SUCCESS", posixpath.join(static_partition, "_SUCCESS")}:
        file_system, pattern = resolve_hadoop_path(
            spark, f"{escape_glob(path)}/version=*/write=*/{marker}"
        )
        matches += [
            _SUCCESS_MARKER_PATTERN.fullmatch(status.getPath().toString())
            for status in file_system.globStatus(pattern)
        ]
    return sorted((int(match[2]), match[1], match[3]) for match in matches)


@dataclass
class VersionedTable:
    """A table in which each version is a full snapshot.

    Supports one writer at a time. An instance sees the versions committed before it was
    created, plus those it writes itself.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self.versions = {
            version: folder
            for version, folder, _ in list_committed_writes(self.spark, self.path)
        }
        self._schema: StructType | None = None

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return max(self.versions, default=-1) + 1

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, which must not exist yet."""
        self.versions[version] = write_version(df.write, self.path, version, "rows")
        self._schema = df.schema

    def read(self, version: int) -> DataFrame:
        """Read the given version."""
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(escape_glob(self.versions[version]))

    def write_once(self, version: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and write a version if it does not exist, then read it back."""
        if version not in self.versions:
            self.write(version, compute())
        return self.read(version)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it back."""
        return self.write_once(self.next_version(), lambda: df)

    def latest(self) -> DataFrame:
        """Read the latest version."""
        if not self.versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return self.read(max(self.versions))


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the next version of the table ``name`` and read it back."""
    return VersionedTable(df.sparkSession, f"{folder}/{name}").publish(df)


def read_latest_version(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of the table ``name``."""
    return VersionedTable(spark, f"{folder}/{name}").latest()


class Run:
    """A resumable job run whose stages are stored as tables in ``<output_dir>/<job>``.

    If the job has an unfinished run, it is resumed and its completed stages are read back
    instead of recomputed. Otherwise the run writes the next version of every table.
    """

    def __init__(self, spark: SparkSession, output_dir: str, job: str) -> None:
        self.spark = spark
        self.folder = f"{output_dir}/{job}"
        self.version = VersionedTable(spark, f"{self.folder}/result").next_version()

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return this run's version of the table ``name``, computing and writing it if missing."""
        return VersionedTable(self.spark, f"{self.folder}/{name}").write_once(
            self.version, compute
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the ``result`` table, which marks the run as finished, and read it back."""
        return self.stage("result", lambda: df)
