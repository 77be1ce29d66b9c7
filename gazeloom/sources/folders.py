"""File system helpers: handling input file paths and extracting a table of archived files."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    octet_length,
    replace,
    split_part,
    substr,
    url_decode,
    when,
)

from gazeloom.runtime import (
    SMALL_SPLIT_SETTINGS,
    resolve_hadoop_path,
    pickle_module_by_value,
    tuned,
)

pickle_module_by_value(__name__)

# Spark skips or rejects some file names. On extraction they are percent-encoded and given this prefix.
_ESCAPE_PREFIX = "~escaped~"
_NEEDS_ESCAPE = re.compile(
    rf"\A(?:[._]|{_ESCAPE_PREFIX}|\Z)|[:/\x00-\x1f]|\._COPYING_\Z"
)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def validate_files_readable(spark: SparkSession, folder: str, name_glob: str) -> None:
    """Raise a ValueError listing any files matching ``name_glob`` that Spark would skip or fail to open."""
    (file_system, path), glob_filter = (
        resolve_hadoop_path(spark, folder),
        spark._jvm.org.apache.hadoop.fs.GlobFilter,
    )
    if path.toUri().getScheme() == "file" and os.path.isdir(
        local_path := path.toUri().getPath()
    ):
        # Fast path for local folders: Hadoop stats every file it lists, while scandir reads only the names.
        pattern = spark._jvm.org.apache.hadoop.fs.GlobPattern(name_glob)
        with os.scandir(local_path) as entries:
            invalid_names = (
                entry.name
                for entry in entries
                if entry.name[0] in "_." or ":" in entry.name
            )
            if not any(map(pattern.matches, invalid_names)):
                return
    statuses = (
        file_system.listStatus(path, glob_filter(name_glob, glob_filter("{_*,.*,*:*}")))
        if file_system.exists(path)
        else []
    )
    if unreadable := sorted(status.getPath().getName() for status in statuses):
        message = (
            "Spark cannot read files whose names start with '_' or '.' or contain ':'"
        )
        raise ValueError(
            f"{message}. Rename these in {folder}: {', '.join(unreadable)}"
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, qualified_path = resolve_hadoop_path(spark, path)
    return file_system.exists(qualified_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def small_file_read_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune the session for reading many small files. By default Spark runs one listing task per path."""
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    return tuned(
        spark,
        {
            **SMALL_SPLIT_SETTINGS,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        },
    )


def input_file_depth(spark: SparkSession, folder: str) -> Column:
    """Return the scanned file's depth: 1 if directly in ``folder``, 2 if in a subfolder, and so on."""
    _, path = resolve_hadoop_path(spark, folder)
    # Strip the slashes in "scheme://", the only ones that are not path separators.
    file_path = replace("_metadata.file_path", lit("://"), lit(":"))
    return (
        octet_length(file_path)
        - octet_length(replace(file_path, lit("/")))
        - path.depth()
    )


def input_path_segment(levels_up: int = 0) -> Column:
    """Return the decoded name of the scanned file, or of the folder ``levels_up`` levels above it."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    name = percent_decode(
        split_part("_metadata.file_path", lit("/"), lit(-1 - levels_up))
    )
    return when(
        name.startswith(_ESCAPE_PREFIX),
        percent_decode(substr(name, lit(len(_ESCAPE_PREFIX) + 1))),
    ).otherwise(name)


def extract_archive(
    archive_df: DataFrame, path_parts: Column, content: Column, folder: str
) -> None:
    """Write one file per row under ``folder``, from the executors.

    ``path_parts`` is an array of folder names followed by the file name, each escaped to prevent
    path traversal. Files are written atomically, so a stream can safely watch the folder.
    """
    spark = archive_df.sparkSession
    make_folder(spark, folder)
    uri = resolve_hadoop_path(spark, folder)[1].toUri().toASCIIString()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for parts, data in zip(batch["parts"].to_pylist(), batch["content"]):
                target_path = posixpath.join(root, *map(_escape_file_name, parts))
                temp_path = posixpath.join(
                    posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
                )
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(data.as_buffer())
                file_system.move(temp_path, target_path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    files_df = archive_df.select(
        path_parts.alias("parts"), content.cast("binary").alias("content")
    )
    with small_file_read_settings(spark):
        files_df.mapInArrow(write_files, "n_files bigint").write.format("noop").mode(
            "append"
        ).save()


def _escape_file_name(name: str) -> str:
    if not _NEEDS_ESCAPE.search(name):
        return name
    return _ESCAPE_PREFIX + quote(name, safe="").replace("_", "%5F")
