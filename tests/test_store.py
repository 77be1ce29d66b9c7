"""Test versioned tables: idempotent reruns and failed writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from gazeloom.sources.store import Run, VersionedTable
from tests.compare import assert_rows_equal


def never():
    raise AssertionError("A finished version was computed again.")


def test_versions_are_written_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.latest()
    table.write_once(9, lambda: spark.range(2))
    table.publish(spark.range(5, 6))
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert list(reopened_table.versions) == [9, 10]
    assert_rows_equal(reopened_table.write_once(9, never), [(0,), (1,)])
    assert_rows_equal(reopened_table.latest(), [(5,)])


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(9).select(
                when(col("id") == 8, raise_error("stop")).otherwise(1).alias("id")
            )
        )
    writer_without_marker = spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/version=0/write=rows-unfinished")
    assert table.versions == {}
    table.write_once(0, lambda: spark.range(1))
    assert_rows_equal(VersionedTable(spark, str(tmp_path)).latest(), [(0,)])


def test_run_resumes_if_incomplete_and_recomputes_once_finished(spark, tmp_path):
    Run(spark, str(tmp_path), "job").stage("first", lambda: spark.range(1))
    resumed_run = Run(spark, str(tmp_path), "job")
    assert_rows_equal(resumed_run.finish(resumed_run.stage("first", never)), [(0,)])
    assert_rows_equal(
        Run(spark, str(tmp_path), "job").stage("first", lambda: spark.range(7, 8)),
        [(7,)],
    )
