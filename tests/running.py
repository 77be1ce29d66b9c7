"""Helpers for running queries in tests."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession

from gazeloom.runtime import GROUP_LIMIT_SETTING, checkpoint


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_groups(spark: SparkSession, limit: int) -> Iterator[None]:
    """Lower the group size limit so small inputs trigger skew handling, and disable AQE partition coalescing."""
    with (
        changed_setting(spark, GROUP_LIMIT_SETTING, limit),
        changed_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def run_queries_concurrently(
    spark: SparkSession, queries: Iterable[Callable], data_dir: str
) -> dict[Callable, Future]:
    """Run queries concurrently, since tiny inputs leave most cores idle. Each future holds a DataFrame or an error."""

    def run_query(query: Callable) -> DataFrame:
        return checkpoint(query(spark, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def selected(request: pytest.FixtureRequest, test_func: Callable) -> list[Callable]:
    """Return the test's ``query`` parameters selected in this pytest session, in reverse order."""
    return [
        item.callspec.params["query"]
        for item in reversed(request.session.items)
        if item.obj is test_func
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
