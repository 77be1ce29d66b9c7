"""Shared fixtures: a local SparkSession, study datasets, and overrides for config and the group size limit."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, chdir

import pytest
from pyspark.sql import SparkSession

from gazeloom.runtime import CHECKPOINT_SETTING
from gazeloom.session import build_session
from tests import made_up
from tests.running import changed_setting, small_groups


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    # Start Spark outside the repository so that workers cannot import this package, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_study() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def study() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Synthetic tables that cover every kind of data quality issue in a few hundred rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override a session setting for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_setting(spark, name, value)
        )


@pytest.fixture
def limit_groups(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Lower the group size limit for one test."""
    with ExitStack() as stack:
        yield lambda max_rows: stack.enter_context(small_groups(spark, max_rows))
