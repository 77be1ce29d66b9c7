"""Helpers for comparing a DataFrame with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pandas as pd
import pytest
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from gazeloom.names import FEATURES, RECORDING
from gazeloom.plans.scores_sql import DESIGN_MATRIX
from tests.brute_force import standardise
from tests.made_up import SCHEMAS


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.execute(sql)


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).df()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [
                value
                for value in row
                if value is not None and not isinstance(value, float)
            ]
        )

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Non-float fields must uniquely identify each row."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    result = run_sql(sql, data_dir)
    assert actual.columns == [column[0] for column in result.description]
    assert_rows_equal(actual, result.fetchall())


def approx(expected: ArrayLike, tolerance: float = 1e-7):
    """Return a matcher for a scalar or array, with relative tolerance 1e-9 and the given absolute tolerance."""
    values = np.asarray(expected, dtype=float)
    return pytest.approx(
        values if values.ndim else float(values), rel=1e-9, abs=tolerance, nan_ok=True
    )


def to_sorted_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    pdf = df.toPandas() if isinstance(df, DataFrame) else df
    return pdf.sort_values(list(RECORDING), ignore_index=True)


class ReferenceDesignMatrix:
    """A study's design matrix computed by DuckDB, sorted by recording key."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.rows = to_sorted_pandas(sql_to_pandas(DESIGN_MATRIX, data_dir))
        self.x, self.y = (
            self.rows[list(FEATURES)].to_numpy(),
            self.rows.label.to_numpy(),
        )
        self.scaled = standardise(self.x)

    def folds(self, n_folds: int) -> np.ndarray:
        return np.repeat(
            np.arange(n_folds), [len(fold) for fold in np.array_split(self.y, n_folds)]
        )
