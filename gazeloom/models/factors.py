"""Reduce a DataFrame to a small triangular matrix from which any linear model of its columns can be fitted.

This implements tall-and-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012). Each task factorizes its
rows of ``[1, features, label]``, and factors are merged by stacking and factorizing again. A single scan,
grouped by fold, is therefore enough for every fit and validation error in a model search. Unlike a Gram
matrix, the R factor stays numerically accurate when features are linearly dependent.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from gazeloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

MERGE_TASKS = 64


@dataclass(frozen=True)
class QRFactor:
    """The R factor of a set of rows, with the minimum and maximum of each of its ``columns`` (label last)."""

    columns: tuple[str, ...]
    n_rows: int
    triangle: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, columns: tuple[str, ...], values: np.ndarray) -> QRFactor:
        """Factorize a non-empty block of rows."""
        width = len(columns) + 1
        padded = np.vstack(
            [np.column_stack([np.ones(len(values)), values]), np.zeros((width, width))]
        )
        return cls(
            columns,
            len(values),
            np.linalg.qr(padded, mode="r"),
            values.min(axis=0),
            values.max(axis=0),
        )

    def __add__(self, other: QRFactor) -> QRFactor:
        r_matrix = np.linalg.qr(np.vstack([self.triangle, other.triangle]), mode="r")
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return QRFactor(self.columns, self.n_rows + other.n_rows, r_matrix, low, high)

    @property
    def mean(self) -> np.ndarray:
        """The mean of each column."""
        return np.clip(self.triangle[0, 1:] / self.triangle[0, 0], self.low, self.high)

    @property
    def centred(self) -> np.ndarray:
        """A small matrix with the same Gram matrix as the centred data. Constant columns are exactly 0."""
        return self.triangle[1:, 1:] * (self.low < self.high)

    @property
    def std(self) -> np.ndarray:
        """The population standard deviation of each column."""
        return np.linalg.norm(self.centred, axis=0) / np.sqrt(self.n_rows)


def combine_factors(factors: Iterable[QRFactor]) -> QRFactor:
    """Merge per-group factors into a single factor covering all their rows."""
    return functools.reduce(operator.add, factors)


def combine_factors_except(
    factors: Mapping[Hashable, QRFactor], group: Hashable
) -> QRFactor:
    """Merge the factors of all groups except ``group``, for example to get a fold's training set."""
    return combine_factors(factor for key, factor in factors.items() if key != group)


def factorize_by_group(
    df: DataFrame, features: Sequence[str], group: str | Column
) -> dict[Hashable, QRFactor]:
    """Compute one factor per value of ``group``, which must have low cardinality, such as fold or cohort.

    At most :data:`MERGE_TASKS` small records per group are collected to the driver, regardless of input size.
    """
    columns = (*features, "label")
    selected = df.select(
        col(group) if isinstance(group, str) else group, *columns
    ).toDF("group", *columns)
    schema = (
        f"group {selected.schema['group'].dataType.simpleString()}, n_rows bigint,"
        " triangle array<double>, low array<double>, high array<double>"
    )

    def factorize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (pair for batch in batches for pair in batch.groupby("group"))
        yield from _serialize_factors(
            _merge_by_group(
                (key, QRFactor.of(columns, block[list(columns)].to_numpy()))
                for key, block in blocks
            )
        )

    def merge_factors(records: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            _serialize_factors(
                _merge_by_group(
                    _deserialize_factor(columns, record)
                    for record in records.itertuples()
                )
            )
        )

    partials = selected.mapInPandas(factorize_partition, schema).withColumn(
        "lot", spark_partition_id() % MERGE_TASKS
    )
    records = partials.groupBy("lot").applyInPandas(merge_factors, schema).collect()
    return dict(
        sorted(
            _merge_by_group(
                _deserialize_factor(columns, record) for record in records
            ).items()
        )
    )


def factorize_all(df: DataFrame, features: Sequence[str]) -> QRFactor | None:
    """Return the factor of the whole DataFrame, or None if it is empty."""
    return factorize_by_group(df, features, lit(0)).get(0)


def _merge_by_group(
    pairs: Iterable[tuple[Hashable, QRFactor]],
) -> dict[Hashable, QRFactor]:
    merged = {}
    for key, factor in pairs:
        merged[key] = merged[key] + factor if key in merged else factor
    return merged


def _serialize_factors(factors: Mapping[Hashable, QRFactor]) -> Iterator[pd.DataFrame]:
    for key, factor in factors.items():
        record = (key, factor.n_rows, factor.triangle.ravel(), factor.low, factor.high)
        yield pd.DataFrame(
            [record], columns=["group", "n_rows", "triangle", "low", "high"]
        )


def _deserialize_factor(columns: tuple[str, ...], record) -> tuple[Hashable, QRFactor]:
    r_matrix = np.reshape(record.triangle, (len(columns) + 1, -1))
    return record.group, QRFactor(
        columns, record.n_rows, r_matrix, np.array(record.low), np.array(record.high)
    )
