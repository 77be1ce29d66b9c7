"""Evaluation metrics as aggregates over ``label`` and ``prediction``, and helpers to summarise them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
)


def n_correct() -> Column:
    """Return the number of predictions that equal the label."""
    return expr("count_if(prediction = label)")


def accuracy() -> Column:
    """Return the fraction of predictions that equal the label."""
    return try_divide(n_correct(), count("*"))


def mse(prediction_col: str = "prediction") -> Column:
    """The mean squared error."""
    return expr(f"avg(pow({prediction_col} - label, 2))")


def rmse(prediction_col: str = "prediction") -> Column:
    """The root mean squared error."""
    return sqrt(mse(prediction_col))


def with_metrics(
    predictions: DataFrame, group_col: str, **metrics: Column
) -> DataFrame:
    """Aggregate metrics by ``group_col``, such as fold or train/test split, and join them back to each row.

    Unlike a window function, this never moves a whole group into one task. The predictions are read twice.
    """
    group_metrics = predictions.groupBy(group_col).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return predictions.join(broadcast(group_metrics), group_col).select(
        *predictions.columns, *metrics
    )


def has_lowest_score(
    candidates: DataFrame, name_col: str, score: Column, tie_order: Sequence[str]
) -> Column:
    """Flag rows whose ``name_col`` matches the lowest-scoring candidate. Ties go to the earliest in ``tie_order``."""
    tie_breaker = array_position(lit(list(tie_order)), col(name_col))
    return (
        col(name_col)
        == candidates.select(min_by(name_col, struct(score, tie_breaker))).scalar()
    )
