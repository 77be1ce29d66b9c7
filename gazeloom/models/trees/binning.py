"""Discretise features into quantile bins and encode labels as integers, using only each fit's training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, collect_list, expr, sort_array

from gazeloom.functions.draws import uniform

BIN_BITS, TARGET_BITS = 8, 30
N_BINS = 1 << BIN_BITS
# Quantiles are estimated from a hash-based sample of about this many rows. Binning and training use all rows.
QUANTILE_ROWS = 20_000
MAX_CLASSES = 1 << 16
# Fixed-point scales for a leaf's class proportions and mean target, so that votes sum exactly.
SHARE_PARTS, TARGET_PARTS = 1 << 30, 1 << 12


@dataclass(frozen=True)
class Binning:
    """The feature ``columns``, bin ``centres`` and sorted ``labels`` of one fit.

    For classification, ``labels`` holds every class and a *target* is an index into it. For regression, it
    holds the minimum and maximum, and a target is the number of quantisation steps above the minimum.
    """

    columns: Sequence[int]
    centres: Sequence[np.ndarray]
    labels: np.ndarray
    classifies: bool

    @property
    def step(self) -> float:
        """The smallest power-of-two step that fits the label range in :data:`TARGET_BITS` bits. Integers stay exact."""
        return float(
            np.ldexp(
                1.0, np.frexp(self.labels[-1] - self.labels[0])[1] + 1 - TARGET_BITS
            )
        )

    @property
    def is_constant(self) -> list[bool]:
        """Whether each feature has only a single bin."""
        return [len(centres) == 1 for centres in self.centres]

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the nearest bin centre for each row and feature."""
        edges = (centres[:-1] / 2 + centres[1:] / 2 for centres in self.centres)
        return np.stack(
            list(map(np.searchsorted, edges, values.T[list(self.columns)])), axis=1
        ).astype(np.uint8)

    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Encode training labels as integer targets."""
        if self.classifies:
            return np.searchsorted(self.labels, labels)
        return np.rint((labels - self.labels[0]) / self.step).astype(np.int64)


def binnings(
    examples: DataFrame,
    columns: Sequence[Sequence[int]],
    is_classifier: bool,
    n_rows: int,
    canonical_fits: Sequence[int],
) -> dict[int, Binning]:
    """Compute the binning for each fit that has training rows. ``columns`` holds each fit's indices into ``x``.

    ``canonical_fits`` maps each fit to the first fit with the same training rows, whose bins and labels it reuses.
    """
    train_df = examples.selectExpr(
        "posexplode(held_out) AS (fit, is_held_out)", "*"
    ).where("NOT is_held_out")
    train_df = train_df.where(col("fit").isin(set(canonical_fits)))
    quantiles_sql = f"transform(sequence(0L, {N_BINS - 1}L), i -> sorted[CAST(i * (size(sorted) - 1) div {N_BINS - 1} AS INT)])"
    quantiles = (
        train_df.where(uniform(0, "row_hash") * n_rows < QUANTILE_ROWS)
        .selectExpr("fit", "posexplode(x) AS (column, value)")
        .groupBy("fit", "column")
        .agg(sort_array(collect_list("value")).alias("sorted"))
        .withColumn("values", array_distinct("sorted"))
        .selectExpr(
            "fit",
            "column",
            f"IF(size(values) <= {N_BINS}, values, array_distinct({quantiles_sql}))",
        )
    )
    centres = {
        (fit, column): np.array(values) for fit, column, values in quantiles.collect()
    }

    if is_classifier and examples.select("label").distinct().count() > MAX_CLASSES:
        raise ValueError(f"A classifier takes at most {MAX_CLASSES} distinct labels.")
    labels_agg = expr(
        "sort_array(collect_set(label))"
        if is_classifier
        else "array(min(label), max(label))"
    )
    labels = {
        fit: np.array(values)
        for fit, values in train_df.groupBy("fit").agg(labels_agg).collect()
    }
    return {
        fit: Binning(
            columns[fit],
            [centres[canonical, column] for column in columns[fit]],
            labels[canonical],
            is_classifier,
        )
        for fit, canonical in enumerate(canonical_fits)
        if canonical in labels
    }
