"""Train/test splits and cross-validation folds with exact sizes, independent of partitioning and row order.

``randomSplit`` and ``sampleBy`` give only approximate sizes, and ``ntile`` needs all rows in a single
partition. These functions rank rows with a :class:`Timeline` instead, which also handles skewed labels.
They read their input several times, so pass a checkpointed DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct, xxhash64

from gazeloom.names import RECORDING
from gazeloom.operators.lookup import lookup_join
from gazeloom.operators.timeline import Timeline, number_rows
from gazeloom.runtime import checkpoint

TEST_SHARE = Fraction(3, 10)
SPLIT_SEED = 10


def stratified_split(
    df: DataFrame,
    keys: Sequence[str] = RECORDING,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign a train/test split stratified by label, adding ``split``, ``label_rows`` and ``label_test_rows``.

    The test set size is rounded up and allocated across labels by the largest remainder method, with ties
    going to lower labels. Within each label, test rows are selected by a seeded hash of the ``keys``.
    """
    shuffled = Timeline.of(df, ["label"], [xxhash64(lit(seed), *keys), *keys])
    n_rows = max(shuffled.n_rows, 1)
    n_test = math.ceil(shuffled.n_rows * test_fraction)
    numerator = f"CAST(label_rows AS DECIMAL(19)) * {n_test}"
    label_counts = df.groupBy("label").agg(count("*").alias("label_rows"))
    base_quotas = checkpoint(
        label_counts.selectExpr(
            "*",
            f"{numerator} DIV {n_rows} AS whole",
            f"{numerator} % {n_rows} AS remainder",
        )
    )
    n_remaining = n_test - base_quotas.select(F.sum("whole")).scalar()
    quotas = number_rows(base_quotas, "claim", [desc("remainder"), "label"]).select(
        "label",
        "label_rows",
        (col("whole") + (col("claim") <= n_remaining).cast("int")).alias(
            "label_test_rows"
        ),
    )
    split_col = expr("IF(draw <= label_test_rows, 'test', 'train') AS split")
    ranked = lookup_join(shuffled.numbered("draw"), quotas, ["label"])
    return ranked.select(*df.columns, split_col, "label_rows", "label_test_rows")


def split_by_participant(
    df: DataFrame, test_fraction: Fraction = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Apply :func:`stratified_split` at participant level, so that no participant is in both train and test."""
    participants = checkpoint(df.select("participant", "label").distinct())
    assignments = stratified_split(
        participants, ["participant"], test_fraction, seed
    ).selectExpr(
        "participant",
        "split",
        "label_rows AS label_participants",
        "label_test_rows AS label_test_participants",
    )
    return lookup_join(df, assignments, ["participant"])


@dataclass(frozen=True)
class Folds:
    """A checkpointed DataFrame whose ``fold`` column assigns ``n_units`` rows or participants to folds."""

    rows: DataFrame
    n_folds: int
    n_units: int

    @property
    def are_filled(self) -> bool:
        """Whether every fold is non-empty, as cross-validation requires."""
        return self.n_units >= self.n_folds


def fold_for_row(row_no: str, n_rows: int, n_folds: int) -> Column:
    """Map a 1-based row number to its contiguous fold. The first ``n_rows % n_folds`` folds get one extra row."""
    size, n_larger = divmod(n_rows, n_folds)
    large_fold_sql = f"({row_no} - 1) DIV {size + 1}"
    small_fold_sql = f"({row_no} - 1 - {n_larger}) DIV {max(size, 1)}"
    return expr(f"CAST(greatest({large_fold_sql}, {small_fold_sql}) AS INT)")


def build_fold_table(
    df: DataFrame, fold_counts: Sequence[int], keys: Sequence[str] = RECORDING
) -> DataFrame:
    """Return each row's ``row_no`` in key order and a ``fold_of_<k>`` column for each k in ``fold_counts``."""
    timeline = Timeline.of(df.select(*keys), (), keys)
    fold_cols = {
        f"fold_of_{n_folds}": fold_for_row("row_no", timeline.n_rows, n_folds)
        for n_folds in fold_counts
    }
    return timeline.numbered("row_no").withColumns(fold_cols)


def contiguous_folds(
    df: DataFrame, n_folds: int, keys: Sequence[str] = RECORDING
) -> Folds:
    """Assign rows to contiguous, unshuffled folds in key order."""
    timeline = Timeline.of(df, (), keys)
    assigned = timeline.numbered("fold").withColumn(
        "fold", fold_for_row("fold", timeline.n_rows, n_folds)
    )
    return Folds(checkpoint(assigned), n_folds, timeline.n_rows)


def participant_folds(df: DataFrame, n_folds: int) -> Folds:
    """Assign participants to contiguous folds, keeping each participant's rows in the same fold."""
    assignments = contiguous_folds(
        checkpoint(df.select("participant").distinct()), n_folds, ["participant"]
    )
    return Folds(
        checkpoint(lookup_join(df, assignments.rows, ["participant"])),
        n_folds,
        assignments.n_units,
    )


def stratified_folds(
    df: DataFrame, n_folds: int, keys: Sequence[str] = RECORDING
) -> Folds:
    """Assign rows to unshuffled folds whose sizes differ by at most one, overall and within each label.

    Labels take consecutive position ranges in order of first appearance, and positions are assigned to
    folds round-robin. This gives each label a quota per fold, which its rows fill in key order.
    """
    labels = checkpoint(
        df.groupBy("label").agg(
            count("*").alias("size"), F.min(struct(*keys)).alias("first")
        )
    )
    label_ranges = (
        Timeline.of(labels, (), ["first"]).total_before(start=col("size")).rows
    )

    def build_quota_sql(n_positions: str) -> str:
        return f"(({n_positions}) DIV {n_folds} * folds + least(({n_positions}) % {n_folds}, folds))"

    fold_bounds_sql = f"transform(sequence(1, {n_folds}), folds -> {build_quota_sql('start + size')} - {build_quota_sql('start')}) AS filled_at"
    label_timeline = Timeline.of(df, ["label"], keys)
    ranked = lookup_join(
        label_timeline.numbered("turn"),
        label_ranges.selectExpr("label", fold_bounds_sql),
        ["label"],
    )
    assigned = ranked.select(
        *df.columns,
        expr("size(filter(filled_at, last_turn -> last_turn < turn)) AS fold"),
    )
    return Folds(checkpoint(assigned), n_folds, label_timeline.n_rows)
