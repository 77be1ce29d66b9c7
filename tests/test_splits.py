"""Test hold-out splits and cross-validation fold assignment."""

import math
from collections import Counter

import pytest

from gazeloom.models import splits
from gazeloom.plans import scores
from tests.brute_force import held_out_quotas


def make_labelled_df(spark, n_rows):
    """Build a DataFrame with one majority label, some rare labels and three recordings per participant."""
    label_expr = "CASE WHEN id DIV 3 % 3 = 0 THEN 120 WHEN id < 30 THEN id DIV 3 ELSE 100 + id DIV 3 % 7 END"
    return spark.range(n_rows).selectExpr(
        "format_string('P%04d', id DIV 3) AS participant",
        "string(id % 3) AS recording",
        f"double({label_expr}) AS label",
    )


@pytest.mark.parametrize("n_rows", [1, 10, 601])
def test_stratified_split_meets_per_label_quotas(spark, n_rows):
    rows = splits.stratified_split(make_labelled_df(spark, n_rows)).collect()
    label_counts = Counter(row.label for row in rows)
    quotas = held_out_quotas([row.label for row in rows])
    assert len(rows) == n_rows
    assert Counter(row.label for row in rows if row.split == "test") == Counter(quotas)
    assert all(
        (row.label_rows, row.label_test_rows)
        == (label_counts[row.label], quotas[row.label])
        for row in rows
    )


def test_stratified_split_is_randomized_and_invariant_to_partitioning(
    spark, limit_groups
):
    df = make_labelled_df(spark, 601)
    baseline_split = sorted(splits.stratified_split(df).collect())
    assignments = [row.split for row in baseline_split if row.label == 120]
    assert sum(a != b for a, b in zip(assignments, assignments[1:])) > 40
    assert sorted(splits.stratified_split(df, seed=11).collect()) != baseline_split
    limit_groups(9)
    assert (
        sorted(splits.stratified_split(df.repartition(5, "recording")).collect())
        == baseline_split
    )


@pytest.mark.parametrize("data", ["study", "messy_study"])
def test_participant_split_assigns_each_participant_to_one_split(spark, request, data):
    split_df = scores.participant_split(spark, request.getfixturevalue(data))
    participant_rows = split_df.drop("recording").distinct().collect()
    quotas = held_out_quotas([row.label for row in participant_rows])
    assert len(participant_rows) == len({row.participant for row in participant_rows})
    assert Counter(
        row.label for row in participant_rows if row.split == "test"
    ) == Counter(quotas)
    assert all(
        row.label_test_participants == quotas[row.label] for row in participant_rows
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(13, [3, 3, 3, 2, 2]), (10, [2] * 5), (3, [1, 1, 1])]
)
def test_contiguous_fold_sizes(spark, n_rows, sizes):
    folds = splits.contiguous_folds(make_labelled_df(spark, n_rows), 5)
    expected = [fold for fold, size in enumerate(sizes) for _ in range(size)]
    assert [row.fold for row in sorted(folds.rows.collect())] == expected
    assert folds.are_filled == (n_rows >= 5)
