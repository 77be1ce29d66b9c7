"""Test scalar column functions. The malformed strings are synthetic test data."""

import csv as python_csv
import io
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit

from gazeloom.functions import gaze, numbers
from gazeloom.models.trees.settings import ForestSettings
from tests import brute_force


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.range(1).select(
        explode(array(*[lit(value).cast(data_type) for value in values])).alias("value")
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_parses_diameters(spark):
    expected = {
        "3,14": 3.14,
        "3.14": 3.14,
        " -1,5E+1 ": -15.0,
        "0,00": None,
        "0.00": None,
        "0,0": 0.0,
        " 0,00": 0.0,
        **dict.fromkeys(
            [
                "",
                "NaN",
                "Infinity",
                "1e999",
                "3,1,4",
                "3,25 mm",
                "2d",
                "0x10",
                "3\n",
                "\u0663",
                None,
            ]
        ),
    }
    assert evaluate(spark, gaze.diameter, expected) == list(expected.values())


def test_is_unparsable_flags_only_non_null_non_numeric_strings(spark):
    assert evaluate(spark, gaze.is_unparsable, ["err", "", "0,00", "3,2", None]) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, -1e308, 5e-324, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, numbers.finite, values, "double") == [
        1.5,
        -1e308,
        5e-324,
        None,
        None,
        None,
        None,
    ]


def test_duration_class_boundaries(spark):
    classes = evaluate(
        spark, gaze.duration_class, [150, 150.5, 899.9, 900, None], "double"
    )
    assert classes == ["short", "medium", "medium", "long", "medium"]
    assert evaluate(spark, gaze.class_code, ["short", "medium", "long"]) == [0, 1, 2]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE d\t", max_size=5), min_size=30, max_size=60))
def test_decimal_parsing_matches_python(spark, texts):
    assert evaluate(spark, numbers.decimal_number, texts) == [
        brute_force.number(text) for text in texts
    ]


def test_bootstrap_weights_are_poisson_and_independent_between_trees():
    weights, other_weights = ForestSettings(classifies=True, n_trees=2).times_drawn(
        np.arange(2), np.arange(200_000)
    )
    stats = [
        weights.mean(),
        weights.var(),
        np.mean(weights == 0),
        np.corrcoef(weights, other_weights)[0, 1],
    ]
    assert stats == pytest.approx([1, 1, math.exp(-1), 0], abs=0.02)
