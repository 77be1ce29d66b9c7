"""Test the accepted number formats against a reference regex."""

import itertools
import re

from pyspark.sql.functions import col

from gazeloom.functions.numbers import decimal_number
from tests.running import get_query_plan


def test_decimal_parsing_matches_reference_regex_without_rlike(spark):
    # Synthetic strings, most of them deliberately not valid numbers.
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("1,e+- \t\0dF", repeat=length)
    ]
    texts += [
        "0x1p3",
        "0X1P3",
        "Infinity",
        "-inf",
        "NaN",
        "1.",
        ".5",
        "1/",
        "1\n",
        "\u0661",
        "1\u00a0",
        "1_0",
    ]
    number_regex = re.compile(
        r" *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *"
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = df.select(
        "text", decimal_number(col("text"), decimal_comma=True).alias("number")
    )
    assert dict(parsed_df.collect()) == {
        text: number_regex.fullmatch(text) and float(text.replace(",", "."))
        for text in texts
    }
    assert "RLIKE" not in get_query_plan(parsed_df)
