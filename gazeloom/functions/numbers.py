"""Strict numeric parsing. Missing or invalid values are always null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, replace, substring, trim, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns infinities into NaN, evaluating `value` only once.
    return nanvl(value % math.inf, lit(None))


def decimal_number(text: Column, decimal_comma: bool = False) -> Column:
    """Parse a finite ASCII decimal with an optional sign, exponent and surrounding spaces. Return null if invalid."""
    normalised = replace(text, lit(","), lit(".")) if decimal_comma else text
    # The cast validates the format, but also accepts "1d", "0x1p3" and leading or trailing control characters.
    trimmed = trim(text)
    is_hexadecimal = text.contains("x") | text.contains("X")
    has_valid_ends = (trimmed >= "+") & substring(trimmed, -1, 1).between(",", "9")
    return finite(when(has_valid_ends & ~is_hexadecimal, normalised.try_cast("double")))
