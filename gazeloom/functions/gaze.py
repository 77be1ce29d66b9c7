"""Column expressions for the study's cohort, pupil diameter and duration class rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

from gazeloom.functions.numbers import decimal_number
from gazeloom.names import CONTROL_COHORT, DURATION_CLASSES, TEST_COHORT

# File name substring that identifies the test cohort.
TEST_FILE_MARKER = "letter"
# Sentinel values the eye tracker writes when it could not measure a pupil.
NOT_MEASURED_SENTINELS = ("0,00", "0.00")
# Inclusive thresholds for the short and long fixation classes, in milliseconds.
MAX_SHORT_DURATION = 150
MIN_LONG_DURATION = 900


def is_test_file(file_name: Column) -> Column:
    """Check whether an export file belongs to the test cohort. The match is case-sensitive."""
    return file_name.contains(TEST_FILE_MARKER)


def cohort_label(is_test: Column) -> Column:
    """Map a boolean flag to the test or control cohort label."""
    return when(is_test, TEST_COHORT).otherwise(CONTROL_COHORT)


def cohort_from_file_name(file_name: Column) -> Column:
    """Derive the cohort label from an export's file name."""
    return cohort_label(is_test_file(file_name))


def is_not_measured(text: Column) -> Column:
    """Check whether a diameter string is a not-measured sentinel. Zeros in any other format are valid values."""
    return text.isin(*NOT_MEASURED_SENTINELS)


def diameter(text: Column) -> Column:
    """Parse a diameter in millimetres from a string such as ``3,25``. Return null if not measured or not numeric."""
    return when(~is_not_measured(text), decimal_number(text, decimal_comma=True))


def is_unparsable(text: Column) -> Column:
    """Check whether a diameter string is non-null but cannot be parsed as a number."""
    return text.isNotNull() & decimal_number(text, decimal_comma=True).isNull()


def duration_class(duration: Column) -> Column:
    """Classify a duration as ``short``, ``medium`` or ``long``. Null durations default to medium."""
    short, medium, long = DURATION_CLASSES
    return (
        when(duration <= MAX_SHORT_DURATION, short)
        .when(duration >= MIN_LONG_DURATION, long)
        .otherwise(medium)
    )


def class_code(name: Column) -> Column:
    """Encode a duration class as 0 (short), 1 (medium) or 2 (long)."""
    return (array_position(lit(list(DURATION_CLASSES)), name) - 1).cast("int")
