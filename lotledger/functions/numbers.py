"""Numeric parsing and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"


def is_finite(number: Column | str) -> Column:
    return F.abs(number) < math.inf


def to_number(text: Column) -> Column:
    """Parse a decimal or infinity literal as a double. Return null for anything else.

    A plain cast would also accept '40d', 'NaN' and hexadecimal, and turn an overflow into infinity.
    """
    value = text.try_cast("double")
    return when(
        when(is_finite(value), text.rlike(DECIMAL_PATTERN)).otherwise(
            text.rlike(INFINITY_PATTERN)
        ),
        value,
    )


def round_to_tenth(number: Column) -> Column:
    """Round to one decimal place using half-even rounding: 40.25 becomes 40.2."""
    return rint(number * 10) / 10
