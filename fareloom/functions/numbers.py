"""Numeric expressions: NaN and infinity handling, parsing and formatting.

Spark sorts NaN above every number, so a NaN left in a column would pass `price > 0`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import format_number, lit, ln, nanvl, translate, when

from fareloom.functions import ColumnOrName, as_column


def is_finite(number: ColumnOrName) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def is_positive(number: ColumnOrName) -> Column:
    """Return whether the number is finite and greater than zero, or null for null input."""
    number = as_column(number)
    return (number > 0.0) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    return when(is_finite(number), as_column(number))


def nan_to_null(number: ColumnOrName) -> Column:
    return nanvl(number, lit(None))


def positive_log(number: ColumnOrName) -> Column:
    """Return the natural log of a finite, positive number, or null otherwise."""
    return when(is_positive(number), ln(number))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional fractional part as a double; return null for other input."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def fixed_decimals(number: ColumnOrName, scale: int = 2) -> Column:
    """Format the number with exactly `scale` decimal places, using half-even rounding."""
    return translate(format_number(number, scale), ",", "")
