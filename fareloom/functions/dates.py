"""Date expressions: strict yyyy-MM-dd parsing and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    element_at,
    lit,
    month,
    substring,
    when,
)

from fareloom.functions import ColumnOrName, as_column, collection_literal

DATE_FORMAT = "yyyy-MM-dd"

# Reject 0000, which is not a valid calendar year.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# An array lookup is many times faster than formatting the date.
_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is malformed or not a valid date."""
    text = as_column(text)
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def leading_date(text: ColumnOrName) -> Column:
    """Parse the date prefix of a timestamp string, ignoring any time or time zone."""
    return parse_date(substring(text, 1, len(DATE_FORMAT)))


def month_name(date: ColumnOrName) -> Column:
    """Return the full English month name, e.g. June rather than Jun."""
    return element_at(collection_literal(_MONTH_NAMES, "array<string>"), month(date))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to the tables' storage format: TIMESTAMP_NTZ in UTC."""
    return convert_timezone(None, lit("UTC"), timestamp)
