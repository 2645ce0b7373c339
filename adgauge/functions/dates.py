"""Helpers for business dates and load timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    regexp_extract,
    try_to_date,
    weekday,
    when,
    year,
)
from pyspark.sql.types import StringType

# Matches yyyy-MM-dd, optionally followed by a time. Year 0000 is not a valid calendar year.
ISO_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\z|[ T])"


def parse_day(text: Column) -> Column:
    """Parse the leading ISO date in ``text``, returning null if it is malformed or not a valid date."""
    return regexp_extract(text, ISO_DATE_PATTERN, 1).try_cast("date")


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse ``text`` with the Spark pattern ``date_format``, returning null unless it round-trips exactly."""
    parsed = try_to_date(text, date_format)
    return when(
        (F.date_format(parsed, date_format) == text) & year(parsed).between(1, 9999),
        parsed,
    )


def as_date(df: DataFrame, col_name: str) -> Column:
    """Convert a string, timestamp or date column to a date."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return parse_day(col(col_name))
    return col(col_name).cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would interpret ``timestamp`` in the system time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"load times have no time zone, got {timestamp.isoformat()}")
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")
