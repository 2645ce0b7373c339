"""Helpers for missing, malformed or out-of-range numbers. Missing values are always null, never NaN."""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when
from pyspark.sql.types import DecimalType, DoubleType, IntegralType, StringType

Values = Column | np.ndarray

# Spark's cast also accepts "1d", "7f", "NaN" and "inf", so validate strings against these patterns first.
MANTISSA_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
PLAIN_NUMBER_PATTERN = rf"\A *{MANTISSA_PATTERN} *\z"
NUMBER_PATTERN = rf"\A *{MANTISSA_PATTERN}(?:[eE][+-]?[0-9]+)? *\z"

# Magnitudes below this round to zero at every supported decimal scale.
ZERO_THRESHOLD = 1e-39


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def clamp_min(lower: float, value: Values) -> Values:
    """Clamp ``value`` to a minimum of ``lower``. Null becomes ``lower``."""
    return (
        greatest(lit(float(lower)), value)
        if isinstance(value, Column)
        else np.maximum(lower, value)
    )


def clamp(lower: float, upper: float, value: Values) -> Values:
    """Clamp ``value`` to ``[lower, upper]``. Null becomes ``lower``."""
    clamped = clamp_min(lower, value)
    return (
        least(lit(float(upper)), clamped)
        if isinstance(value, Column)
        else np.minimum(upper, clamped)
    )


def clamp_rate(value: Column) -> Column:
    """Clamp to [0, 1], preserving nulls."""
    return when(value < 0, 0).when(value > 1, 1).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_ignore_nulls(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null ``values``, or 0 if all are null."""
    total = reduce(operator.add, (coalesce(value, lit(0.0)) for value in values))
    non_null_count = reduce(
        operator.add, (value.isNotNull().cast("double") for value in values)
    )
    return total / greatest(non_null_count, lit(1.0))


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, returning null if it is malformed or not finite."""
    return finite_or_null(when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a numeric string as ``dtype`` with exact rounding, returning null if it is malformed or overflows.

    Scientific notation is range-checked first because the cast rejects ``0e99`` and expands ``1e-999999999``.
    """
    magnitude = F.abs(text.try_cast("double"))
    safe_text = when(magnitude < ZERO_THRESHOLD, "0").when(
        magnitude < float("inf"), text
    )
    return (
        when(text.rlike(PLAIN_NUMBER_PATTERN), text)
        .when(text.rlike(NUMBER_PATTERN), safe_text)
        .try_cast(dtype)
    )


def as_number(df: DataFrame, col_name: str) -> Column:
    """Convert a column to a numeric type. Integers keep their type; a missing column yields null."""
    if col_name not in df.columns:
        return lit(None).cast("double")
    column = col(col_name)
    dtype = df.schema[col_name].dataType
    if isinstance(dtype, IntegralType):
        return column
    if isinstance(dtype, StringType):
        return parse_number(column)
    return finite_or_null(
        column if isinstance(dtype, DoubleType) else column.cast("double")
    )


def number_or_zero(df: DataFrame, col_name: str) -> Column:
    """Convert a column to double, defaulting to 0 for a missing column, invalid value or null."""
    return coalesce(as_number(df, col_name), lit(0.0))


def as_decimal(df: DataFrame, col_name: str, dtype: DecimalType) -> Column:
    """Convert a column to ``dtype``, rounding ties away from zero and returning null on overflow."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return parse_decimal(col(col_name), dtype)
    return col(col_name).try_cast(dtype)
