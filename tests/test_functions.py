"""Tests for the column functions that parse, clamp and round values."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from adgauge.functions import dates, funnel, numeric
from adgauge.session import create_local_df
from tests.rows import make_df


def apply_column_function(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid = {"5": 5, "5.": 5, ".5": 0.5, " +1e2 ": 100, "-2.5E-1": -0.25, "1e-999": 0}
    # Synthetic invalid inputs, including formats that a plain cast would accept.
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1,5",
        "12%",
        "1d",
        "7f",
        "0x1F",
        "5\n",
        "\t5",
        "٥",
        "1 2",
    ]
    assert apply_column_function(spark, numeric.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_decimal_rounds_exactly_and_returns_null_on_overflow(spark):
    cases = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.00004999999999999999999999999999999999999999": "1.0000",
        "999999.99994": "999999.9999",
        "999999.99995": None,
        "1e6": None,
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 60 + "7": "7",
        " 5. ": "5",
        "1d": None,
    }
    parsed = apply_column_function(
        spark, lambda text: numeric.parse_decimal(text, DecimalType(10, 4)), cases
    )
    assert parsed == [expected and Decimal(expected) for expected in cases.values()]


def test_parse_day_requires_valid_complete_iso_date(spark):
    valid = ["2024-02-29", "2024-02-29 10:00", "2024-02-29Tany\nthing", "2024-02-29 "]
    invalid = [
        None,
        "",
        "2026-02-29",
        "2026-2-3",
        " 2026-02-03",
        "2026-02-03\n",
        "2026-02",
        "0000-01-01",
    ]
    assert apply_column_function(spark, dates.parse_day, valid) == [
        date(2024, 2, 29)
    ] * len(valid)
    assert apply_column_function(spark, dates.parse_day, invalid) == [None] * len(
        invalid
    )


def test_rejects_timezone_aware_cutoff(spark):
    with pytest.raises(ValueError, match="time zone"):
        dates.timestamp_ntz_literal(datetime(2026, 1, 1, tzinfo=UTC))


def test_clamp_rate_preserves_nulls(spark):
    inputs = [None, math.nan, -0.2, 0.3, 1.7]
    clamped = apply_column_function(
        spark,
        lambda value: numeric.clamp_rate(numeric.finite_or_null(value)),
        inputs,
        "double",
    )
    assert clamped == [None, None, 0, 0.3, 1]


def test_missing_columns_nulls_and_invalid_values_default_to_zero(spark):
    df = make_df(spark, {"text": "x", "null": None, "nan": math.nan, "whole": 3})
    columns = [*df.columns, "absent"]
    assert tuple(
        df.select(*(numeric.number_or_zero(df, name) for name in columns)).first()
    ) == (0, 0, 0, 3, 0)


def test_row_mean_skips_nulls(spark):
    df = create_local_df(
        spark, [(0.1, 0.3), (None, 0.3), (None, None)], "a double, b double"
    )
    means = df.select(numeric.mean_ignore_nulls([col("a"), col("b")])).collect()
    assert [row[0] for row in means] == pytest.approx([0.2, 0.3, 0])


def test_order_conversion_is_between_zero_and_one(spark):
    rates = apply_column_function(
        spark,
        lambda carts: funnel.order_conversion(lit(5), carts),
        [0, 2, 20, -4],
        "bigint",
    )
    assert rates == [0, 1, 0.25, 0]


@pytest.mark.parametrize("kind", ["decimal(18,4)", "decimal(28,4)"])
@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**15)),
        min_size=20,
        max_size=60,
    )
)
def test_pressure_rounds_exact_ratio_half_away_from_zero(spark, kind, amounts):
    amounts += [(4_999_999_999, 4 * 10**10), (-4_999_999_999, 4 * 10**10)]
    amounts += [
        (1, 8),
        (-1, 8),
        (29 * 10**12, 2 * 10**14),
        (29 * 10**12 - 1, 2 * 10**14),
    ]
    decimal_amounts = [
        (Decimal(spend).scaleb(-4), Decimal(revenue).scaleb(-4))
        for spend, revenue in amounts
    ]
    df = create_local_df(spark, decimal_amounts, f"spend {kind}, revenue {kind}")
    pressures = df.select(
        funnel.pressure_percent(col("spend"), col("revenue"))
    ).collect()
    for (spend, revenue), (pressure,) in zip(amounts, pressures, strict=True):
        magnitude = math.floor(Fraction(100 * abs(spend), revenue) + Fraction(1, 2))
        assert pressure == (magnitude if spend > 0 else -magnitude)
