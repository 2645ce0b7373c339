"""Rates and prices derived from a single funnel or advertising row.

Rounding is exact, with ties rounded away from zero (HALF_UP).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnotnull, rint, try_divide, when

from adgauge.functions.numeric import safe_divide, clamp


def is_valid_sale() -> Column:
    """Check that a raw funnel row has orders, a position and a cart conversion rate."""
    return (
        (col("ordered_units") > 0)
        & isnotnull("position_category")
        & isnotnull("conv_tocart")
    )


def pressure_percent(spend: Column, revenue: Column) -> Column:
    """Compute advertising pressure: spend as an integer percentage of ad revenue. May be negative or above 100."""
    return _divide_to_hundredths(spend, revenue)


def percent_to_rate(percent: Column) -> Column:
    """Convert a percentage to a fraction with four decimal places."""
    return (percent * Decimal("0.01")).cast("decimal(10,4)")


def order_conversion(units: Column, cart_adds: Column) -> Column:
    """Return ordered units per cart addition, clamped to [0, 1], or 0 if there are no cart additions."""
    return clamp(0, 1, try_divide(units, cart_adds))


def unit_margin(revenue: Column, units: Column, margin_share: Decimal) -> Column:
    """Return ``margin_share`` of the realized unit price, rounded to cents."""
    return (
        _divide_to_hundredths(revenue * margin_share, units) * Decimal("0.01")
    ).cast("decimal(18,2)")


def _divide_to_hundredths(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and return the quotient as an integer number of hundredths.

    Decimal arithmetic is slow, so it is only used when the double estimate is too close to a rounding tie.
    That path uses integer division because Spark rounds quotients of wide decimals to as few as six places.
    """
    estimate = safe_divide(numerator, denominator) * 100
    rounded = rint(estimate)
    is_unambiguous = F.abs(estimate - rounded) + F.abs(estimate) * 1e-12 < 0.499
    magnitude = call_function(
        "div", F.abs(numerator) * 200 + F.abs(denominator), F.abs(denominator) * 2
    )
    return (
        when(is_unambiguous, rounded.cast("long"))
        .when(estimate > 0, magnitude)
        .when(estimate < 0, -magnitude)
    )
