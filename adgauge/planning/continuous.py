"""Optimize pressure over the continuous range [0, 100].

Profit is a product of factors that are linear in pressure, or linear and capped. The one exception
is the position reward, which starts to rise where the SKU becomes visible. On either side of that
point the magnitude of the profit is therefore log-concave: profit is unimodal where it is positive,
and is maximized at an endpoint where it is negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from adgauge.functions import forecast
from adgauge.functions.numeric import clamp
from adgauge.keys import SELLER, SKU_KEY
from adgauge.plans.recommend import select_best_scenarios
from adgauge.plans.scenarios import PRESSURE, factored_profit, outcome_at

# Each step shrinks the interval to 51% of its width; 36 steps reduce 100 points to 3e-9.
SEARCH_STEPS = 36
INTERVAL_SHRINK_FACTOR = 0.51


def find_continuous_optimum(baselines: DataFrame) -> DataFrame:
    """Return the optimal integer and continuous pressures for each baseline, with their profits."""
    position_gap = col("base_position") - forecast.VISIBLE_POSITION
    unit_revenue = col("unit_price") * col("redeemed_share")
    break_even = 100 * (1 - try_divide(col("unit_cost"), unit_revenue))
    zero_conversion_pressure = col("base_cr2") / forecast.CR2_LOSS_PER_POINT
    breakpoints = {
        "visible_from": col("base_pressure")
        + position_gap / forecast.POSITION_GAIN_PER_POINT,
        "gain_from": when(unit_revenue < 0, break_even).otherwise(0),
        "gain_to": least(zero_conversion_pressure, when(unit_revenue > 0, break_even)),
    }
    candidates = array(
        col(PRESSURE).cast("double"),
        "visible_from",
        _find_profit_peak(col("gain_from"), least("visible_from", "gain_to")),
        _find_profit_peak(greatest("visible_from", "gain_from"), col("gain_to")),
    )

    def score_candidate(pressure: Column) -> Column:
        return struct(
            outcome_at(pressure)["expected_profit"].alias("profit"),
            pressure.alias("pressure"),
        )

    return (
        select_best_scenarios(baselines, SKU_KEY)
        .withColumns(
            {name: clamp(0, 100, point) for name, point in breakpoints.items()}
        )
        .withColumn("best", array_max(transform(candidates, score_candidate)))
        .selectExpr(
            SELLER,
            "sku",
            f"{PRESSURE} AS grid_pressure",
            "expected_profit AS grid_profit",
            "best.pressure AS best_pressure",
            "best.profit AS best_profit",
        )
    )


def _find_profit_peak(start: Column, end: Column) -> Column:
    """Find the profit-maximizing pressure in ``[start, end]`` by ternary search, assuming profit is unimodal there."""

    def shrink_interval(interval: Column, _step: Column) -> Column:
        low, high = interval[0], interval[1]
        new_width = (high - low) * INTERVAL_SHRINK_FACTOR
        is_increasing = factored_profit(high - new_width) < factored_profit(
            low + new_width
        )
        return when(is_increasing, array(high - new_width, high)).otherwise(
            array(low, low + new_width)
        )

    steps = sequence(lit(1), lit(SEARCH_STEPS))
    return aggregate(
        steps,
        array(start, end).cast("array<double>"),
        shrink_interval,
        lambda interval: interval[0],
    )
