"""Compute scenarios: the built-in forecasts and earnings for a SKU at a candidate pressure."""

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from adgauge.functions import forecast, profit
from adgauge.functions.numeric import (
    Values,
    as_number,
    mean_ignore_nulls,
    number_or_zero,
    clamp,
)
from adgauge.plans import history

PRESSURE = "candidate_pressure"
ALL_PRESSURES = range(101)

# Targets are forecast in this order, and each may depend on earlier ones.
TARGETS = ("position", "impressions", "cr1", "cr2")
RATE_TARGETS = ("cr1", "cr2")
# Maps each forecast to the daily metric it predicts. Orders are derived from the targets and have no model.
ACTUALS = {
    "position": "search_and_catalog_position",
    "impressions": "search_and_catalog_impressions",
    "cr1": "cr1",
    "cr2": "cr2",
    "orders": "units_ordered",
}
FORECASTS = [f"expected_{name}" for name in ACTUALS]

# Inputs to the built-in formulas: the previous day's levels and, for each rate, the mean of four features.
LEVEL_INPUTS = {
    "base_position": "search_and_catalog_position_yesterday",
    "base_pressure": "advertising_pressure_yesterday",
    "base_impressions": "impressions_yesterday",
}
RATE_INPUTS = {
    f"base_{rate}": (f"{rate}_avg15", f"{rate}_avg5", f"{rate}_yesterday", rate)
    for rate in RATE_TARGETS
}
FORMULA_FEATURES = [
    feature
    for feature in history.FEATURES
    if feature.name in LEVEL_INPUTS.values()
    or feature.name in RATE_INPUTS.get(f"base_{feature.source}", ())
]
# Input columns of the profit formula, and the unit economics derived from them.
ECONOMIC_INPUTS = [
    "product_price",
    "unit_cost_price",
    "unit_margin",
    "base_fixed_cost_per_unit",
    "redemption_prct",
]
ECONOMICS = ["unit_price", "redeemed_share", "unit_cost"]
BASELINE = [*LEVEL_INPUTS, *RATE_INPUTS, *ECONOMICS]


class Scenario(dict[str, Values]):
    """Scenario values keyed by name. A missing key resolves to the DataFrame column of the same name."""

    def __missing__(self, name: str) -> Column:
        return col(name)


FORMULAS: dict[str, Callable[[Scenario], Values]] = {
    "position": lambda s: forecast.predict_position(
        s["base_position"], s["base_pressure"], s[PRESSURE]
    ),
    "impressions": lambda s: forecast.predict_impressions(
        s["base_impressions"], s[PRESSURE], s["expected_position"]
    ),
    "cr1": lambda s: forecast.predict_cart_rate(s["base_cr1"], s[PRESSURE]),
    "cr2": lambda s: forecast.predict_order_rate(s["base_cr2"], s[PRESSURE]),
}


def baseline_inputs(df: DataFrame) -> dict[str, Column]:
    """Return non-null formula inputs. Missing levels default to 0, and rate averages skip missing values."""
    levels = {
        name: number_or_zero(df, source_col)
        for name, source_col in LEVEL_INPUTS.items()
    }
    rates = {
        name: clamp(
            0,
            1,
            mean_ignore_nulls(
                [as_number(df, source_col) for source_col in source_cols]
            ),
        )
        for name, source_cols in RATE_INPUTS.items()
    }
    return levels | rates


def unit_economics(df: DataFrame) -> dict[str, Column]:
    """Return the price, redeemed share and cost per ordered unit. Missing inputs default to 0."""
    price, known_cost, margin, fixed_cost, redemption = (
        number_or_zero(df, name) for name in ECONOMIC_INPUTS
    )
    return {
        "unit_price": price,
        "redeemed_share": profit.redeemed_share(redemption),
        "unit_cost": profit.unit_cost(known_cost, price, margin, fixed_cost),
    }


def expected_orders(scenario: Scenario) -> Values:
    """Compute expected orders from a scenario's forecast impressions and conversion rates."""
    return forecast.predict_orders(
        *(scenario[f"expected_{target}"] for target in ("impressions", "cr1", "cr2"))
    )


def compute_earnings(scenario: Scenario) -> dict[str, Values]:
    """Compute revenue, ad cost and profit from a scenario's expected orders."""
    orders = scenario["expected_orders"]
    revenue = profit.revenue(orders, scenario["unit_price"], scenario["redeemed_share"])
    ad_cost = profit.ad_cost(revenue, scenario[PRESSURE])
    net_profit = profit.net_profit(revenue, ad_cost, orders, scenario["unit_cost"])
    return {
        "expected_revenue": revenue,
        "ad_cost": ad_cost,
        "expected_profit": net_profit,
    }


def forecasts_at(
    pressure: Values, baseline: Mapping[str, Values] | None = None
) -> Scenario:
    """Evaluate the built-in forecast formulas at the given pressure.

    Inputs come from the row's ``BASELINE`` columns, or from the Columns or arrays in ``baseline``.
    """
    scenario = Scenario({**(baseline or {}), PRESSURE: pressure})
    for target in TARGETS:
        scenario[f"expected_{target}"] = FORMULAS[target](scenario)
    scenario["expected_orders"] = expected_orders(scenario)
    return scenario


def outcome_at(
    pressure: Values, baseline: Mapping[str, Values] | None = None
) -> dict[str, Values]:
    """Return the ``forecasts_at`` result with revenue, ad cost and profit added."""
    scenario = forecasts_at(pressure, baseline)
    return scenario | compute_earnings(scenario)


def factored_profit(pressure: Column) -> Column:
    """Compute profit as orders times profit per order, which matches ``outcome_at`` up to rounding error.

    Pressure searches use this form because it generates a third as much code, and the JVM does not
    JIT-compile methods larger than 8,000 bytes.
    """
    profit_per_order = profit.profit_per_order(
        col("unit_price"), col("redeemed_share"), pressure, col("unit_cost")
    )
    return forecasts_at(pressure)["expected_orders"] * profit_per_order


def pressure_array(pressures: Iterable[int]) -> Column:
    """Build an array literal of candidate pressures, preserving order and duplicates."""
    values_sql = ", ".join(str(operator.index(pressure)) for pressure in pressures)
    return expr(f"CAST(array({values_sql}) AS array<int>)")


def scenario_profits(predictions: DataFrame) -> DataFrame:
    """Add expected revenue, ad cost, unit cost and profit to scenarios with ``expected_orders``."""
    input_cols = {
        name: number_or_zero(predictions, name)
        for name in ("expected_orders", PRESSURE)
    }
    scenario = Scenario(input_cols | unit_economics(predictions))
    return predictions.withColumns(
        {"unit_cost": scenario["unit_cost"], **compute_earnings(scenario)}
    )
