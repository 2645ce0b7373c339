"""Profit formulas. Ad cost is based on redeemed revenue; cost of goods applies to every ordered unit."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from adgauge.functions.numeric import Values


def redeemed_share(redemption_rate: Column) -> Column:
    """Return the share of ordered value that is paid for. A rate of 0 means unknown and defaults to 1."""
    return when(redemption_rate == 0, 1.0).otherwise(redemption_rate)


def unit_cost(
    known_cost: Column, price: Column, margin: Column, fixed_cost: Column
) -> Column:
    """Add the fixed cost to the known cost if it is positive, otherwise to price minus margin."""
    return when(known_cost > 0, known_cost).otherwise(price - margin) + fixed_cost


def revenue(orders: Values, price: Values, redemption_rate: Values) -> Values:
    """Return the ordered value adjusted by the redemption rate."""
    return orders * price * redemption_rate


def ad_cost(redeemed_revenue: Values, pressure: Values) -> Values:
    """Compute ad spend as ``pressure`` percent of ``redeemed_revenue``."""
    return redeemed_revenue * pressure / 100


def net_profit(
    redeemed_revenue: Values, ad_spend: Values, orders: Values, cost_per_unit: Values
) -> Values:
    """Return revenue minus ad spend and cost of goods. The result may be negative."""
    return redeemed_revenue - ad_spend - orders * cost_per_unit


def profit_per_order(
    price: Values, redemption_rate: Values, pressure: Values, cost_per_unit: Values
) -> Values:
    """Return the profit on a single ordered unit."""
    return price * redemption_rate * (1 - pressure * 0.01) - cost_per_unit
