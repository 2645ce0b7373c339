"""Built-in forecasts of how a SKU responds to advertising pressure.

Inputs must not be null. They are Columns, or numpy arrays for the searches that run inside tasks.
"""

from adgauge.functions.numeric import Values, clamp_min, clamp

# Response coefficients: the effect of one point of pressure, and of a good search position.
POSITION_GAIN_PER_POINT = 0.85
POINTS_TO_DOUBLE_IMPRESSIONS = 180
VISIBLE_POSITION = 100
POSITIONS_TO_DOUBLE_IMPRESSIONS = 250
CR1_GAIN_PER_POINT = 0.00035
CR2_LOSS_PER_POINT = 0.00005


def predict_position(
    last_position: Values, last_pressure: Values, pressure: Values
) -> Values:
    """Search rank, which follows the change of pressure and cannot pass first place."""
    return clamp_min(
        1, last_position - (pressure - last_pressure) * POSITION_GAIN_PER_POINT
    )


def predict_impressions(
    last_impressions: Values, pressure: Values, new_position: Values
) -> Values:
    """Search impressions, which grow with pressure and with every place above the visible position."""
    bought = 1 + clamp_min(0, pressure) / POINTS_TO_DOUBLE_IMPRESSIONS
    earned = (
        1
        + clamp_min(0, VISIBLE_POSITION - new_position)
        / POSITIONS_TO_DOUBLE_IMPRESSIONS
    )
    return clamp_min(1, last_impressions) * bought * earned


def predict_cart_rate(usual_rate: Values, pressure: Values) -> Values:
    """Conversion from impression to cart (CR1), which pressure raises."""
    return clamp(0, 1, usual_rate + pressure * CR1_GAIN_PER_POINT)


def predict_order_rate(usual_rate: Values, pressure: Values) -> Values:
    """Conversion from cart to order (CR2), which pressure lowers."""
    return clamp(0, 1, usual_rate - pressure * CR2_LOSS_PER_POINT)


def predict_orders(shown: Values, cr1: Values, cr2: Values) -> Values:
    """Expected units, left fractional."""
    return clamp_min(0, shown * cr1 * cr2)
