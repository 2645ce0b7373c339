"""Business assumptions that are not available in the source tables."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Assumptions:
    """Constants applied to every SKU.

    Attributes:
        redemption: share of the ordered value that buyers keep and pay for.
        margin_share: share of the price used as margin when the unit cost is unknown.
        fixed_cost_per_unit: handling cost added to every ordered unit.
        price_elasticity: percent change in view-to-order conversion per percent change in price.
    """

    redemption: Decimal = Decimal("0.9")
    margin_share: Decimal = Decimal("0.5")
    fixed_cost_per_unit: float = 0.5
    price_elasticity: float = -3


DEFAULT_ASSUMPTIONS = Assumptions()
