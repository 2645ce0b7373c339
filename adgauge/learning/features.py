"""Forecast features derived from a day's date, pressure and price, and from the preceding days.

Models predict a target's deviation from the SKU's 30-day baseline, so one set of weights fits
both small and large SKUs. Deviations are clipped to limit the influence of outliers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, exp, expr, log, log1p, sin, weekday

from adgauge.functions.numeric import clamp_min, clamp
from adgauge.keys import DAY
from adgauge.operators.timeseries import Lookback, calendar_lag, trailing_mean
from adgauge.plans.scenarios import ACTUALS


@dataclass(frozen=True)
class TargetScale:
    """Transformation to the scale on which a target responds linearly.

    Attributes:
        log_offset: offset added before the log transform; ``None`` leaves the target untransformed.
        cap: maximum absolute deviation from the baseline; larger deviations are clipped.
        bounds: lower and upper bounds for predictions.
    """

    log_offset: float | None
    cap: float
    bounds: tuple[float, float]

    def encode(self, value: Column) -> Column:
        """Transform a target value to the model scale."""
        return (
            value
            if self.log_offset is None
            else log(clamp_min(0, value) + self.log_offset)
        )

    def decode(self, level: Column) -> Column:
        """Transform ``level`` back to the target's original scale and clamp it to ``bounds``."""
        return clamp(
            *self.bounds,
            level if self.log_offset is None else exp(level) - self.log_offset,
        )


TARGET_SCALES = {
    "position": TargetScale(None, 100, (1, math.inf)),
    "impressions": TargetScale(50, 1, (0, math.inf)),
    "cr1": TargetScale(0.01, 1, (0, 1)),
    "cr2": TargetScale(0.01, 1, (0, 1)),
}
LOG_PRICE_CAP = 0.5
INPUT_FEATURES = (
    "level_yesterday",
    "level_recent",
    "pressure_today",
    "pressure_yesterday",
    "pressure_recent",
    "price_today",
    "weekday_sine",
    "weekday_cosine",
)


def pressure_level(pressure: Column) -> Column:
    """Clamp pressure to [0, 100] for modeling. Out-of-range values come from refunds and very low revenue."""
    return clamp(0, 100, pressure)


def with_levels(daily_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add ``*_level`` columns with the targets, pressure and price transformed to their model scales."""
    levels = {
        f"{target}_level": TARGET_SCALES[target].encode(col(ACTUALS[target]))
        for target in targets
    }
    levels["pressure_level"] = pressure_level(col("advertising_pressure_today"))
    levels["price_level"] = log1p(clamp_min(0, col("product_price")))
    return daily_df.withColumns(levels)


def model_lookbacks(targets: Sequence[str]) -> list[Lookback]:
    """Return the lags and trailing means over ``with_levels`` output needed to model ``targets``."""
    lookbacks = [trailing_mean("price_level_30", "price_level", 30)]
    for level_col in (f"{series}_level" for series in (*targets, "pressure")):
        lookbacks += [
            trailing_mean(f"{level_col}_{days}", level_col, days) for days in (1, 5, 30)
        ]
    return lookbacks + [
        calendar_lag(f"{target}_before", ACTUALS[target], 1) for target in targets
    ]


def baseline_level(target: str) -> Column:
    """Return the SKU's 30-day trailing mean of ``target`` on the model scale."""
    return col(f"{target}_level_30")


def deviation_from_baseline(target: str, level_col: str) -> Column:
    """Return the clipped deviation of ``level_col`` from the target's baseline."""
    cap = TARGET_SCALES[target].cap
    return clamp(-cap, cap, col(level_col) - baseline_level(target))


def model_inputs(target: str) -> list[Column]:
    """Return the expressions for ``INPUT_FEATURES``. Requires the ``model_lookbacks`` columns."""
    angle = weekday(DAY) * (2 * math.pi / 7)
    return [
        deviation_from_baseline(target, f"{target}_level_1"),
        deviation_from_baseline(target, f"{target}_level_5"),
        *(
            expr(f"pressure_level{suffix} - pressure_level_30")
            for suffix in ("", "_1", "_5")
        ),
        clamp(
            -LOG_PRICE_CAP, LOG_PRICE_CAP, col("price_level") - col("price_level_30")
        ),
        sin(angle),
        cos(angle),
    ]
