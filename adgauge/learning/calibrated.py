"""Recommendations calibrated to each seller's estimated response to advertising pressure."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, lit, when

from adgauge.functions.numeric import clamp_min, clamp
from adgauge.keys import SELLER, SKU_DAY_KEY
from adgauge.learning.effects import CALIBRATED_TARGETS, calibrate_forecast
from adgauge.operators.ranking import first_per_key
from adgauge.operators.skew import broadcast_if_small
from adgauge.plans.forecasting import forecast_scenarios
from adgauge.plans.history import compute_latest_features
from adgauge.plans.recommend import to_result_schema, profit_sort_order
from adgauge.plans.scenarios import (
    ECONOMIC_INPUTS,
    FORMULA_FEATURES,
    FORMULAS,
    PRESSURE,
    Scenario,
    scenario_profits,
)
from adgauge.sources.files import materialize

CALIBRATED_FORMULAS = {
    "position": lambda s: clamp_min(
        1, s["base_position"] + _pressure_effect(s, "position")
    ),
    "impressions": lambda s: clamp_min(1, s["base_impressions"])
    * exp(_pressure_effect(s, "log_impressions")),
    "cr1": lambda s: s["base_cr1"] + _pressure_effect(s, "cr1"),
    "cr2": lambda s: s["base_cr2"] + _pressure_effect(s, "cr2"),
}


def recommend_calibrated(daily_df: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Return the optimal pressure per SKU, using slopes from ``calibrate_forecast`` instead of the built-in ones.

    Each target is adjusted from its baseline by its slope times the change from the previous day's
    pressure. Sellers with fewer than ``min_pairs`` consecutive-day pairs, or with constant pressure,
    fall back to the built-in formulas. The ``slopes`` column records which were used:
    ``measured`` or ``built_in``.
    """
    required_columns = dict.fromkeys(
        [
            *SKU_DAY_KEY,
            "offer_id",
            *ECONOMIC_INPUTS,
            *(feature.source for feature in FORMULA_FEATURES),
        ]
    )
    calibration_df = materialize(daily_df.select(*required_columns), "calibration_days")
    estimates_df = calibrate_forecast(calibration_df).filter(
        (col("pair_count") >= min_pairs) & isnotnull("slope")
    )
    slopes_df = estimates_df.groupBy(SELLER).agg(
        lit("measured").alias("slopes"),
        *(
            F.max(when(col("target") == name, col("slope"))).alias(f"{name}_slope")
            for name in CALIBRATED_TARGETS
        ),
    )
    slopes_df = broadcast_if_small(materialize(slopes_df, "slopes"))
    features_df = (
        compute_latest_features(calibration_df, FORMULA_FEATURES)
        .join(slopes_df, SELLER, "left")
        .fillna({"slopes": "built_in"})
    )
    predictions_df = forecast_scenarios(
        features_df,
        models={target: partial(_forecast, target) for target in CALIBRATED_FORMULAS},
    )
    return to_result_schema(
        first_per_key(
            scenario_profits(predictions_df), SKU_DAY_KEY, profit_sort_order()
        ),
        "slopes",
    )


def _forecast(target: str, scenario: Scenario) -> Column:
    return when(
        scenario["slopes"] == "measured", CALIBRATED_FORMULAS[target](scenario)
    ).otherwise(FORMULAS[target](scenario))


def _pressure_effect(scenario: Scenario, target: str) -> Column:
    return scenario[f"{target}_slope"] * (
        scenario[PRESSURE] - clamp(0, 100, scenario["base_pressure"])
    )
