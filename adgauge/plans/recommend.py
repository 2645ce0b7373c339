"""Select the advertising pressure that maximizes expected profit."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    explode,
    greatest,
    inline,
    lit,
    nanvl,
)
from pyspark.sql.types import DoubleType, IntegerType

from adgauge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from adgauge.keys import DAY, SELLER, SKU_DAY_KEY, existing_columns
from adgauge.operators.ranking import first_per_key, top_n_per_key
from adgauge.plans import forecasting, history, mart, scenarios
from adgauge.plans.forecasting import Model
from adgauge.plans.scenarios import ALL_PRESSURES, FORECASTS, PRESSURE
from adgauge.sources.schemas import DATE, STRING, BIGINT, Table
from adgauge.sources.tables import Sources

# The result schema lists the SKU-day fields first, then the recommendation and its forecasts.
SUBJECT_FIELDS = {
    SELLER: STRING,
    "sku": BIGINT,
    DAY: DATE,
    "offer_id": STRING,
    "current_pressure": BIGINT,
}
RECOMMENDATION_FIELDS = {
    "optimal_pressure": IntegerType(),
    **dict.fromkeys([*FORECASTS, "expected_profit"], DoubleType()),
}
RESULT_SCHEMA = Table(SUBJECT_FIELDS | RECOMMENDATION_FIELDS).schema

# Tolerance for profit comparisons, relative to turnover. Well above the floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12


def recommend(
    sources: Sources,
    seller: str | None = None,
    pressures: Iterable[int] = ALL_PRESSURES,
    models: Mapping[str, Model] | None = None,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the pressure with the highest expected profit for each SKU, as a single lazy query.

    Each SKU is evaluated on its own latest selling day. Ties go to the lowest pressure, and a
    SKU that is unprofitable at every pressure still gets the scenario with the smallest loss.

    Args:
        sources: the raw source tables.
        seller: the seller to filter on; all sellers by default.
        pressures: the candidate pressures, as integer percentages.
        models: overrides for the built-in formulas; see ``forecasting.forecast_scenarios``.
        assumptions: the business constants.
    """
    extracts = mart.Extracts.of(sources.for_seller(seller), assumptions)
    return recommend_from_daily(
        mart.daily_metrics(extracts, assumptions), pressures, models
    )


def recommend_from_daily(
    daily_df: DataFrame,
    pressures: Iterable[int] = ALL_PRESSURES,
    models: Mapping[str, Model] | None = None,
) -> DataFrame:
    """Like ``recommend``, but start from typed daily metrics with one row per SKU and day."""
    if forecasting.validate_models(models):
        predictions = forecasting.forecast_scenarios(
            history.compute_latest_features(daily_df), pressures, models
        )
        return select_best_pressure(scenarios.scenario_profits(predictions))
    return to_result_schema(
        select_best_scenarios(
            build_latest_baselines(daily_df),
            existing_columns(daily_df, SKU_DAY_KEY),
            pressures,
        )
    )


def recommend_every_day(daily_df: DataFrame) -> DataFrame:
    """Compute a recommendation per SKU and day with the built-in formulas, treating each day as the latest."""
    features_df = history.history_features(daily_df, scenarios.FORMULA_FEATURES)
    return to_result_schema(
        select_best_scenarios(
            build_baselines(features_df), existing_columns(daily_df, SKU_DAY_KEY)
        )
    )


def build_baselines(features_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project feature rows to ``SUBJECT_FIELDS``, the columns in ``keep`` and the formula inputs."""
    input_cols = scenarios.baseline_inputs(features_df) | scenarios.unit_economics(
        features_df
    )
    baselines_df = features_df.withColumns(input_cols).withColumnRenamed(
        "advertising_pressure_today", "current_pressure"
    )
    return baselines_df.select(
        *existing_columns(baselines_df, SUBJECT_FIELDS), *keep, *input_cols
    )


def build_latest_baselines(daily_df: DataFrame) -> DataFrame:
    """Build the baseline for each SKU's latest day."""
    return build_baselines(
        history.compute_latest_features(daily_df, scenarios.FORMULA_FEATURES)
    )


def build_all_scenarios(
    baselines_df: DataFrame, pressures: Iterable[int] = ALL_PRESSURES
) -> DataFrame:
    """Explode each baseline into one row per candidate pressure, with built-in forecasts and earnings."""
    exploded_df = baselines_df.withColumn(
        PRESSURE, explode(scenarios.pressure_array(pressures))
    )
    return exploded_df.withColumns(scenarios.outcome_at(col(PRESSURE)))


def select_best_scenarios(
    baselines_df: DataFrame,
    keys: Sequence[str],
    pressures: Iterable[int] = ALL_PRESSURES,
) -> DataFrame:
    """Return the most profitable ``build_all_scenarios`` row for each baseline, identified by ``keys``.

    Only a local maximum on the pressure grid can be optimal. Filtering for those in generated
    code leaves one or two rows per baseline to sort, instead of one per candidate.
    """
    grid = sorted(set(pressures))
    neighbours = arrays_zip(
        scenarios.pressure_array(grid).alias(PRESSURE),
        scenarios.pressure_array(grid[:1] + grid[:-1]).alias("_below"),
        scenarios.pressure_array(grid[1:] + grid[-1:]).alias("_above"),
    )
    turnover = (F.abs("base_impressions") + 1) * (
        F.abs("unit_price") + F.abs("unit_cost")
    )
    profit, prev_profit, next_profit = (
        scenarios.factored_profit(col(name)) for name in (PRESSURE, "_below", "_above")
    )
    local_maxima_df = (
        baselines_df.select("*", inline(neighbours))
        .filter(
            profit + turnover * ROUNDING_TOLERANCE >= greatest(prev_profit, next_profit)
        )
        .drop("_below", "_above")
    )
    return first_per_key(
        local_maxima_df.withColumns(scenarios.outcome_at(col(PRESSURE))),
        keys,
        profit_sort_order(),
    )


def profit_sort_order() -> list[Column]:
    """Return the scenario sort order: profit descending with nulls and NaNs last, then pressure ascending."""
    return [
        nanvl("expected_profit", lit(None)).desc_nulls_last(),
        asc_nulls_last(PRESSURE),
    ]


def select_best_pressure(profits_df: DataFrame) -> DataFrame:
    """Return the top-ranked row per SKU and day from any table of scenario profits, in the result schema."""
    return to_result_schema(
        first_per_key(
            profits_df, existing_columns(profits_df, SKU_DAY_KEY), profit_sort_order()
        )
    )


def rank_scenarios(profits_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` scenarios per SKU and day, with the profit gap to the best one."""
    keys = existing_columns(profits_df, SKU_DAY_KEY)
    best_profit = F.max("expected_profit").over(Window.partitionBy(*keys))
    top_scenarios_df = top_n_per_key(profits_df, keys, profit_sort_order(), count)
    return top_scenarios_df.withColumn(
        "profit_behind", best_profit - col("expected_profit")
    )


def to_result_schema(selected_df: DataFrame, *keep: str) -> DataFrame:
    """Rename and select scenario columns to match ``RESULT_SCHEMA``, followed by the columns in ``keep``."""
    renamed_df = selected_df.withColumnsRenamed(
        {"advertising_pressure_today": "current_pressure", PRESSURE: "optimal_pressure"}
    )
    return renamed_df.select(*existing_columns(renamed_df, RESULT_SCHEMA.names), *keep)
