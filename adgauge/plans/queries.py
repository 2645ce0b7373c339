"""Queries that run each stage of the recommendation pipeline on a data directory."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adgauge.keys import DAY, SELLER
from adgauge.plans import extracts, forecasting, history, recommend, scenarios, uploads
from adgauge.plans.forecasting import Model
from adgauge.plans.mart import read_daily_metrics
from adgauge.plans.scenarios import FORECASTS, PRESSURE
from adgauge.plans.scoring import LinearModel
from adgauge.sources.tables import Sources, read_table

SKU_DAY = [SELLER, "sku", DAY]

# Predefined model set that overrides two built-in formulas with smoother ones.
SMOOTHED_MODELS = {
    "position": LinearModel(
        {
            "search_and_catalog_position_yesterday": 0.9,
            "search_and_catalog_position": 0.1,
            PRESSURE: -0.6,
            "advertising_pressure_yesterday": 0.6,
        }
    ),
    "cr1": LinearModel(
        {
            "cr1_avg30": 0.7,
            "cr1_m14": 0.3,
            PRESSURE: 0.0003,
            "expected_position": -0.000013,
        }
    ),
}
# Predefined model set that overrides all four formulas and uses earlier forecasts as inputs to later ones.
CHAINED_MODELS = {
    "position": LinearModel(
        {
            "search_and_catalog_position": 1,
            PRESSURE: -0.5,
            "advertising_pressure_today": 0.5,
        }
    ),
    "impressions": LinearModel(
        {
            "impressions_yesterday": 0.6,
            "impressions_m14": 0.4,
            ("impressions_yesterday", PRESSURE): 0.6 / 150,
            ("impressions_m14", PRESSURE): 0.4 / 150,
            "expected_position": -2,
        }
    ),
    "cr1": LinearModel({"cr1_avg30": 0.5, "cr1_m2": 0.5, PRESSURE: 0.0002}),
    "cr2": LinearModel({"cr2_avg15": 1.1, "expected_cr1": -0.3}),
}


def extract_categories(
    spark: SparkSession, data_dir: str, seller: str | None = None
) -> DataFrame:
    """Return each product with its category path."""
    products = read_table(spark, data_dir, "products", seller)
    return extracts.extract_categories(
        products, read_table(spark, data_dir, "categories")
    )


def extract_advertising(
    spark: SparkSession, data_dir: str, seller: str | None = None
) -> DataFrame:
    """Return daily advertising pressure per SKU from the latest valid ad stats load."""
    return extracts.extract_advertising(read_table(spark, data_dir, "ad_stats", seller))


def extract_prices(
    spark: SparkSession, data_dir: str, seller: str | None = None
) -> DataFrame:
    """Return the earliest recorded price for each product."""
    return extracts.extract_prices(read_table(spark, data_dir, "price_history", seller))


def extract_self_cost(
    spark: SparkSession, data_dir: str, seller: str | None = None
) -> DataFrame:
    """Return the earliest loaded unit cost for each offer ID."""
    return extracts.extract_self_cost(read_table(spark, data_dir, "unit_costs", seller))


def extract_sales(
    spark: SparkSession, data_dir: str, seller: str | None = None
) -> DataFrame:
    """Return one valid funnel row per SKU and day, with conversion rates, realized price and margin."""
    sales_funnel = read_table(spark, data_dir, "sales_funnel", seller)
    return extracts.extract_sales(
        sales_funnel, read_table(spark, data_dir, "sellers", seller)
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all model features: the daily metrics plus 28 lags and 6 trailing means."""
    return history.history_features(read_daily_metrics(spark, data_dir))


def predict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast position, impressions, conversion and orders for each SKU at every pressure."""
    return _load_all_scenarios(spark, data_dir).select(*SKU_DAY, PRESSURE, *FORECASTS)


def scenario_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected revenue, costs and profit for each SKU at every pressure."""
    metric_cols = [
        "expected_orders",
        "expected_revenue",
        "ad_cost",
        "unit_cost",
        "expected_profit",
    ]
    return _load_all_scenarios(spark, data_dir).select(*SKU_DAY, PRESSURE, *metric_cols)


def rank_scenarios(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each SKU's most profitable pressures, with the profit gap to the best one."""
    ranked_df = recommend.rank_scenarios(_load_all_scenarios(spark, data_dir), count)
    return ranked_df.select(
        *SKU_DAY, "place", PRESSURE, "expected_profit", "profit_behind"
    )


def custom_pressure_grid(
    spark: SparkSession,
    data_dir: str,
    pressures: Sequence[int] = (-10, 0, 5, 25, 25, 60, 150),
) -> DataFrame:
    """Compute forecasts and profit for custom candidate pressures, used exactly as given."""
    features_df = history.compute_latest_features(
        read_daily_metrics(spark, data_dir), scenarios.FORMULA_FEATURES
    )
    profits_df = scenarios.scenario_profits(
        forecasting.forecast_scenarios(features_df, pressures)
    )
    return profits_df.select(*SKU_DAY, "slot", PRESSURE, *FORECASTS, "expected_profit")


def model_scoring(
    spark: SparkSession, data_dir: str, models: Mapping[str, Model] = CHAINED_MODELS
) -> DataFrame:
    """Score every scenario with user-supplied models."""
    features_df = history.compute_latest_features(read_daily_metrics(spark, data_dir))
    return forecasting.forecast_scenarios(features_df, models=models).select(
        *SKU_DAY, PRESSURE, *FORECASTS
    )


def optimal_pressure_with_models(
    spark: SparkSession, data_dir: str, models: Mapping[str, Model] = SMOOTHED_MODELS
) -> DataFrame:
    """Return the optimal pressure per SKU, using models where supplied and built-in formulas otherwise."""
    return recommend.recommend(Sources.from_folder(spark, data_dir), models=models)


def as_of_run(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 26)
) -> DataFrame:
    """Compute point-in-time recommendations from the data loaded before ``cutoff``."""
    return recommend.recommend(
        Sources.from_folder(spark, data_dir).loaded_before(cutoff)
    )


def rollup_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate uploaded metrics by SKU and day."""
    return uploads.aggregate_daily_uploads(
        read_table(spark, data_dir, "metric_uploads")
    )


def upload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and trailing means for uploaded metrics, which can have both nulls and date gaps."""
    features_df = history.history_features(rollup_uploads(spark, data_dir))
    return features_df.select(
        "sku", DAY, *(feature.name for feature in history.FEATURES)
    )


def _load_all_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.build_all_scenarios(
        recommend.build_latest_baselines(read_daily_metrics(spark, data_dir))
    )
