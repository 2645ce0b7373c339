"""Queries that run each report on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adgauge.plans.mart import read_daily_metrics
from adgauge.plans.recommend import recommend, recommend_every_day
from adgauge.reports import advertising, advice, funnel, pricing
from adgauge.sources.tables import Sources, read_table, read_tables


def category_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales funnel totals at every level of the category tree."""
    return funnel.roll_up_by_category(
        **read_tables(spark, data_dir, "sales_funnel", "products", "categories")
    )


def conversion_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a SKU's cart conversion fell below half of its 15-day trailing mean."""
    return funnel.conversion_drops(read_table(spark, data_dir, "sales_funnel"))


def approx_selling_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct SKUs sold per seller, daily and over a rolling 30-day window."""
    return funnel.estimate_selling_sku_counts(
        read_table(spark, data_dir, "sales_funnel")
    )


def weekly_ad_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's weekly ad spend with ad revenue and total sales."""
    return advertising.compute_weekly_efficiency(
        **read_tables(spark, data_dir, "sales_funnel", "ad_stats")
    )


def pressure_response_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed position, impressions and conversion by seller and pressure band."""
    return advertising.aggregate_by_pressure_band(
        **read_tables(spark, data_dir, "sales_funnel", "ad_stats")
    )


def pressure_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare position and orders in the five days before and after each large pressure change."""
    return advertising.compute_step_effects(
        **read_tables(spark, data_dir, "sales_funnel", "ad_stats")
    )


def sku_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each seller's SKUs by ad spend, with the cumulative share of the seller's total."""
    return advertising.rank_skus_by_spend(read_table(spark, data_dir, "ad_stats"))


def approx_pressure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pressure percentiles per top-level category, as a benchmark for sellers."""
    return advertising.compute_pressure_quantiles(
        **read_tables(spark, data_dir, "ad_stats", "products", "categories")
    )


def recommendation_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely actual pressure matched each stored recommendation over the following week."""
    return advice.compute_adherence(
        **read_tables(spark, data_dir, "recommendations", "ad_stats")
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new recommendations with the latest stored ones, for review before saving."""
    new_df = recommend(Sources.from_folder(spark, data_dir))
    return advice.compare_with_stored(
        new_df, read_table(spark, data_dir, "recommendations")
    )


def recommendation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each SKU's recommended pressure would have changed between consecutive selling days."""
    return advice.compute_stability(
        recommend_every_day(read_daily_metrics(spark, data_dir))
    )


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selling day with its effective list price and realized-to-list price ratio."""
    return pricing.price_in_force(
        **read_tables(spark, data_dir, "sales_funnel", "price_history")
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price observations compressed into periods of unchanged price."""
    return pricing.price_periods(read_table(spark, data_dir, "price_history"))


def realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit from actual sales and ad spend, per seller and day."""
    return pricing.realized_profit(
        **read_tables(spark, data_dir, "sales_funnel", "ad_stats", "unit_costs")
    )
