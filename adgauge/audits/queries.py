"""Query entry points that run the audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adgauge.audits import coverage, forecasts, loads, offers
from adgauge.plans.mart import read_daily_metrics
from adgauge.sources.schemas import WAREHOUSE_TABLES
from adgauge.sources.tables import Sources, read_table, read_tables


def funnel_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw funnel row is used, or why it is dropped."""
    return loads.classify_funnel_rows(read_table(spark, data_dir, "sales_funnel"))


def ad_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU days whose pressure was changed by a later ad load."""
    return loads.ad_restatements(read_table(spark, data_dir, "ad_stats"))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel and ad load latency per seller, which shows how far back a rerun can change results."""
    return loads.load_latency_stats(
        read_tables(spark, data_dir, "sales_funnel", "ad_stats")
    )


def approx_most_loaded_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs whose repeated loads account for a large share of the raw tables."""
    return loads.find_frequent_skus(
        read_tables(spark, data_dir, "sales_funnel", "ad_stats", "price_history")
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funnel SKUs without a catalogue entry, category, price, cost or registered seller."""
    return coverage.unmatched_references(Sources.from_folder(spark, data_dir))


def latest_sku_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selling day each SKU's recommendation is based on, and how stale it is."""
    return coverage.latest_sku_activity(read_table(spark, data_dir, "sales_funnel"))


def selling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each SKU's sales history, where lag features fall back to the current value."""
    return coverage.find_sales_gaps(read_table(spark, data_dir, "sales_funnel"))


def ad_spend_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad spend excluded from optimization because its day has no valid sales row."""
    return coverage.ad_spend_without_sales(
        **read_tables(spark, data_dir, "ad_stats", "sales_funnel")
    )


def cost_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with multiple cost offers, where join fan-out inflates the feature mart's daily totals."""
    return offers.cost_fanout(
        **read_tables(spark, data_dir, "unit_costs", "sales_funnel")
    )


def offer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs linked by shared or reused offer codes, whose costs may be misattributed."""
    return offers.offer_identity_groups(
        **read_tables(spark, data_dir, "products", "price_history", "unit_costs")
    )


def history_feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history feature's fallback count and how well it tracks the day's actual value."""
    return forecasts.history_feature_quality(read_daily_metrics(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the built-in forecasts against actuals, per seller."""
    return forecasts.forecast_backtest(read_daily_metrics(spark, data_dir))
