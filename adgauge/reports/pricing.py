"""Reports on prices and realized profit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from adgauge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from adgauge.functions.funnel import unit_margin
from adgauge.functions.numeric import safe_divide
from adgauge.keys import DAY, SELLER, SKU_DAY_KEY, SKU_KEY
from adgauge.operators.ordered import collapse_runs
from adgauge.operators.ranking import first_per_key
from adgauge.operators.timeseries import as_of_join
from adgauge.plans import scenarios
from adgauge.plans.extracts import (
    extract_self_cost,
    selling_days,
    selling_days_with_pressure,
)
from adgauge.plans.mart import aggregate_costs_per_sku


def price_in_force(sales_funnel: DataFrame, price_history: DataFrame) -> DataFrame:
    """Join each selling day to the latest list price as of end of day, and add the realized-to-list price ratio."""
    prices_df = price_history.selectExpr(
        "product_id AS sku",
        SELLER,
        f"to_date(created_at) AS {DAY}",
        "price AS list_price",
        "created_at AS priced_at",
    )
    closing_prices_df = first_per_key(
        prices_df, SKU_DAY_KEY, [desc("priced_at"), "list_price"]
    )
    realized_price = safe_divide(col("revenue"), col("ordered_units"))
    sales_df = selling_days(sales_funnel).select(
        *SKU_DAY_KEY, realized_price.alias("realized_price")
    )
    price_ratio = when(
        col("list_price") > 0, safe_divide(col("realized_price"), col("list_price"))
    )
    return as_of_join(sales_df, closing_prices_df, SKU_KEY, DAY).select(
        SELLER,
        "sku",
        DAY,
        "list_price",
        "priced_at",
        "realized_price",
        price_ratio.alias("price_ratio"),
    )


def price_periods(price_history: DataFrame) -> DataFrame:
    """Collapse price history into periods of constant list price. Timestamp ties resolve to the lowest price."""
    deduplicated_df = (
        price_history.withColumnRenamed("product_id", "sku")
        .groupBy(*SKU_KEY, "created_at")
        .agg(F.min("price").alias("price"))
    )
    periods_df = collapse_runs(deduplicated_df, SKU_KEY, "created_at", "price")
    return periods_df.select(
        SELLER,
        "sku",
        "valid_from",
        "valid_to",
        "price",
        "previous_price",
        "observations",
    )


def realized_profit(
    sales_funnel: DataFrame,
    ad_stats: DataFrame,
    unit_costs: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Apply the profit formula to actual units sold and actual pressure, aggregated by seller and day."""
    revenue = col("revenue")
    units = col("ordered_units")
    sales_df = (
        selling_days_with_pressure(sales_funnel, ad_stats)
        .join(aggregate_costs_per_sku(extract_self_cost(unit_costs)), SKU_KEY, "left")
        .withColumns(
            {
                "product_price": safe_divide(revenue, units),
                "unit_margin": unit_margin(revenue, units, assumptions.margin_share),
                "redemption_prct": lit(assumptions.redemption),
                "base_fixed_cost_per_unit": lit(assumptions.fixed_cost_per_unit),
            }
        )
    )
    actual_scenario = scenarios.Scenario(
        scenarios.unit_economics(sales_df),
        expected_orders=units,
        candidate_pressure=col("pressure"),
    )
    earnings = scenarios.compute_earnings(actual_scenario)
    return (
        sales_df.groupBy(SELLER, DAY)
        .agg(
            count("*").alias("sku_count"),
            F.sum(earnings["expected_revenue"]).alias("revenue"),
            F.sum(earnings["ad_cost"]).alias("ad_cost"),
            F.sum(units * actual_scenario["unit_cost"]).alias("goods_cost"),
        )
        .withColumn("profit", col("revenue") - col("ad_cost") - col("goods_cost"))
        .withColumn(
            "running_profit",
            F.sum("profit").over(Window.partitionBy(SELLER).orderBy(DAY)),
        )
    )
