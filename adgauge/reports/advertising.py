"""Reports on advertising spend and performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
)

from adgauge.functions.dates import week_start
from adgauge.functions.numeric import safe_divide
from adgauge.keys import DAY, SELLER, SKU_KEY
from adgauge.operators.ordered import with_running_totals
from adgauge.operators.timeseries import calendar_window, value_days_ago
from adgauge.plans.extracts import (
    ad_days,
    extract_categories,
    selling_days,
    selling_days_with_pressure,
)
from adgauge.plans.history import sku_calendar_window

BAND_WIDTH = 10
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_weekly_efficiency(
    sales_funnel: DataFrame, ad_stats: DataFrame
) -> DataFrame:
    """Compute weekly ad spend per seller, its ratios to ad and total revenue, and its week-over-week change."""
    ads_df = ad_days(ad_stats).selectExpr(
        SELLER, DAY, "expences AS ad_spend", "revenue AS ad_revenue"
    )
    sales_df = selling_days(sales_funnel).selectExpr(
        SELLER, DAY, "revenue AS sales_revenue"
    )
    weekly_df = (
        ads_df.unionByName(sales_df, allowMissingColumns=True)
        .groupBy(SELLER, week_start(col(DAY)).alias("week_start"))
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("ad_spend", "ad_revenue", "sales_revenue")
            )
        )
    )
    spend = col("ad_spend")
    prev_week_spend = value_days_ago(
        "ad_spend", 7, calendar_window([SELLER], "week_start")
    )
    return weekly_df.withColumns(
        {
            "ad_ratio": safe_divide(spend, col("ad_revenue")),
            "total_ratio": safe_divide(spend, col("sales_revenue")),
            "spend_change": (spend - prev_week_spend).cast(
                weekly_df.schema["ad_spend"].dataType
            ),
        }
    )


def aggregate_by_pressure_band(
    sales_funnel: DataFrame, ad_stats: DataFrame
) -> DataFrame:
    """Aggregate position, impressions and conversion by seller and pressure band.

    Bands are labelled by upper bound. Band 0 holds days without advertising, and 110 all pressures above 100.
    """
    clamped_pressure = least(greatest("pressure", lit(0)), lit(101))
    band = (ceil(clamped_pressure / BAND_WIDTH) * BAND_WIDTH).cast("int")
    impressions, carts, units = (
        F.sum(name) for name in ("hits_view_search", "hits_tocart", "ordered_units")
    )
    return (
        selling_days_with_pressure(sales_funnel, ad_stats)
        .groupBy(SELLER, band.alias("band"))
        .agg(
            count("*").alias("day_count"),
            count_distinct("sku").alias("sku_count"),
            safe_divide(F.sum("position_category"), count("*")).alias("mean_position"),
            safe_divide(impressions, count("*")).alias("mean_impressions"),
            safe_divide(carts, impressions).alias("cart_rate"),
            safe_divide(units, carts).alias("order_rate"),
        )
    )


def compute_step_effects(
    sales_funnel: DataFrame, ad_stats: DataFrame, min_step: int = 10, days: int = 5
) -> DataFrame:
    """Compare mean position and units before and after each day-over-day pressure change of at least ``min_step``.

    Both windows span ``days`` days, and the "after" window starts on the day of the change.
    """
    sku_window = sku_calendar_window()
    windows = {
        "before": sku_window.rangeBetween(-days, -1),
        "after": sku_window.rangeBetween(0, days - 1),
    }
    metrics = {
        "position": col("position_category").cast("double"),
        "units": col("ordered_units"),
    }
    return (
        selling_days_with_pressure(sales_funnel, ad_stats)
        .select(
            SELLER,
            "sku",
            DAY,
            value_days_ago("pressure", 1, sku_window).alias("old_pressure"),
            col("pressure").alias("new_pressure"),
            *(
                avg(metrics[name]).over(windows[period]).alias(f"{name}_{period}")
                for name in metrics
                for period in windows
            ),
        )
        .filter(F.abs(col("new_pressure") - col("old_pressure")) >= min_step)
    )


def rank_skus_by_spend(ad_stats: DataFrame) -> DataFrame:
    """Rank each seller's SKUs by ad spend, with the cumulative share of the seller's total."""
    sku_totals_df = (
        ad_days(ad_stats)
        .groupBy(*SKU_KEY)
        .agg(F.sum("expences").alias("ad_spend"), F.sum("revenue").alias("ad_revenue"))
    )
    measures = {"skus": lit(1), "spend": col("ad_spend")}
    return with_running_totals(
        sku_totals_df, [SELLER], [desc("ad_spend"), "sku"], measures
    ).select(
        SELLER,
        "sku",
        "ad_spend",
        "ad_revenue",
        col("running_skus").alias("place"),
        safe_divide(col("running_spend"), col("total_spend")).alias("running_share"),
    )


def compute_pressure_quantiles(
    ad_stats: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of unrounded daily pressure per top-level category."""
    pressure = safe_divide(col("expences") * 100, col("revenue"))
    quantiles = percentile_approx(
        pressure, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "pressure"
    )
    return (
        ad_days(ad_stats)
        .join(extract_categories(products, categories), SKU_KEY, "left")
        .groupBy("category_1_name")
        .agg(count("*").alias("day_count"), quantiles.alias("pressure"))
        .select("category_1_name", "day_count", inline(percentile_pairs))
        .select("category_1_name", "percentile", "day_count", "pressure")
    )
