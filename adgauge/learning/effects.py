"""Least-squares estimates of pressure and price effects per seller, SKU or category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    datediff,
    lag,
    log,
    sqrt,
    var_pop,
    when,
)

from adgauge.functions.numeric import clamp_min, safe_divide
from adgauge.functions.statistics import correlation, has_variation
from adgauge.keys import DAY, SELLER, SKU_KEY
from adgauge.operators.reshape import unpivot_metrics
from adgauge.plans.extracts import (
    extract_categories,
    selling_days,
    selling_days_with_pressure,
)

CALIBRATED_TARGETS = ["position", "log_impressions", "cr1", "cr2"]
# Below this sum of squares, a category's prices are treated as constant.
MIN_PRICE_VARIATION = 1e-9


def calibrate_forecast(daily_df: DataFrame) -> DataFrame:
    """Regress day-over-day target changes on pressure changes, returning slope and RMSE per seller and target.

    Residuals are computed from the mean and variance at each pressure delta, because the raw
    sum-of-squares formula loses precision when the fit is good.
    """
    levels_df = daily_df.withColumn(
        "log_impressions", log(clamp_min(1, col("search_and_catalog_impressions")))
    )
    levels_df = levels_df.withColumnsRenamed(
        {
            "search_and_catalog_position": "position",
            "advertising_pressure_today": "step",
        }
    )
    sku_window = Window.partitionBy(*SKU_KEY).orderBy(DAY)
    deltas_df = levels_df.select(
        SELLER,
        datediff(DAY, lag(DAY).over(sku_window)).alias("days_apart"),
        *(
            (col(name) - lag(name).over(sku_window)).alias(name)
            for name in ["step", *CALIBRATED_TARGETS]
        ),
    ).filter("days_apart = 1")
    step_stats_df = (
        unpivot_metrics(
            deltas_df,
            [SELLER, "step"],
            "target",
            ["change"],
            {name: [col(name)] for name in CALIBRATED_TARGETS},
        )
        .groupBy(SELLER, "target", col("step").cast("double").alias("step"))
        .agg(
            count("*").alias("pairs"),
            avg("change").alias("mean"),
            var_pop("change").alias("variance"),
        )
    )
    pairs, step, mean, slope = (
        col(name) for name in ("pairs", "step", "mean", "slope")
    )
    fit_window = Window.partitionBy(SELLER, "target")
    squared_residuals = pairs * (col("variance") + (mean - slope * step) ** 2)
    return (
        step_stats_df.withColumn(
            "slope",
            safe_divide(
                F.sum(pairs * step * mean).over(fit_window),
                F.sum(pairs * step**2).over(fit_window),
            ),
        )
        .groupBy(SELLER, "target")
        .agg(
            F.sum(pairs).alias("pair_count"),
            F.max(slope).alias("slope"),
            sqrt(F.sum(squared_residuals) / F.sum(pairs)).alias("rmse"),
        )
    )


def sku_pressure_slopes(
    sales_funnel: DataFrame, ad_stats: DataFrame, min_days: int = 5
) -> DataFrame:
    """Regress search position on pressure per SKU. Estimates are null with too few days or constant pressure."""
    position = col("position_category").cast("double")
    pressure = col("pressure").cast("double")
    can_fit = (count("*") >= min_days) & has_variation(pressure)
    ols_slope = safe_divide(covar_pop(pressure, position), var_pop(pressure))
    slope = when(can_fit & has_variation(position), ols_slope).when(can_fit, 0.0)
    return (
        selling_days_with_pressure(sales_funnel, ad_stats)
        .groupBy(SELLER, "sku")
        .agg(
            count("*").alias("day_count"),
            slope.alias("slope"),
            (avg(position) - slope * avg(pressure)).alias("intercept"),
            when(can_fit, correlation(pressure, position) ** 2).alias("r_squared"),
        )
    )


def category_price_elasticity(
    sales_funnel: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate the within-SKU slope of log conversion on log price for each top-level category.

    Per-SKU variance and covariance are already centered on the SKU's means, so no second pass is needed.
    """
    units = col("ordered_units")
    day_count = count("*")
    log_price = log(safe_divide(col("revenue"), units))
    log_conversion = log(safe_divide(units, col("hits_view_search")))
    sku_stats_df = (
        selling_days(sales_funnel)
        .filter("revenue > 0 AND hits_view_search > 0")
        .groupBy(*SKU_KEY)
        .agg(
            day_count.alias("days"),
            (day_count * var_pop(log_price)).alias("price_squares"),
            (day_count * covar_pop(log_price, log_conversion)).alias("cross_products"),
        )
    )
    price_variation = F.sum("price_squares")
    return (
        sku_stats_df.join(extract_categories(products, categories), SKU_KEY, "left")
        .groupBy("category_1_name")
        .agg(
            F.sum("days").alias("day_count"),
            count("*").alias("sku_count"),
            when(
                price_variation >= MIN_PRICE_VARIATION,
                safe_divide(F.sum("cross_products"), price_variation),
            ).alias("elasticity"),
        )
    )
