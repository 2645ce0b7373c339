"""Reports on recommendation changes, stability and adherence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    sequence,
    when,
)

from adgauge.keys import DAY, SELLER, SKU_KEY
from adgauge.operators.timeseries import as_of_join
from adgauge.plans.extracts import ad_days


def compare_with_stored(new_df: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compare each new recommendation with the latest one stored for its SKU on or before its date."""
    stored_df = recommendations.selectExpr(
        "sku", DAY, f"{DAY} AS stored_date", "optimal_pressure AS stored_pressure"
    )
    change = col("optimal_pressure") - col("stored_pressure")
    status = (
        when(change > 0, "raised")
        .when(change < 0, "lowered")
        .when(change == 0, "same")
        .otherwise("new")
    )
    joined_df = as_of_join(
        new_df.select(SELLER, "sku", DAY, "optimal_pressure"), stored_df, ["sku"], DAY
    )
    return joined_df.withColumns(
        {"pressure_change": change.cast("double"), "status": status}
    )


def compute_stability(
    daily_recommendations: DataFrame, jump_threshold: int = 10
) -> DataFrame:
    """Compute the range of each SKU's recommended pressure and its change between consecutive selling days.

    ``jumps`` counts changes of at least ``jump_threshold`` points, which suggest sensitivity to noise.
    """
    optimal_pressure = col("optimal_pressure")
    abs_change = F.abs(
        optimal_pressure
        - lag(optimal_pressure).over(Window.partitionBy(*SKU_KEY).orderBy(DAY))
    )
    return (
        daily_recommendations.withColumn("move", abs_change)
        .groupBy(SELLER, "sku")
        .agg(
            count("*").alias("day_count"),
            F.min(optimal_pressure).alias("lowest_pressure"),
            F.max(optimal_pressure).alias("highest_pressure"),
            avg("move").alias("mean_move"),
            count_if(col("move") >= jump_threshold).alias("jumps"),
        )
    )


def compute_adherence(
    recommendations: DataFrame, ad_stats: DataFrame, days: int = 7
) -> DataFrame:
    """Compare each stored recommendation with actual pressures, across all sellers, over the next ``days`` days.

    Each recommendation is exploded to one row per follow-up day, which turns the range join into an equi-join.
    """
    prev_optimal = lag("optimal_pressure").over(Window.partitionBy("sku").orderBy(DAY))
    stored_df = recommendations.select(
        DAY, "sku", "optimal_pressure", prev_optimal.alias("previous_optimal")
    )
    exploded_df = stored_df.withColumn(
        "ad_day", explode(sequence(date_add(DAY, 1), date_add(DAY, days)))
    )
    actual_df = ad_days(ad_stats).select("sku", col(DAY).alias("ad_day"), "pressure")
    abs_deviation = F.abs(col("pressure") - col("optimal_pressure").cast("double"))
    return (
        exploded_df.join(actual_df, ["sku", "ad_day"], "left")
        .groupBy(*stored_df.columns)
        .agg(
            count("pressure").alias("ad_days"),
            avg("pressure").alias("mean_pressure"),
            avg(abs_deviation).alias("mean_distance"),
        )
    )
