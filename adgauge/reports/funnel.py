"""Reports on the sales funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from adgauge.functions.numeric import safe_divide
from adgauge.keys import DAY, SELLER, SKU_KEY
from adgauge.operators.timeseries import calendar_window
from adgauge.plans.extracts import (
    CATEGORY_PATH,
    extract_categories,
    selling_days,
    filter_valid_sales,
)
from adgauge.plans.history import sku_calendar_window

FUNNEL_TOTALS = {
    "impressions": "hits_view_search",
    "carts": "hits_tocart",
    "units": "ordered_units",
    "revenue": "revenue",
}
# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_BITS = 14


def roll_up_by_category(
    sales_funnel: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up funnel totals at every ``depth`` of the category tree, from 0 (grand total) to 3 (product type)."""
    sku_totals_df = (
        selling_days(sales_funnel)
        .groupBy(*SKU_KEY)
        .agg(
            *(
                F.sum(source_col).alias(name)
                for name, source_col in FUNNEL_TOTALS.items()
            )
        )
    )
    rollup_df = (
        sku_totals_df.join(extract_categories(products, categories), SKU_KEY, "left")
        .rollup(*CATEGORY_PATH)
        .agg(
            (len(CATEGORY_PATH) - bit_count(grouping_id())).alias("depth"),
            count_distinct("sku").alias("sku_count"),
            *(
                F.sum(name).cast(sku_totals_df.schema[name].dataType).alias(name)
                for name in FUNNEL_TOTALS
            ),
        )
    )
    return rollup_df.select(
        "depth",
        *CATEGORY_PATH,
        "sku_count",
        *FUNNEL_TOTALS,
        safe_divide(col("carts"), col("impressions")).alias("cart_rate"),
        safe_divide(col("units"), col("carts")).alias("order_rate"),
    )


def conversion_drops(
    sales_funnel: DataFrame, days: int = 15, min_history_days: int = 5
) -> DataFrame:
    """Return selling days where cart conversion is below half its mean over the preceding ``days`` days."""
    trailing_window = sku_calendar_window().rangeBetween(-days, -1)
    history_days = col("history_days")
    history_sum = col("history_sum")
    return (
        selling_days(sales_funnel)
        .withColumns(
            {
                "history_days": count("*").over(trailing_window).cast("int"),
                "history_sum": F.sum("conv_tocart").over(trailing_window),
            }
        )
        .filter(
            (history_days >= min_history_days)
            & (col("conv_tocart") * (2 * history_days) < history_sum)
        )
        .select(
            SELLER,
            "sku",
            DAY,
            "conv_tocart",
            history_days,
            safe_divide(history_sum, history_days).alias("history_mean"),
        )
    )


def estimate_selling_sku_counts(sales_funnel: DataFrame) -> DataFrame:
    """Estimate the distinct SKUs sold per seller on each day and in the 30-day window ending on that day.

    Each day is aggregated into one HyperLogLog sketch, and the 30-day count uses the union of the daily sketches.
    """
    trailing_window = calendar_window([SELLER], DAY).rangeBetween(-29, 0)
    sketches_df = (
        filter_valid_sales(sales_funnel)
        .groupBy(SELLER, DAY)
        .agg(hll_sketch_agg("sku", SKETCH_BITS).alias("skus"))
    )
    return sketches_df.select(
        SELLER,
        DAY,
        hll_sketch_estimate("skus").alias("skus_today"),
        hll_sketch_estimate(hll_union_agg("skus").over(trailing_window)).alias(
            "skus_30_days"
        ),
    )
