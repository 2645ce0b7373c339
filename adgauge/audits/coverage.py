"""Coverage audits: missing master data, stale SKUs, sales gaps and unmatched ad spend."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from adgauge.functions.funnel import is_valid_sale
from adgauge.keys import DAY, SELLER, SKU_DAY_KEY, SKU_KEY
from adgauge.operators.ranking import first_per_key
from adgauge.operators.skew import broadcast_if_small
from adgauge.plans.extracts import prepare_ad_loads, selling_days, filter_valid_sales
from adgauge.sources.files import materialize
from adgauge.sources.schemas import TABLES
from adgauge.sources.tables import Sources


def unmatched_references(sources: Sources) -> DataFrame:
    """Return funnel SKUs that lack a catalogue row, category, price, cost or registered seller."""
    keys_by_source = {
        name: getattr(sources, name).select(
            col(TABLES[name].product).alias("sku"), SELLER
        )
        for name in ("sales_funnel", "products", "price_history", "unit_costs")
    }
    categorized = sources.products.join(
        broadcast_if_small(sources.categories), "type_id", "left_semi"
    )
    keys_by_source["categorized"] = categorized.select(*SKU_KEY)
    counts = (
        reduce(
            DataFrame.union,
            (df.withColumn("source", lit(name)) for name, df in keys_by_source.items()),
        )
        .groupBy(*SKU_KEY)
        .agg(*(count_if(col("source") == name).alias(name) for name in keys_by_source))
        .filter("sales_funnel > 0")
    )
    registered_sellers = broadcast_if_small(sources.sellers).select(
        SELLER, lit(True).alias("registered")
    )
    return (
        counts.join(registered_sellers, SELLER, "left")
        .selectExpr(
            SELLER,
            "sku",
            "sales_funnel AS funnel_rows",
            "products = 0 AS no_product",
            "products > categorized AS no_category",
            "price_history = 0 AS no_price",
            "unit_costs = 0 AS no_cost",
            "registered IS NULL AS no_seller",
        )
        .filter("no_product OR no_category OR no_price OR no_cost OR no_seller")
    )


def latest_sku_activity(sales_funnel: DataFrame) -> DataFrame:
    """Return each SKU's latest selling day and how many days it lags behind the seller's latest."""
    detail_cols = ["id", "name", "position_category", "ordered_units"]
    sku_latest = (
        selling_days(sales_funnel)
        .groupBy(*SKU_KEY)
        .agg(
            max_by(struct(DAY, *detail_cols), DAY).alias("last"),
            count("*").alias("selling_days"),
        )
    )
    seller_latest = materialize(
        filter_valid_sales(sales_funnel)
        .groupBy(SELLER)
        .agg(F.max(DAY).alias("freshest")),
        "sellers",
    )
    return sku_latest.join(broadcast_if_small(seller_latest), SELLER).select(
        SELLER,
        "sku",
        "last.*",
        "selling_days",
        datediff("freshest", f"last.{DAY}").alias("days_stale"),
    )


def find_sales_gaps(sales_funnel: DataFrame) -> DataFrame:
    """Return each gap between a SKU's selling days, with the number of gap days that have funnel rows."""
    sku_window = Window.partitionBy(*SKU_KEY).orderBy("date_period")
    day = col("date_period")
    prev_sale_day = lag(day).over(sku_window)
    return (
        sales_funnel.groupBy(*SKU_KEY, "date_period")
        .agg(bool_or(is_valid_sale()).alias("sold"))
        .withColumn("report_no", row_number().over(sku_window))
        .filter("sold")
        .select(
            SELLER,
            "sku",
            date_add(prev_sale_day, 1).alias("gap_start"),
            date_sub(day, 1).alias("gap_end"),
            (datediff(day, prev_sale_day) - 1).alias("gap_days"),
            (col("report_no") - lag("report_no").over(sku_window) - 1).alias(
                "reported_days"
            ),
        )
        .filter("gap_days > 0")
    )


def ad_spend_without_sales(ad_stats: DataFrame, sales_funnel: DataFrame) -> DataFrame:
    """Sum ad spend per SKU on days with no valid funnel row. Includes ad loads without revenue."""
    daily_spend = first_per_key(
        prepare_ad_loads(ad_stats), SKU_DAY_KEY, [desc("date_load"), "expences"]
    )
    sale_keys = (
        filter_valid_sales(sales_funnel)
        .select(*SKU_DAY_KEY)
        .distinct()
        .withColumn("sold", lit(True))
    )
    is_unmatched = isnull("sold")
    return (
        daily_spend.join(sale_keys, SKU_DAY_KEY, "left")
        .groupBy(SELLER, "sku")
        .agg(
            count("*").alias("ad_days"),
            F.sum("expences").alias("total_spend"),
            count_if(is_unmatched).alias("unseen_days"),
            F.sum(when(is_unmatched, col("expences"))).alias("unseen_spend"),
            F.max(when(is_unmatched, col(DAY))).alias("last_unseen"),
        )
        .filter("unseen_days > 0")
    )
