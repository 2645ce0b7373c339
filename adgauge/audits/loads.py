"""Ingestion audits: dropped rows, restatements, load latency and high-frequency SKUs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from adgauge.functions.funnel import is_valid_sale, pressure_percent
from adgauge.keys import DAY, SELLER, SKU_DAY_KEY
from adgauge.operators.skew import with_group_aggregates
from adgauge.plans.extracts import filter_valid_ads
from adgauge.session import run_concurrently
from adgauge.sources.schemas import TABLES


def classify_funnel_rows(sales_funnel: DataFrame) -> DataFrame:
    """Label each raw funnel row with its status (``fate``) and the row selected for its day (``used_id``)."""
    reject_reason = (
        when(isnull("position_category"), "no_position")
        .when(col("ordered_units") <= 0, "no_orders")
        .when(isnull("conv_tocart"), "no_conversion")
    )
    dedup_key = ["sku", SELLER, "date_period"]
    sort_key = when(is_valid_sale(), struct("position_category", "id"))
    candidates = sales_funnel.select(
        "id", *dedup_key, reject_reason.alias("flaw"), sort_key.alias("standing")
    )
    with_used_id = with_group_aggregates(
        candidates, dedup_key, {"used_id": F.min("standing")["id"]}, spread_by="id"
    )
    status = coalesce(
        "flaw", when(col("id") == col("used_id"), "used").otherwise("outranked")
    )
    return with_used_id.select(
        "id", SELLER, "sku", "date_period", status.alias("fate"), "used_id"
    )


def ad_restatements(ad_stats: DataFrame) -> DataFrame:
    """Return SKU days whose pressure differs between the first and latest valid ad load."""
    per_load = (
        filter_valid_ads(ad_stats)
        .groupBy(*SKU_DAY_KEY, "date_load")
        .agg(F.min(struct("date_load", "expences", "revenue")).alias("load"))
    )
    per_day = per_load.groupBy(*SKU_DAY_KEY).agg(
        count("*").alias("load_count"),
        F.min("load").alias("first"),
        F.max("load").alias("final"),
    )
    first, final = col("first"), col("final")
    return (
        per_day.filter("load_count > 1")
        .select(
            SELLER,
            "sku",
            DAY,
            "load_count",
            first.date_load.alias("first_load"),
            final.date_load.alias("final_load"),
            pressure_percent(first.expences, first.revenue).alias("first_pressure"),
            pressure_percent(final.expences, final.revenue).alias("final_pressure"),
            (final.expences - first.expences).alias("expences_change"),
            (final.revenue - first.revenue).alias("revenue_change"),
        )
        .filter("first_pressure <> final_pressure")
    )


def load_latency_stats(
    tables: Mapping[str, DataFrame], on_time_days: int = 1
) -> DataFrame:
    """Summarize the delay in days from business date to load date, per table and seller.

    The percentiles are exact. They are computed from a histogram of whole-day delays, which avoids
    collecting or sorting a seller's rows.
    """
    delay = datediff(to_date("date_load"), "date_period").alias("delay")
    delays = (
        df.select(lit(name).alias("table_name"), SELLER, delay)
        for name, df in tables.items()
    )
    window = Window.partitionBy("table_name", SELLER)
    histogram = (
        reduce(DataFrame.union, delays)
        .groupBy("table_name", SELLER, "delay")
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(window.orderBy("delay")),
                "total": F.sum("count").over(window),
            }
        )
    )
    percentiles = [
        F.min(when(col("so_far") * 100 >= col("total") * percent, col("delay"))).alias(
            name
        )
        for name, percent in (("median_delay", 50), ("p99_delay", 99))
    ]
    return histogram.groupBy("table_name", SELLER).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("delay") > on_time_days, col("count")).otherwise(0)).alias(
            "late_rows"
        ),
        *percentiles,
        F.max("delay").alias("max_delay"),
    )


def find_frequent_skus(
    tables: Mapping[str, DataFrame], min_share: float = 0.004
) -> DataFrame:
    """Return the SKUs that account for at least ``min_share`` of a table's rows.

    A frequent-items sketch finds at most ``2 / min_share`` candidates with no false negatives, and a
    second scan counts only those. Neither scan shuffles the full set of SKUs.
    """

    def count_candidates(table_name: str) -> DataFrame:
        skus = tables[table_name].select(col(TABLES[table_name].product).alias("sku"))
        candidates = [
            str(sku)
            for sku in skus.freqItems(["sku"], min_share / 2).first()[0]
            if sku is not None
        ]
        candidate_sku = expr(
            f"CASE WHEN sku IN ({', '.join(candidates) or 'NULL'}) THEN sku END"
        )
        counts = skus.groupBy(candidate_sku.alias("sku")).agg(
            count("*").alias("estimated_rows")
        )
        return counts.select(lit(table_name).alias("table_name"), "*")

    spark = next(iter(tables.values())).sparkSession
    return (
        reduce(DataFrame.union, run_concurrently(spark, count_candidates, tables))
        .withColumn(
            "table_rows", F.sum("estimated_rows").over(Window.partitionBy("table_name"))
        )
        .filter(
            isnotnull("sku") & (col("estimated_rows") >= col("table_rows") * min_share)
        )
    )
