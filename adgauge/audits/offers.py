"""Audits for offer codes that do not map one-to-one to products, which distorts costs and totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
)

from adgauge.keys import SELLER, SKU_KEY
from adgauge.operators.components import EDGES_PER_TASK, connected_components
from adgauge.operators.skew import with_group_aggregates
from adgauge.plans.extracts import extract_self_cost, selling_days
from adgauge.sources.files import materialize


def cost_fanout(unit_costs: DataFrame, sales_funnel: DataFrame) -> DataFrame:
    """Compare actual units sold with the mart's total after join fan-out, for SKUs with multiple cost offers."""
    multi_offer_skus = (
        extract_self_cost(unit_costs)
        .groupBy(SELLER, "sku")
        .agg(
            count("*").alias("offer_count"),
            sort_array(collect_list("offer_id")).alias("offer_ids"),
            F.min("unit_cost_price").alias("min_cost"),
            F.max("unit_cost_price").alias("max_cost"),
        )
        .filter("offer_count > 1")
    )
    units_sold = (
        selling_days(sales_funnel)
        .groupBy(SELLER, "sku")
        .agg(F.sum("ordered_units").alias("true_units"))
    )
    return (
        multi_offer_skus.join(units_sold, [SELLER, "sku"], "left")
        .fillna({"true_units": 0})
        .withColumn("mart_units", col("true_units") * col("offer_count"))
    )


def offer_identity_groups(
    products: DataFrame,
    price_history: DataFrame,
    unit_costs: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Group each seller's products into connected components linked by shared offer codes.

    Each product is linked only to its anchor, the lowest SKU with the same code. This keeps the edge
    count linear rather than quadratic in the number of products that share a code.
    """
    sku_offers = (
        products.select(SELLER, "sku", "offer_id")
        .union(price_history.select(SELLER, "product_id", "offer_id"))
        .union(unit_costs.select(SELLER, "marketplace_product_id", "sku"))
        .distinct()
    )
    edges = with_group_aggregates(
        sku_offers, ["offer_id", SELLER], {"anchor": F.min("sku")}, spread_by="sku"
    )
    edges = materialize(edges.drop("offer_id"), "offer_links")
    components = connected_components(
        edges.selectExpr(SELLER, "sku AS a", "anchor AS b"), SELLER, edges_per_task
    )
    members = (
        edges.groupBy(*SKU_KEY)
        .agg(count_if(col("sku") == col("anchor")).alias("anchored_codes"))
        .join(components.withColumnRenamed("node", "sku"), SKU_KEY, "left")
        .withColumn("component", coalesce("component", "sku"))
    )
    aggregates = {
        "group_sku": F.min("sku"),
        "group_size": count("*"),
        "code_count": F.sum("anchored_codes"),
    }
    groups = with_group_aggregates(
        materialize(members, "members"),
        ["component", SELLER],
        aggregates,
        spread_by="sku",
    )
    return groups.select(SELLER, "sku", *aggregates)
