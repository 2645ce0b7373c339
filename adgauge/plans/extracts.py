"""Clean and deduplicate raw source tables to one row per key.

Upstream loaders resend and correct rows, so each source has its own deduplication rule. Invalid rows are
dropped before ranking, and every sort order includes tie-breakers, so results do not depend on row order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull, lit, struct

from adgauge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from adgauge.functions import funnel
from adgauge.functions.numeric import safe_divide
from adgauge.keys import DAY, SELLER, SKU_DAY_KEY, SKU_KEY
from adgauge.operators.ranking import first_per_key, deduplicate_by_keys
from adgauge.operators.skew import is_broadcastable

CATEGORY_PATH = ["category_1_name", "category_2_name", "type_name"]
SALES_DEDUP_ORDER = ["position_category", "id"]
# A SKU with more raw rows than this is treated as a skewed key.
LOADS_PER_SKU = 100_000

# Maps sales funnel columns to their downstream names. "pdp" is the product detail page.
SALES_COLUMNS = (
    "id",
    "date_load AS created_at",
    "project_index",
    "customer_key",
    "company_name",
    "name AS product",
    "string(NULL) AS model",
    "sku",
    "stats_date",
    "bigint(round(revenue)) AS ordered_amount",
    "ordered_units AS units_ordered",
    "position_category::decimal(10, 2) AS search_and_catalog_position",
    "hits_view AS impressions",
    "hits_view_pdp AS pdp_impressions",
    "hits_view_search AS search_and_catalog_impressions",
    "hits_tocart AS added_to_cart_total",
    "hits_tocart_pdp AS added_to_cart_from_product_page",
    "session_view AS unique_visitors",
    "session_view_pdp AS unique_visitors_product_page",
    "session_view_search AS unique_visitors_search",
)


def filter_valid_sales(sales_funnel: DataFrame) -> DataFrame:
    """Return funnel rows that have orders, a position and a conversion, keyed by SKU and day."""
    return sales_funnel.filter(funnel.is_valid_sale()).withColumnRenamed(
        "date_period", DAY
    )


def prepare_ad_loads(ad_stats: DataFrame) -> DataFrame:
    """Rename the SKU and date columns of raw ad stats to the standard key names."""
    return ad_stats.withColumnsRenamed({"models_sku": "sku", "date_period": DAY})


def filter_valid_ads(ad_stats: DataFrame) -> DataFrame:
    """Return ad rows with positive revenue, since pressure is undefined otherwise."""
    return prepare_ad_loads(ad_stats).filter("revenue > 0")


def selling_days(sales_funnel: DataFrame) -> DataFrame:
    """Return the valid funnel row with the best position per SKU and day, regardless of load time."""
    return first_per_key(
        filter_valid_sales(sales_funnel), SKU_DAY_KEY, SALES_DEDUP_ORDER
    )


def newest_ad_loads(ad_stats: DataFrame) -> DataFrame:
    """Return the latest valid ad row per SKU and day. Values are never summed across loads."""
    return first_per_key(
        filter_valid_ads(ad_stats),
        SKU_DAY_KEY,
        [desc("date_load"), "expences", "revenue"],
    )


def partition_sales_by_sku(sales_funnel: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition funnel rows by SKU. ``selling_days`` reuses the partitioning and returns the same result."""
    return _partition_loads_by_sku(sales_funnel, "sku", selling_days, num_partitions)


def partition_ads_by_sku(ad_stats: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition ad rows by SKU. ``newest_ad_loads`` reuses the partitioning and returns the same result."""
    return _partition_loads_by_sku(
        ad_stats, "models_sku", newest_ad_loads, num_partitions
    )


def ad_days(ad_stats: DataFrame) -> DataFrame:
    """Return ``newest_ad_loads`` with a ``pressure`` column added."""
    pressure = funnel.pressure_percent(col("expences"), col("revenue"))
    return newest_ad_loads(ad_stats).withColumn("pressure", pressure)


def selling_days_with_pressure(
    sales_funnel: DataFrame, ad_stats: DataFrame
) -> DataFrame:
    """Return ``selling_days`` with each day's ``pressure``, defaulting to 0 for days without advertising."""
    pressures = ad_days(ad_stats).select(*SKU_DAY_KEY, "pressure")
    return join_on_sku_day(selling_days(sales_funnel), pressures).fillna(
        {"pressure": 0}
    )


def join_on_sku_day(days: DataFrame, other: DataFrame) -> DataFrame:
    """Left-join on SKU and day. Ranking already partitioned and sorted both sides, so a sort-merge join is cheap."""
    return days.join(other.hint("merge"), SKU_DAY_KEY, "left")


def extract_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product with its category path, which is null for an unknown type."""
    categorized = deduplicate_by_keys(products, SKU_KEY).join(
        _prepare_lookup(categories, "type_id"), "type_id", "left"
    )
    return categorized.select(SELLER, "sku", "offer_id", *CATEGORY_PATH)


def extract_advertising(ad_stats: DataFrame) -> DataFrame:
    """Return the ad spend-to-revenue ratio per SKU and day, as a fraction (budget) and a percentage (pressure)."""
    metrics = compute_ad_metrics(col("expences"), col("revenue"))
    return (
        newest_ad_loads(ad_stats)
        .withColumns(metrics)
        .select(SELLER, "sku", DAY, *metrics)
    )


def compute_ad_metrics(spend: Column, revenue: Column) -> dict[str, Column]:
    """Return the ad budget and pressure expressions, keyed by output column name."""
    return {
        "advertising_budget_today": safe_divide(spend, revenue),
        "advertising_pressure_today": funnel.pressure_percent(spend, revenue),
    }


def extract_prices(
    price_history: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the earliest recorded list price for each product.

    Uses an aggregation instead of ranking so that Spark knows the key is unique and can skip the
    price history scan when a job reads none of these columns.
    """
    return (
        price_history.withColumnRenamed("product_id", "sku")
        .groupBy(*SKU_KEY)
        .agg(F.min(struct("created_at", "price", "offer_id")).alias("first"))
        .select(
            SELLER,
            "sku",
            "first.offer_id",
            col("first.price").alias("morning_price_unchanged"),
            lit(assumptions.price_elasticity).alias(
                "price_elasticity_conversion_views_to_order"
            ),
        )
    )


def prepare_cost_loads(unit_costs: DataFrame) -> DataFrame:
    """Select and rename raw cost columns so that ``sku`` and ``offer_id`` match the other tables."""
    return unit_costs.selectExpr(
        SELLER,
        "marketplace_product_id AS sku",
        "sku AS offer_id",
        "self_cost AS unit_cost_price",
        "date_load",
    )


def extract_self_cost(unit_costs: DataFrame) -> DataFrame:
    """Return the earliest loaded cost per offer ID. A product with multiple offers has one row for each."""
    sort_order = ["date_load", "unit_cost_price", "sku"]
    return first_per_key(
        prepare_cost_loads(unit_costs), ["offer_id", SELLER], sort_order
    ).drop("date_load")


def extract_sales(
    sales_funnel: DataFrame,
    sellers: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return daily sales per SKU with conversion rates, realized price and margin."""
    return enrich_sales(selling_days(sales_funnel), sellers, assumptions)


def enrich_sales(
    days: DataFrame, sellers: DataFrame, assumptions: Assumptions, *keep: str
) -> DataFrame:
    """Return the ``extract_sales`` columns, plus those in ``keep``, for rows already unique per SKU and day."""
    revenue = col("revenue")
    units = col("ordered_units")
    derived_columns = {
        **{
            f"cr1{suffix}": funnel.percent_to_rate(col(f"conv_tocart{suffix}"))
            for suffix in ("", "_pdp", "_search")
        },
        **{
            f"cr2{suffix}": funnel.order_conversion(units, col(f"hits_tocart{suffix}"))
            for suffix in ("", "_pdp")
        },
        "product_price": safe_divide(revenue, units),
        "unit_margin": funnel.unit_margin(revenue, units, assumptions.margin_share),
        "redemption_prct": lit(assumptions.redemption).cast("decimal(10,9)"),
    }
    with_sellers = days.join(_prepare_lookup(sellers, SELLER), SELLER, "left")
    return with_sellers.withColumns(derived_columns).selectExpr(
        *SALES_COLUMNS, *derived_columns, *keep
    )


def _partition_loads_by_sku(
    loads: DataFrame,
    sku: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    num_partitions: int,
) -> DataFrame:
    """Repartition by SKU, first deduplicating skewed SKUs to one row per day to avoid oversized partitions."""
    keys = [sku, SELLER]
    counts = loads.filter(isnotnull(sku) & isnotnull(SELLER)).groupBy(*keys).count()
    skewed_keys = broadcast(counts.filter(col("count") > LOADS_PER_SKU).select(*keys))
    deduplicated = deduplicate(
        loads.join(skewed_keys, keys, "left_semi")
    ).withColumnsRenamed({"sku": sku, DAY: "date_period"})
    return (
        loads.join(skewed_keys, keys, "left_anti")
        .unionByName(deduplicated)
        .repartition(num_partitions, *keys)
    )


def _prepare_lookup(table: DataFrame, key: str) -> DataFrame:
    """Deduplicate a lookup table and broadcast it if it is small, as expected for categories and sellers."""
    lookup = deduplicate_by_keys(table, [key])
    return broadcast(lookup) if is_broadcastable(table) else lookup
