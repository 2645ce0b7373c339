"""Build the feature mart and aggregate it to one row per seller, SKU and day."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit

from adgauge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from adgauge.functions.dates import as_date
from adgauge.functions.numeric import as_number, clamp_rate
from adgauge.keys import DAY, SELLER, SKU_KEY, existing_columns
from adgauge.operators.skew import (
    skewed_left_join,
    get_shuffle_partitions,
    estimate_task_count,
)
from adgauge.plans import extracts
from adgauge.sources.tables import Sources

# Mart columns in schema order: dimensions first, then measures grouped by their daily aggregation.
DIMENSION_COLUMNS = [
    "sku",
    DAY,
    *extracts.CATEGORY_PATH,
    "product",
    "model",
    "offer_id",
    "project_index",
    SELLER,
    "company_name",
]
LOAD_COLUMNS = ["id", "created_at"]
SUM_COLUMNS = [
    "added_to_cart_total",
    "units_ordered",
    "unique_visitors_product_page",
    "search_and_catalog_impressions",
    "added_to_cart_from_product_page",
    "ordered_amount",
]
AVG_COLUMNS = [
    "search_and_catalog_position",
    "price_elasticity_conversion_views_to_order",
]
MAX_COLUMNS = [
    "advertising_budget_today",
    "advertising_pressure_today",
    "product_price",
    "morning_price_unchanged",
    "unit_cost_price",
    "base_fixed_cost_per_unit",
    "redemption_prct",
    "unit_margin",
    "cr1",
    "cr2",
]
MEASURES = [*LOAD_COLUMNS, *SUM_COLUMNS, *AVG_COLUMNS, *MAX_COLUMNS]
MART_COLUMNS = [*DIMENSION_COLUMNS, *MEASURES]
RATES = ["cr1", "cr2", "redemption_prct"]


class Extracts(NamedTuple):
    """The outputs of the five extracts."""

    categories: DataFrame
    advertising: DataFrame
    prices: DataFrame
    self_cost: DataFrame
    sales: DataFrame

    @classmethod
    def of(
        cls, sources: Sources, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
    ) -> "Extracts":
        """Lazily build all five extracts from ``sources``."""
        return cls(
            extracts.extract_categories(sources.products, sources.categories),
            extracts.extract_advertising(sources.ad_stats),
            extracts.extract_prices(sources.price_history, assumptions),
            extracts.extract_self_cost(sources.unit_costs),
            extracts.extract_sales(sources.sales_funnel, sources.sellers, assumptions),
        )


def feature_mart(
    inputs: Extracts, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Join daily sales with catalog, advertising, price and cost data.

    Costs are keyed by offer ID, so a SKU with multiple offers has one row per day and offer.
    """
    costs = inputs.self_cost.withColumnRenamed("offer_id", "cost_offer")
    days = extracts.join_on_sku_day(inputs.sales, inputs.advertising)
    joined = skewed_left_join(
        _enrich_days(days, inputs.categories, inputs.prices, assumptions),
        costs,
        SKU_KEY,
        "cost_offer",
    )
    return joined.select(*existing_columns(joined, MART_COLUMNS))


def normalize(metrics: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Cast daily metrics from any source to the expected types.

    The day column is cast to a date, and all columns except dimensions, ``created_at`` and ``keep``
    to numbers. Unparseable values become null, and rates are clamped to [0, 1].
    """
    excluded_columns = {*DIMENSION_COLUMNS, "created_at", *keep}
    numeric_columns = {
        name: as_number(metrics, name)
        for name in metrics.columns
        if name not in excluded_columns
    }
    rate_columns = {
        name: clamp_rate(numeric_columns[name])
        for name in RATES
        if name in numeric_columns
    }
    return metrics.withColumns(
        {DAY: as_date(metrics, DAY), **numeric_columns, **rate_columns}
    )


def roll_up(metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate normalized rows by all dimension columns, keeping groups with null dimensions.

    Counters are summed, position and elasticity are averaged, and each remaining measure takes its
    maximum. Mart columns missing from ``metrics`` are skipped; ``extra_aggs`` are added to the output.
    """
    measures = [
        _aggregate_measure(name).alias(name)
        for name in metrics.columns
        if name in MEASURES
    ]
    return metrics.groupBy(*existing_columns(metrics, DIMENSION_COLUMNS)).agg(
        *extra_aggs, *measures
    )


def aggregate_costs_per_sku(self_cost: DataFrame) -> DataFrame:
    """Return the maximum initial unit cost across each SKU's offers, along with ``offer_count``."""
    return self_cost.groupBy(*SKU_KEY).agg(
        F.max("unit_cost_price").alias("unit_cost_price"),
        count("*").alias("offer_count"),
    )


def daily_metrics(
    inputs: Extracts, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute ``roll_up(normalize(feature_mart(inputs)))`` without building the mart.

    The joins on SKU run in the same stage as history features, scenario generation and selection. Large
    inputs are therefore repartitioned explicitly, as Spark may otherwise use only one task per core.
    """
    join_inputs = [
        extracts.join_on_sku_day(inputs.sales, inputs.advertising),
        inputs.categories,
        inputs.prices,
        inputs.self_cost,
    ]
    default_partitions = min(
        inputs.sales.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(inputs.sales),
    )
    if (
        num_partitions := estimate_task_count(inputs.sales)
    ) and num_partitions > default_partitions:
        # Repartition every join input, or Spark would use the partition count of one that was left unchanged.
        join_inputs = [df.repartition(num_partitions, *SKU_KEY) for df in join_inputs]
    return build_daily_metrics_from_sales(*join_inputs, assumptions)


def build_daily_metrics_from_sales(
    days: DataFrame,
    categories: DataFrame,
    prices: DataFrame,
    self_cost: DataFrame,
    assumptions: Assumptions,
) -> DataFrame:
    """Build ``daily_metrics`` from sales already joined with ad metrics (null for days without advertising).

    Mart rows for the same SKU and day differ only in cost. Pre-aggregating costs and multiplying the
    counters by the offer count gives the same result without the join fan-out or the final aggregation.
    """
    with_costs = _enrich_days(days, categories, prices, assumptions).join(
        aggregate_costs_per_sku(self_cost), SKU_KEY, "left"
    )
    double_columns = [
        name
        for name in AVG_COLUMNS + MAX_COLUMNS
        if name != "advertising_pressure_today"
    ]
    measure_exprs = (
        {name: f"{name} * coalesce(offer_count, 1)" for name in SUM_COLUMNS}
        | {name: f"double({name})" for name in double_columns}
        | {name: f"least(1, greatest(0, double({name})))" for name in RATES}
    )
    return with_costs.selectExpr(
        *(f"{measure_exprs.get(name, name)} AS {name}" for name in MART_COLUMNS)
    )


def read_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source tables in ``data_dir`` and compute ``daily_metrics`` for all sellers."""
    return daily_metrics(Extracts.of(Sources.from_folder(spark, data_dir)))


def _enrich_days(
    days: DataFrame, categories: DataFrame, prices: DataFrame, assumptions: Assumptions
) -> DataFrame:
    return (
        days.fillna({"advertising_budget_today": 0, "advertising_pressure_today": 0})
        .join(categories, SKU_KEY, "left")
        .join(prices.drop("offer_id"), SKU_KEY, "left")
        .withColumn(
            "base_fixed_cost_per_unit", lit(float(assumptions.fixed_cost_per_unit))
        )
    )


def _aggregate_measure(name: str) -> Column:
    if name in SUM_COLUMNS:
        return coalesce(F.sum(name), lit(0))
    return avg(name) if name in AVG_COLUMNS else F.max(name)
