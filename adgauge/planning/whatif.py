"""What-if and sensitivity analyses for pressure recommendations.

Functions take ``baselines``, with one row per SKU (``recommend.build_latest_baselines``), or each
SKU's latest ``features`` if they change the economic inputs.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from adgauge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from adgauge.keys import DAY, SELLER, SKU_DAY_KEY, SKU_KEY
from adgauge.operators.ranking import first_per_key
from adgauge.operators.timeseries import as_of_join
from adgauge.plans.extracts import prepare_cost_loads
from adgauge.plans.recommend import (
    build_all_scenarios,
    build_baselines,
    select_best_scenarios,
    profit_sort_order,
)
from adgauge.plans.scenarios import BASELINE, PRESSURE, outcome_at

# Profits at or below this threshold are treated as rounding error around zero.
MIN_PROFIT = 0.000001


def pressure_uplift(baselines: DataFrame) -> DataFrame:
    """Return each SKU's recommended pressure change and the profit uplift over its current pressure."""
    current = col("current_pressure")
    optimal = col(PRESSURE)
    return (
        select_best_scenarios(baselines, SKU_KEY)
        .withColumn("current_profit", outcome_at(current)["expected_profit"])
        .select(
            SELLER,
            "sku",
            DAY,
            current,
            optimal.alias("optimal_pressure"),
            "current_profit",
            col("expected_profit").alias("optimal_profit"),
            (col("expected_profit") - col("current_profit")).alias("uplift"),
            when(optimal > current, "raise")
            .when(optimal < current, "lower")
            .otherwise("keep")
            .alias("advice"),
        )
    )


def recommend_bounded_step(baselines: DataFrame, max_step: int) -> DataFrame:
    """Return each SKU's best ``next_pressure`` within ``max_step`` points, along with its overall optimum.

    Candidates are limited to [0, 100]. A pressure more than ``max_step`` outside that range moves a
    full step towards it, which is the only case where ``profit_forgone`` can be negative.
    """
    lower_bound = col("current_pressure") - max_step
    upper_bound = col("current_pressure") + max_step
    candidate_pressures = sequence(
        *(least(upper_bound, greatest(lower_bound, lit(limit))) for limit in (0, 100))
    )
    best_scenarios = select_best_scenarios(baselines, SKU_KEY)
    optima = best_scenarios.withColumnsRenamed(
        {PRESSURE: "optimal_pressure", "expected_profit": "optimal_profit"}
    )
    candidates = optima.withColumn(PRESSURE, explode(candidate_pressures)).withColumns(
        outcome_at(col(PRESSURE))
    )
    return first_per_key(candidates, SKU_KEY, profit_sort_order()).selectExpr(
        SELLER,
        "sku",
        DAY,
        "current_pressure",
        f"{PRESSURE} AS next_pressure",
        "optimal_pressure",
        "expected_profit",
        "optimal_profit - expected_profit AS profit_forgone",
    )


def find_break_even_range(baselines: DataFrame) -> DataFrame:
    """Return each SKU's range of profitable pressures and the ``headroom`` above its current pressure."""
    profitable_pressure = col("profitable")
    return (
        build_all_scenarios(baselines)
        .withColumn(
            "profitable", when(col("expected_profit") > MIN_PROFIT, col(PRESSURE))
        )
        .groupBy(SELLER, "sku", DAY)
        .agg(
            count(profitable_pressure).cast("int").alias("profitable_count"),
            F.min(profitable_pressure).alias("lowest_pressure"),
            F.max(profitable_pressure).alias("highest_pressure"),
            F.max("current_pressure").alias("current_pressure"),
        )
        .withColumn("headroom", col("highest_pressure") - col("current_pressure"))
    )


def seller_profit_curve(baselines: DataFrame) -> DataFrame:
    """Return seller totals at each uniform pressure, along with ``tuned_profit`` from per-SKU optimization."""
    tuned_baselines = select_best_scenarios(baselines, SKU_KEY).select(
        SELLER, *BASELINE, col("expected_profit").alias("tuned_profit")
    )
    sum_columns = ["expected_revenue", "ad_cost", "expected_profit"]
    seller_window = Window.partitionBy(SELLER)
    return (
        build_all_scenarios(tuned_baselines)
        .groupBy(SELLER, PRESSURE)
        .agg(
            count("*").alias("sku_count"),
            *(F.sum(name).alias(name) for name in [*sum_columns, "tuned_profit"]),
        )
        .select(
            SELLER,
            PRESSURE,
            "sku_count",
            *sum_columns,
            (row_number().over(seller_window.orderBy(*profit_sort_order())) == 1).alias(
                "is_best"
            ),
            # Use one value per seller; the sums differ only due to floating-point summation order.
            F.max("tuned_profit").over(seller_window).alias("tuned_profit"),
        )
    )


def assumption_sensitivity(
    features: DataFrame,
    redemption_percents: Sequence[int],
    fixed_costs: Sequence[Decimal],
) -> DataFrame:
    """Return the optimal pressure per redemption rate and fixed cost, and its shift from the SKU's base case."""
    cases = [
        struct(lit(percent).alias("redemption_percent"), lit(cost).alias("fixed_cost"))
        for percent in dict.fromkeys(redemption_percents)
        for cost in dict.fromkeys(fixed_costs)
    ]
    case_columns = ["redemption_percent", "fixed_cost"]
    # The all-null case keeps the original values and is the base case for comparison.
    case_features = features.select("*", inline(array(lit(None), *cases))).withColumns(
        {
            "redemption_prct": coalesce(
                col("redemption_percent") / 100, "redemption_prct"
            ),
            "base_fixed_cost_per_unit": coalesce(
                col("fixed_cost").cast("double"), "base_fixed_cost_per_unit"
            ),
        }
    )
    is_base_case = isnull("redemption_percent")
    base_case_pressure = F.max(when(is_base_case, col(PRESSURE))).over(
        Window.partitionBy(*SKU_KEY)
    )
    return (
        select_best_scenarios(
            build_baselines(case_features, keep=case_columns), [*SKU_KEY, *case_columns]
        )
        .withColumn("pressure_shift", col(PRESSURE) - base_case_pressure)
        .filter(~is_base_case)
        .select(
            SELLER,
            "sku",
            *case_columns,
            col(PRESSURE).alias("optimal_pressure"),
            "expected_profit",
            "pressure_shift",
        )
    )


def reoptimize_at_current_cost(features: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Return each SKU's optimal pressure at both its earliest unit cost and the cost as of its latest day."""
    cost_loads = prepare_cost_loads(unit_costs).withColumn(DAY, to_date("date_load"))
    daily_costs = first_per_key(
        cost_loads, SKU_DAY_KEY, [desc("date_load"), desc("unit_cost_price")]
    )
    costs = daily_costs.select(
        *SKU_DAY_KEY, col("unit_cost_price").alias("current_cost")
    )
    uses_current_cost = col("redone")
    cost_variants = (
        as_of_join(features, costs, SKU_KEY, DAY)
        .withColumn("redone", explode(lit([False, True])))
        .withColumn(
            "unit_cost_price",
            when(uses_current_cost, col("current_cost")).otherwise(
                col("unit_cost_price")
            ),
        )
    )
    return (
        select_best_scenarios(
            build_baselines(cost_variants, keep=["current_cost", "redone"]),
            [*SKU_KEY, "redone"],
        )
        .groupBy(SELLER, "sku", DAY, "current_cost")
        .agg(
            min_by(PRESSURE, uses_current_cost).alias("first_cost_pressure"),
            max_by(PRESSURE, uses_current_cost).alias("optimal_pressure"),
            max_by("expected_profit", uses_current_cost).alias("expected_profit"),
        )
    )


def optimize_price_and_pressure(
    baselines: DataFrame,
    price_percents: Sequence[int] = range(80, 121, 5),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the most profitable combination of price level and pressure for each SKU.

    At a given price level, elasticity scales profit by the same factor for every pressure. Pressure
    is therefore optimized per level first, and only each level's best scenario is scaled and compared.
    """
    price_factor = col("price_percent") / 100
    demand_factor = F.pow(price_factor, assumptions.price_elasticity)
    repriced = baselines.withColumn("price_percent", explode(lit(list(price_percents))))
    repriced = repriced.withColumn("unit_price", col("unit_price") * price_factor)
    scaled_columns = ["expected_orders", "expected_profit"]
    best_per_price = select_best_scenarios(repriced, [*SKU_KEY, "price_percent"])
    best_per_price = best_per_price.withColumns(
        {name: col(name) * demand_factor for name in scaled_columns}
    )
    best_per_sku = first_per_key(
        best_per_price, SKU_KEY, [*profit_sort_order(), "price_percent"]
    )
    return best_per_sku.select(
        SELLER,
        "sku",
        "price_percent",
        col(PRESSURE).alias("optimal_pressure"),
        *scaled_columns,
    )
