"""Query entry points that run the planning analyses on a data directory."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adgauge.planning import budget, continuous, horizon, uncertainty, whatif
from adgauge.plans.history import compute_latest_features
from adgauge.plans.mart import read_daily_metrics
from adgauge.plans.recommend import build_baselines
from adgauge.plans.scenarios import FORMULA_FEATURES
from adgauge.sources.tables import read_table


def pressure_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's recommended pressure change and its expected profit uplift."""
    return whatif.pressure_uplift(_load_baselines(spark, data_dir))


def gradual_pressure_move(
    spark: SparkSession, data_dir: str, max_step: int = 10
) -> DataFrame:
    """Return the best pressure within ``max_step`` of the current one, and the profit lost to that limit."""
    return whatif.recommend_bounded_step(_load_baselines(spark, data_dir), max_step)


def break_even_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of profitable pressures for each SKU."""
    return whatif.find_break_even_range(_load_baselines(spark, data_dir))


def seller_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's profit at a uniform pressure with its profit under per-SKU optimization."""
    return whatif.seller_profit_curve(_load_baselines(spark, data_dir))


def assumption_sensitivity(
    spark: SparkSession,
    data_dir: str,
    redemption_percents: Sequence[int] = (70, 80, 90, 100),
    fixed_costs: Sequence[Decimal] = (Decimal("0.5"), Decimal("25.0")),
) -> DataFrame:
    """Return the optimal pressure per redemption rate and fixed cost, with the cost rounded to one decimal place."""
    sensitivity = whatif.assumption_sensitivity(
        _load_features(spark, data_dir), redemption_percents, fixed_costs
    )
    return sensitivity.withColumn("fixed_cost", col("fixed_cost").cast("decimal(4,1)"))


def current_cost_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each recommendation using the unit cost in effect on its date."""
    return whatif.reoptimize_at_current_cost(
        _load_features(spark, data_dir), read_table(spark, data_dir, "unit_costs")
    )


def price_and_pressure_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly optimize pressure and price, for prices from 80% to 120% of the current one."""
    return whatif.optimize_price_and_pressure(_load_baselines(spark, data_dir))


def continuous_optimal_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each SKU's optimal integer pressure to a continuous value."""
    return continuous.find_continuous_optimum(_load_baselines(spark, data_dir))


def budget_allocation(
    spark: SparkSession, data_dir: str, budget_share: float = 0.5
) -> DataFrame:
    """Jointly optimize each seller's pressures, subject to a budget on total ad cost."""
    return budget.allocate_budget(_load_baselines(spark, data_dir), budget_share)


def budget_frontier(
    spark: SparkSession,
    data_dir: str,
    budget_shares: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9, 1.0),
) -> DataFrame:
    """Return each seller's profit and marginal return at each ad budget level."""
    return budget.compute_budget_frontier(
        _load_baselines(spark, data_dir), budget_shares
    )


def multi_day_pressure_plan(
    spark: SparkSession, data_dir: str, days: int = 7, retention: float = 0.0
) -> DataFrame:
    """Return each SKU's most profitable pressure sequence, using each day's forecast as the next baseline."""
    return horizon.plan_pressures(
        _load_baselines(spark, data_dir), days, retention=retention
    )


def recommendation_uncertainty(
    spark: SparkSession, data_dir: str, replicates: int = 100
) -> DataFrame:
    """Return 90% bootstrap intervals for each SKU's optimal pressure and profit."""
    return uncertainty.compute_bootstrap_intervals(
        read_daily_metrics(spark, data_dir), replicates
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_latest_features(
        read_daily_metrics(spark, data_dir), FORMULA_FEATURES
    )


def _load_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_baselines(_load_features(spark, data_dir))
