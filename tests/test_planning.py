"""Test the optimizers against brute force, using baselines that cover every breakpoint in the formulas."""

import tracemalloc
from itertools import count, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adgauge import recommend
from adgauge.definitions import build_sql_definition
from adgauge.planning import queries
from adgauge.planning.budget import (
    _generate_moves,
    allocate_budget,
    compute_budget_frontier,
)
from adgauge.planning.continuous import find_continuous_optimum
from adgauge.planning.horizon import plan_pressures
from adgauge.planning.uncertainty import compute_bootstrap_intervals
from tests.compare import assert_same_rows, run_sql
from tests.rows import day, sources, values


@pytest.fixture(scope="module")
def baselines():
    rng = np.random.default_rng(4)
    choices_by_column = {
        "base_position": [0.0, 1, 20, 99, 130, 170, 9000],
        "base_pressure": [-20.0, 0, 12, 140],
        "base_impressions": [0.0, 40, 1e5],
        "base_cr1": [0, 0.004, 0.02, 0.06, 0.99, 1],
        "base_cr2": [0, 0.00003, 0.002, 0.3, 1],
        "unit_price": [-300.0, 0, 5, 1000, 1000, 1000],
        "redeemed_share": [0.9, 1],
        "unit_cost": [-100.0, 0, 0.5, 100, 300, 895, 5000],
    }
    pdf = pd.DataFrame(
        {name: rng.choice(choices, 600) for name, choices in choices_by_column.items()}
    )
    return pdf.assign(
        sku=pdf.index, customer_key=rng.choice(list("AAABCD"), 600), stats_date=day(1)
    )


def simulate_day(row, pressure, position, previous_pressure, impressions):
    """Return the next day's position, impressions, ad cost and profit at ``pressure``."""
    position = np.maximum(1, position - 0.85 * (pressure - previous_pressure))
    impressions = (
        np.maximum(1, impressions)
        * (1 + pressure / 180)
        * (1 + np.maximum(0, 100 - position) / 250)
    )
    cr1 = np.clip(row.base_cr1 + 0.00035 * pressure, 0, 1)
    cr2 = np.clip(row.base_cr2 - 0.00005 * pressure, 0, 1)
    orders = impressions * cr1 * cr2
    revenue = orders * row.unit_price * row.redeemed_share
    ad_cost = revenue * pressure / 100
    return position, impressions, ad_cost, revenue - ad_cost - orders * row.unit_cost


def cost_and_profit(row, pressure):
    return simulate_day(
        row, pressure, row.base_position, row.base_pressure, row.base_impressions
    )[2:]


def assert_first_price_within_budget(allocation, curves):
    """Assert that each seller's allocation uses the lowest shadow price that fits the budget.

    ``curves`` maps (seller, SKU) to the ad costs and profits at pressures 0 to 100.
    """
    curves = {key: curve for key, curve in curves.items() if (curve[0] >= 0).all()}
    assert sorted(zip(allocation.customer_key, allocation.sku, strict=True)) == sorted(
        curves
    )
    for seller, rows in allocation.groupby("customer_key"):
        costs, profits = np.stack([curves[seller, sku] for sku in rows.sku], axis=1)
        sku_indices = np.arange(len(rows))
        budget = costs[sku_indices, profits.argmax(axis=1)].sum() / 2
        for price_step in count():
            best_pressures = (profits - price_step / 1000 * costs).argmax(axis=1)
            if costs[sku_indices, best_pressures].sum() <= budget:
                break
        assert set(rows.shadow_price) == {price_step / 1000} and list(
            rows.pressure
        ) == list(best_pressures)
        np.testing.assert_allclose(rows.budget, budget)
        np.testing.assert_allclose(rows.ad_cost, costs[sku_indices, best_pressures])
        np.testing.assert_allclose(
            rows.expected_profit, profits[sku_indices, best_pressures], atol=1e-9
        )


def test_budget_allocation_matches_brute_force(spark, baselines):
    curves = {
        (row.customer_key, row.sku): cost_and_profit(row, np.arange(101))
        for row in baselines.itertuples()
    }
    assert_first_price_within_budget(
        allocate_budget(spark.createDataFrame(baselines)).toPandas(), curves
    )


def test_budget_allocation_matches_brute_force_on_full_tables(spark, any_dir):
    scenarios = (
        run_sql(any_dir, build_sql_definition("scenario_profits"))
        .to_pandas()
        .sort_values("candidate_pressure")
    )
    curves = {
        key: rows[["ad_cost", "expected_profit"]].to_numpy().T
        for key, rows in scenarios.groupby(["customer_key", "sku"])
    }
    assert_first_price_within_budget(
        queries.budget_allocation(spark, any_dir).toPandas(), curves
    )


def test_budget_frontier_matches_allocation_totals(spark, baselines):
    baselines_df = spark.createDataFrame(baselines)
    frontier_df = compute_budget_frontier(baselines_df, [0.05, 1])
    for share in (0.05, 1):
        metric_columns = ["ad_cost", "expected_profit"]
        grouped = allocate_budget(baselines_df, share).groupBy(
            "customer_key", "budget", "shadow_price"
        )
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in metric_columns))
        assert_same_rows(
            frontier_df.where(col("budget_share") == share).drop("budget_share"),
            totals_df,
        )


def test_budget_search_peak_memory_does_not_scale_with_batch_size(baselines):
    def profile_move_generation(num_copies):
        batch = pd.concat([baselines] * num_copies)
        tracemalloc.start()
        try:
            return (
                sum(map(len, _generate_moves(iter([batch])))),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (small_count, small_peak), (large_count, large_peak) = profile_move_generation(
        1
    ), profile_move_generation(10)
    assert large_count == 10 * small_count > 0 and large_peak < 2 * small_peak


def test_continuous_optimum_is_no_worse_than_fine_grid_search(spark, baselines):
    optima = (
        find_continuous_optimum(spark.createDataFrame(baselines))
        .toPandas()
        .merge(baselines)
    )
    assert (
        len(optima) == len(baselines)
        and (optima.best_profit > optima.grid_profit).sum() > 50
    )
    for row in optima.itertuples():
        fine_grid_profit = cost_and_profit(row, np.linspace(0, 100, 200_001))[1].max()
        assert 0 <= row.best_pressure <= 100 and row.best_profit >= row.grid_profit
        assert row.best_profit >= fine_grid_profit - 1e-8 * max(
            1, abs(fine_grid_profit)
        )
        assert row.best_profit == pytest.approx(
            cost_and_profit(row, row.best_pressure)[1], abs=1e-9
        )


@pytest.mark.parametrize("retention", [1, 0.3, 0])
def test_pressure_plan_maximizes_profit_over_all_sequences(spark, baselines, retention):
    grid, days = [0, 15, 40, 70, 100], 4
    plans = (
        plan_pressures(spark.createDataFrame(baselines), days, grid, retention)
        .toPandas()
        .sort_values("day_no")
    )
    sequences = np.array(list(product(grid, repeat=days)))
    assert len(plans) == days * len(baselines)
    for row, (_, plan) in zip(
        baselines.itertuples(), plans.groupby("sku"), strict=True
    ):
        state = (row.base_position, row.base_pressure, row.base_impressions)
        totals = 0
        for pressure in sequences.T:
            position, impressions, _, profit = simulate_day(row, pressure, *state)
            retained_impressions = impressions**retention * np.maximum(
                1, state[2]
            ) ** (1 - retention)
            state = (position, pressure, retained_impressions)
            totals = totals + profit
        planned_profit = totals[
            (sequences == plan.pressure.to_numpy()).all(axis=1)
        ].item()
        assert [planned_profit, plan.cumulative_profit.iloc[-1]] == pytest.approx(
            [totals.max()] * 2, abs=1e-9
        )
        assert list(plan.plan_date) == [day(n) for n in (2, 3, 4, 5)]


def test_constant_pressure_yields_constant_impressions(spark, baselines):
    plans = plan_pressures(spark.createDataFrame(baselines), pressures=[30]).toPandas()
    assert (
        plans.groupby("sku").expected_impressions.agg(["size", "nunique"]) == [7, 1]
    ).all(axis=None)


def test_most_bootstrap_intervals_contain_point_estimate(spark, data_dir):
    intervals = queries.recommendation_uncertainty(spark, data_dir).toPandas()
    assert (
        intervals.expected_profit.between(
            intervals.profit_low, intervals.profit_high
        ).mean()
        >= 0.85
    )
    assert (
        intervals.optimal_pressure.between(
            intervals.pressure_low, intervals.pressure_high
        ).mean()
        >= 0.85
    )
