"""Allocate an advertising budget across a seller's SKUs.

A shadow price is charged on every unit of ad cost and raised until the per-SKU optima fit the
budget. Instead of one pass per candidate price, a single pass lists the breakpoints at which each
SKU changes pressure, and a running sum over those changes gives the seller's cost at every price.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, struct

from adgauge.functions.numeric import clamp_min
from adgauge.keys import SELLER, SKU_KEY
from adgauge.operators.ordered import with_running_totals
from adgauge.operators.ranking import first_per_key
from adgauge.operators.skew import broadcast_if_small
from adgauge.plans.scenarios import ALL_PRESSURES, BASELINE, outcome_at
from adgauge.sources.files import materialize

# Shadow prices are quantized to integer ticks.
TICKS_PER_UNIT = 1000
MOVES_SCHEMA = (
    "sku bigint, customer_key string, tick double, pressure int, "
    "ad_cost double, expected_profit double, cost_change double, profit_change double"
)
# The search allocates about 20 SKU-by-pressure matrices, too much memory for a full Arrow batch.
SKUS_PER_BLOCK = 500


def allocate_budget(baselines: DataFrame, budget_share: float = 0.5) -> DataFrame:
    """Choose a pressure for each baseline so that no seller exceeds its budget.

    The budget is ``budget_share`` of the seller's ad cost at the unconstrained optimum. SKUs with
    a negative price are excluded, because their advertising would count as income.
    """
    moves = _build_moves(baselines)
    prices = materialize(
        _find_clearing_prices(moves, [budget_share])[SELLER, "budget", "shadow_price"],
        "prices",
    )
    applied_moves = moves.join(broadcast_if_small(prices), SELLER).where(
        _shadow_price() <= col("shadow_price")
    )
    return first_per_key(applied_moves, SKU_KEY, [desc("tick")]).select(
        SELLER,
        "sku",
        "budget",
        "shadow_price",
        "pressure",
        "ad_cost",
        "expected_profit",
    )


def compute_budget_frontier(
    baselines: DataFrame, budget_shares: Sequence[float]
) -> DataFrame:
    """Return each seller's ad cost and expected profit under ``allocate_budget`` at each budget share."""
    return _find_clearing_prices(_build_moves(baselines), budget_shares)


def _build_moves(baselines: DataFrame) -> DataFrame:
    return materialize(
        baselines.select(*SKU_KEY, *BASELINE).mapInPandas(
            _generate_moves, MOVES_SCHEMA
        ),
        "moves",
    )


def _shadow_price() -> Column:
    return col("tick") / TICKS_PER_UNIT


def _find_clearing_prices(
    moves: DataFrame, budget_shares: Sequence[float]
) -> DataFrame:
    """Return the lowest shadow price that meets the budget, and the totals at that price, per seller and share."""
    if not all(0 < share <= 1 for share in budget_shares):
        raise ValueError("a budget share must be above 0 and at most 1")
    deltas = moves.groupBy(SELLER, "tick").agg(
        F.sum("cost_change").alias("cost"), F.sum("profit_change").alias("gain")
    )
    amounts = {
        "cost": col("cost"),
        "gain": col("gain"),
        "free_cost": expr("if(tick = 0, cost, 0)"),
    }
    totals = struct(
        _shadow_price().alias("shadow_price"),
        # Zero cost is reached by subtraction, so floating-point error can make it slightly negative.
        clamp_min(0, col("running_cost")).alias("ad_cost"),
        col("running_gain").alias("expected_profit"),
    )
    return (
        with_running_totals(deltas, [SELLER], ["tick"], amounts)
        .withColumn(
            "budget_share", explode(lit([float(share) for share in budget_shares]))
        )
        .withColumn("budget", col("total_free_cost") * col("budget_share"))
        .where("running_cost <= budget")
        .groupBy(SELLER, "budget_share")
        .agg(F.max("budget").alias("budget"), F.min(totals).alias("cleared"))
        .select(SELLER, "budget_share", "budget", "cleared.*")
    )


def _generate_moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each SKU's optimum at shadow price 0 and at every later tick where it switches to a cheaper pressure."""
    for batch in batches:
        for start in range(0, len(batch), SKUS_PER_BLOCK):
            block = batch.iloc[start : start + SKUS_PER_BLOCK]
            if steps := list(_sweep_shadow_price(block)):
                moves = {
                    name: np.concatenate([step[name] for step in steps])
                    for name in steps[0]
                }
                yield block[SKU_KEY].take(moves.pop("row")).assign(**moves)


def _sweep_shadow_price(block: pd.DataFrame) -> Iterator[dict[str, np.ndarray]]:
    """Advance every SKU through its candidate ticks, yielding each step's pressure changes indexed by ``row``."""
    grid = np.array(ALL_PRESSURES)
    outcomes = outcome_at(grid, {name: block[[name]].to_numpy() for name in BASELINE})
    skus = np.flatnonzero((outcomes["ad_cost"] >= 0).all(axis=1))
    tick, prev_best, prev_cost, prev_profit = np.zeros(len(skus)), -1, 0.0, 0.0
    while len(skus):
        costs = outcomes["ad_cost"][skus]
        profits = outcomes["expected_profit"][skus]
        best = np.argmax(profits - (tick / TICKS_PER_UNIT)[:, None] * costs, axis=1)
        cost, profit = (
            costs[np.arange(len(skus)), best],
            profits[np.arange(len(skus)), best],
        )
        optimum = {
            "row": skus,
            "tick": tick,
            "pressure": grid[best],
            "ad_cost": cost,
            "expected_profit": profit,
        }
        deltas = {
            "cost_change": cost - prev_cost,
            "profit_change": profit - prev_profit,
        }
        yield {
            name: values[best != prev_best]
            for name, values in (optimum | deltas).items()
        }
        tick = _next_tick(tick, cost[:, None] - costs, profit[:, None] - profits)
        active = np.isfinite(tick)
        skus, tick, prev_best, prev_cost, prev_profit = (
            array[active] for array in (skus, tick, best, cost, profit)
        )


def _next_tick(tick: np.ndarray, savings: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """Return the next candidate tick: the last before a cheaper pressure is optimal, or infinity if none is cheaper."""
    break_even_price = np.divide(
        losses, savings, out=np.full_like(losses, np.inf), where=savings > 0
    ).min(axis=1)
    return np.maximum(
        np.floor(break_even_price * TICKS_PER_UNIT), np.ceil(np.nextafter(tick, np.inf))
    )
