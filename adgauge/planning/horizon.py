"""Multi-day optimization of ad pressure to maximize cumulative expected profit.

Each day's baseline is the previous day's pressure and forecast position and impressions. The impression
and rate formulas apply the effect of the absolute pressure level, so feeding their outputs back would
double-count it every day. To avoid this, rates keep their historical baseline, and impressions change
only by the day-over-day difference in the pressure and position effects: constant pressure gives
constant impressions.

When paid traffic has a lasting effect, ``retention`` is the fraction of each day's gain, on a log scale,
that carries over permanently. Impressions then compound, and the optimal plan may include early losses.

The optimization uses exact dynamic programming. Profit is proportional to impressions, so each day's
value is computed per starting impression. Position depends on earlier days only through the maximum
pressure used so far, which is therefore the only state variable.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add

from adgauge.functions import forecast
from adgauge.functions.numeric import clamp_min
from adgauge.keys import DAY, SELLER, SKU_DAY_KEY
from adgauge.plans.scenarios import ALL_PRESSURES, BASELINE, FORECASTS, outcome_at

PLAN_METRICS = [*FORECASTS, "ad_cost", "expected_profit"]
PLAN_SCHEMA = (
    "sku bigint, customer_key string, stats_date date, day_no int, pressure int, "
    + ", ".join(f"{name} double" for name in [*PLAN_METRICS, "cumulative_profit"])
)
# Small enough for the state-action arrays to fit in the CPU cache.
SKUS_PER_BLOCK = 16


def plan_pressures(
    baselines: DataFrame,
    days: int = 7,
    pressures: Iterable[int] = ALL_PRESSURES,
    retention: float = 0.0,
) -> DataFrame:
    """Return the optimal pressure and its forecasts for the next ``days`` days, one row per baseline and day."""
    grid = np.array(sorted(set(pressures)))
    if days < 1 or not len(grid) or not 0 <= retention <= 1:
        raise ValueError("a plan needs a day, a pressure, and a retention from 0 to 1")
    plan_fn = partial(_plan_batches, grid=grid, days=days, retention=retention)
    plans = baselines.select(*SKU_DAY_KEY, *BASELINE).mapInPandas(plan_fn, PLAN_SCHEMA)
    plan_date = date_add(DAY, "day_no").alias("plan_date")
    return plans.select(
        SELLER,
        "sku",
        DAY,
        "day_no",
        plan_date,
        "pressure",
        *PLAN_METRICS,
        "cumulative_profit",
    )


def _plan_batches(
    batches: Iterator[pd.DataFrame], grid: np.ndarray, days: int, retention: float
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        blocks = np.array_split(
            batch[BASELINE].to_numpy(), len(batch) // SKUS_PER_BLOCK + 1
        )
        sequences = np.concatenate(
            [_find_best_sequences(block, grid, days, retention) for block in blocks]
        )
        state = {name: batch[name].to_numpy() for name in BASELINE}
        cumulative_profit = 0.0
        for day_no, pressure in enumerate(sequences.T, 1):
            outcome = outcome_at(pressure, state)
            cumulative_profit = cumulative_profit + outcome["expected_profit"]
            metrics = {name: outcome[name] for name in PLAN_METRICS}
            yield batch[SKU_DAY_KEY].assign(
                day_no=day_no,
                pressure=pressure,
                **metrics,
                cumulative_profit=cumulative_profit,
            )
            prev_impressions = clamp_min(1, state["base_impressions"])
            state |= {
                "base_position": outcome["expected_position"],
                "base_pressure": pressure,
                "base_impressions": outcome["expected_impressions"] ** retention
                * prev_impressions ** (1 - retention),
            }


def _find_best_sequences(
    block: np.ndarray, grid: np.ndarray, days: int, retention: float
) -> np.ndarray:
    """Return optimal pressures by SKU and day. 3D arrays are indexed by (SKU, max pressure so far, action)."""
    first_day_outcome = outcome_at(
        grid, {name: block[:, [i]] for i, name in enumerate(BASELINE)}
    )
    profit_per_impression = (
        first_day_outcome["expected_profit"] / first_day_outcome["expected_impressions"]
    )[:, None, :]
    next_state = np.maximum.outer(np.arange(len(grid)), np.arange(len(grid)))
    position = forecast.predict_position(
        first_day_outcome["expected_position"].take(next_state, axis=1),
        grid[next_state],
        grid,
    )
    growth = forecast.predict_impressions(1.0, grid, position)
    reward = growth * profit_per_impression
    carryover = growth**retention

    future_values = np.zeros((len(block), len(grid)))
    policies = []
    for _ in range(days):
        action_values = reward + carryover * future_values.take(next_state, axis=1)
        policies.append(action_values.argmax(axis=2))
        future_values = np.take_along_axis(
            action_values, policies[-1][:, :, None], axis=2
        )[:, :, 0]

    state = np.zeros(len(block), dtype=int)
    actions = []
    for policy in reversed(policies):
        actions.append(policy[np.arange(len(block)), state])
        state = np.maximum(state, actions[-1])
    return grid[np.column_stack(actions)]
