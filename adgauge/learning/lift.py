"""Two-way fixed-effects estimate of impression lift per point of pressure, controlling for SKU and day.

Demeaning within each SKU removes its fixed effect (the Frisch-Waugh-Lovell theorem). This leaves
a linear system with one unknown per calendar day, whose size does not depend on the number of SKUs.
Spark aggregates its coefficients, and the system is solved directly, without iterating over the data.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, exp, expr, lit, log, unix_date

from adgauge.keys import DAY, SELLER, SKU_DAY_KEY, SKU_KEY
from adgauge.operators.skew import broadcast_if_small
from adgauge.plans.extracts import selling_days_with_pressure
from adgauge.session import create_local_df
from adgauge.sources.files import materialize

# Variation below this fraction of the total is treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-10
CELLS_PER_BLOCK = 4_000_000


def estimate_seasonally_adjusted_lift(
    sales_funnel: DataFrame, ad_stats: DataFrame
) -> DataFrame:
    """Return ``fitted_impressions`` and the overall ``lift`` for each selling day with impressions.

    The lift is null if pressure is collinear with the SKU and day fixed effects.
    """
    log_impressions = log("hits_view_search")
    panel_df = (
        selling_days_with_pressure(sales_funnel, ad_stats)
        .where("hits_view_search > 0")
        .select(
            *SKU_DAY_KEY,
            "pressure",
            unix_date(DAY).alias("day"),
            _sku_mean(log_impressions).alias("sku_level"),
            (col("pressure") - _sku_mean("pressure")).alias("x"),
            (log_impressions - _sku_mean(log_impressions)).alias("y"),
        )
    )
    panel_df = materialize(panel_df, "panel")
    lift, day_effects = _fit_fixed_effects(panel_df)
    day_effects_df = create_local_df(
        panel_df.sparkSession, day_effects.items(), "day int, effect double"
    )
    fitted = (
        col("sku_level")
        + col("effect")
        - _sku_mean("effect")
        + col("x") * (lift or 0.0)
    )
    return panel_df.join(broadcast_if_small(day_effects_df), "day").select(
        SELLER,
        "sku",
        DAY,
        "pressure",
        exp(fitted).alias("fitted_impressions"),
        lit(lift).cast("double").alias("lift"),
    )


def _sku_mean(value: Column | str) -> Column:
    return avg(value).over(Window.partitionBy(*SKU_KEY))


def _fit_fixed_effects(panel_df: DataFrame) -> tuple[float | None, dict[int, float]]:
    """Estimate the lift coefficient and each day's fixed effect."""
    agg_exprs = (
        "count(*) AS n",
        "sum(x) AS x",
        "sum(y) AS y",
        "sum(x * x) AS xx",
        "sum(x * y) AS xy",
    )
    daily_stats = (
        panel_df.groupBy("day").agg(*map(expr, agg_exprs)).toArrow().sort_by("day")
    )
    if not daily_stats.num_rows:
        return None, {}
    days, n, x, y, xx, xy = (column.to_numpy() for column in daily_stats.columns)

    # Scaling by daily row counts bounds the eigenvalues to [0, 1], so one tolerance works for any dataset.
    scale = np.outer(n**-0.5, n**-0.5)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (np.diag(n) - _day_overlaps(panel_df, days)) * scale
    )
    eigenvectors = eigenvectors[:, eigenvalues > NUMERICAL_TOLERANCE]
    eigenvalues = eigenvalues[eigenvalues > NUMERICAL_TOLERANCE]
    inverse = (eigenvectors / eigenvalues) @ eigenvectors.T * scale

    residual_ss = xx.sum() - x @ inverse @ x
    lift = (
        float((xy.sum() - x @ inverse @ y) / residual_ss)
        if residual_ss > NUMERICAL_TOLERANCE * xx.sum()
        else None
    )
    return lift, dict(
        zip(days.tolist(), (inverse @ (y - (lift or 0.0) * x)).tolist(), strict=True)
    )


def _day_overlaps(panel_df: DataFrame, days: np.ndarray) -> np.ndarray:
    """Build the co-occurrence matrix of SKUs sold on each pair of days, weighting each SKU by 1 / its day count."""
    cells = (
        panel_df.groupBy(*SKU_KEY)
        .agg(collect_list("day").alias("days"))
        .select("days")
        .mapInPandas(partial(_sum_overlaps, days=days), "cell long, weight double")
        .groupBy("cell")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    return np.bincount(cells["cell"], cells["weight"], len(days) ** 2).reshape(
        len(days), len(days)
    )


def _sum_overlaps(
    batches: Iterator[pd.DataFrame], days: np.ndarray
) -> Iterator[pd.DataFrame]:
    overlaps = np.zeros((len(days), len(days)))
    block_size = max(1, CELLS_PER_BLOCK // len(days))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            sku_days = batch["days"].to_numpy()[start : start + block_size]
            day_counts = np.array([len(sale_days) for sale_days in sku_days])
            indicators = np.zeros((len(sku_days), len(days)))
            indicators[
                np.repeat(np.arange(len(sku_days)), day_counts),
                np.searchsorted(days, np.concatenate(sku_days)),
            ] = 1
            overlaps += indicators.T @ (indicators / day_counts[:, None])
    cells = np.flatnonzero(overlaps)
    yield pd.DataFrame({"cell": cells, "weight": overlaps.ravel()[cells]})
