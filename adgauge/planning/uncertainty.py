"""Bootstrap estimates of the sampling uncertainty in recommendations."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    min_by,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adgauge.keys import DAY, SELLER, SKU_KEY
from adgauge.operators.timeseries import current_value, filter_recent_days
from adgauge.plans.recommend import build_baselines, select_best_scenarios
from adgauge.plans.scenarios import ECONOMIC_INPUTS, FORMULA_FEATURES, PRESSURE
from adgauge.sources.files import materialize

MAX_LOOKBACK_DAYS = max(feature.furthest for feature in FORMULA_FEATURES)
RESAMPLED_COLUMNS = list(
    dict.fromkeys([*(feature.source for feature in FORMULA_FEATURES), *ECONOMIC_INPUTS])
)
REPLICATES_PER_TASK = 100_000


def compute_bootstrap_intervals(
    daily: DataFrame,
    replicates: int = 100,
    confidence_level: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Return each SKU's recommendation with bootstrap intervals for its pressure and profit.

    Each replicate resamples the ``history_days`` daily rows in the lookback window with replacement,
    keeping each row intact, and reoptimizes the pressure. The intervals cover the central
    ``confidence_level`` of the replicates and have zero width if there is only one day of history.
    ``advertise_share`` is the fraction of replicates whose optimal pressure is above 0. Sampling
    is based on a hash of the SKU, so it is deterministic across retries and partitionings.
    """
    best_scenarios = select_best_scenarios(
        resample_baselines(daily, replicates, seed), [*SKU_KEY, "replicate"]
    )
    replicate = col("replicate")
    tail_prob = (1 - confidence_level) / 2

    def build_interval_columns(name: str, prefix: str) -> list[Column]:
        quantiles = percentile(
            when(replicate > 0, col(name)), [tail_prob, 0.5, 1 - tail_prob]
        )
        return [
            quantiles[i].alias(f"{prefix}_{suffix}")
            for i, suffix in enumerate(("low", "median", "high"))
        ]

    return best_scenarios.groupBy(SELLER, "sku", DAY, "history_days").agg(
        min_by(PRESSURE, replicate).alias("optimal_pressure"),
        *build_interval_columns(PRESSURE, "pressure"),
        min_by("expected_profit", replicate).alias("expected_profit"),
        *build_interval_columns("expected_profit", "profit"),
        (count_if((replicate > 0) & (col(PRESSURE) > 0)) / replicates).alias(
            "advertise_share"
        ),
    )


def resample_baselines(daily: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return one baseline per SKU and ``replicate``. Replicate 0 is the observed history.

    Each task holds all replicates of its SKUs in memory, which Spark cannot infer from the input size.
    The histories are therefore materialized, counted and repartitioned based on the total replicate count.
    """
    histories = materialize(
        filter_recent_days(daily, SKU_KEY, DAY, MAX_LOOKBACK_DAYS)
        .groupBy(*SKU_KEY)
        .agg(
            F.max(DAY).alias(DAY),
            sort_array(collect_list(struct("_age", *RESAMPLED_COLUMNS))).alias("days"),
        )
        .withColumn("history_days", size("days")),
        "histories",
    )
    min_partitions = ceil(histories.count() * (replicates + 1) / REPLICATES_PER_TASK)
    num_partitions = max(
        min_partitions, daily.sparkSession.sparkContext.defaultParallelism
    )
    sample_index = pmod(
        xxhash64(lit(seed), *SKU_KEY, "replicate", "slot"), "history_days"
    ).cast("int")
    sampled_day = get(
        "days", when(col("replicate") == 0, col("slot")).otherwise(sample_index)
    )
    features = (
        histories.repartition(num_partitions, *SKU_KEY)
        .withColumn("replicate", explode(sequence(lit(0), lit(replicates))))
        .select("*", posexplode("days._age").alias("slot", "_age"))
        .withColumns({name: sampled_day[name] for name in RESAMPLED_COLUMNS})
        .groupBy(*SKU_KEY, DAY, "history_days", "replicate")
        .agg(
            *(feature.of_group() for feature in FORMULA_FEATURES),
            *map(current_value, RESAMPLED_COLUMNS),
        )
    )
    return build_baselines(features, keep=["history_days", "replicate"])
