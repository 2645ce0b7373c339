"""Trained replacements for the built-in forecast formulas."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, row_number

from adgauge.keys import DAY, SELLER, SKU_DAY_KEY, SKU_KEY
from adgauge.learning import features
from adgauge.learning.features import INPUT_FEATURES, TARGET_SCALES
from adgauge.operators.regression import compute_moment_matrices, fit_ridge
from adgauge.operators.reshape import unpivot_metrics
from adgauge.operators.timeseries import calendar_lag
from adgauge.plans import forecasting, history, scenarios
from adgauge.plans.recommend import profit_sort_order
from adgauge.plans.scenarios import ACTUALS, PRESSURE, TARGETS
from adgauge.sources import files

TEST_DAYS = 14
L2_PENALTY = 1e-4
SCORING_COLUMNS = ["offer_id", "advertising_pressure_today", *scenarios.ECONOMIC_INPUTS]


@dataclass(frozen=True)
class Forecaster:
    """Linear model for one target. Forecasts are Column expressions, so scoring runs entirely in the JVM.

    If ``weights`` is ``None`` (no training data), the model falls back to the previous day's value.
    """

    target: str
    intercept: float = 0.0
    weights: Mapping[str, float] | None = None

    @classmethod
    def fit(cls, target: str, moments: np.ndarray | None) -> "Forecaster":
        """Fit a ridge regression from a moment matrix produced by ``training_moments``."""
        if moments is None:
            return cls(target)
        intercept, weights = fit_ridge(moments, L2_PENALTY)
        return cls(target, intercept, dict(zip(INPUT_FEATURES, weights, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str, target: str) -> "Forecaster":
        """Load the model for ``target`` from ``models_dir``."""
        if (
            model_json := files.read_text(spark, f"{models_dir}/{target}.json")
        ) is None:
            raise FileNotFoundError(f"{models_dir} holds no model of {target}")
        return cls(**json.loads(model_json))

    def save(self, spark: SparkSession, models_dir: str) -> None:
        """Save the model as ``<target>.json`` in ``models_dir``."""
        files.write_text(
            spark,
            f"{models_dir}/{self.target}.json",
            json.dumps(asdict(self), indent=2),
        )

    def level(self) -> Column:
        """Predict the target on the model scale at the row's observed pressure."""
        inputs = dict(
            zip(INPUT_FEATURES, features.model_inputs(self.target), strict=True)
        )
        terms = (inputs[name] * weight for name, weight in (self.weights or {}).items())
        return sum(terms, features.baseline_level(self.target) + self.intercept)

    def forecast(self, level: Column, pressure: Column) -> Column:
        """Predict the target at ``pressure`` from ``level``, which is shared by all of the row's scenarios."""
        if self.weights is None:
            return col(f"{self.target}_before").cast("double")
        pressure_delta = features.pressure_level(pressure) - col("pressure_level")
        return TARGET_SCALES[self.target].decode(
            level + pressure_delta * self.weights["pressure_today"]
        )


def build_daily_features(
    daily_df: DataFrame,
    targets: Sequence[str] = TARGETS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build model features per SKU and day, keeping ``extra_columns``, and materialize them for reuse."""
    lookbacks = [calendar_lag("day_before", DAY, 1), *features.model_lookbacks(targets)]
    required_columns = dict.fromkeys(
        [*SKU_DAY_KEY, *extra_columns, *(lookback.source for lookback in lookbacks)]
    )
    levels_df = features.with_levels(daily_df, targets).select(*required_columns)
    return files.materialize(
        history.history_features(levels_df, lookbacks), "model_days"
    )


def examples(days: DataFrame) -> DataFrame:
    """Select ``build_daily_features`` rows that follow a selling day and add ``age``, in days before the latest date.

    Requiring the previous day prevents target leakage, since no lookback falls back to the current day's values.
    """
    max_date = days.select(F.max(DAY)).first()[0]
    return days.filter(col("day_before") < col(DAY)).withColumn(
        "age", datediff(lit(max_date), DAY)
    )


def training_moments(
    examples_df: DataFrame, targets: Sequence[str], *group_keys: str
) -> dict[tuple, np.ndarray]:
    """Compute the moment matrices for model fitting in one pass, grouped by target and ``group_keys``."""
    exprs_by_target = {
        t: [
            *features.model_inputs(t),
            features.deviation_from_baseline(t, f"{t}_level"),
        ]
        for t in targets
    }
    columns = [*INPUT_FEATURES, "label"]
    return compute_moment_matrices(
        unpivot_metrics(examples_df, group_keys, "target", columns, exprs_by_target),
        ["target", *group_keys],
        columns,
    )


def train(
    examples_df: DataFrame,
    models_dir: str,
    targets: Sequence[str] = TARGETS,
    test_days: int = TEST_DAYS,
) -> None:
    """Fit and save one model per target, holding out the last ``test_days`` days of examples."""
    moments = training_moments(examples_df.filter(col("age") >= test_days), targets)
    for target in targets:
        Forecaster.fit(target, moments.get((target,))).save(
            examples_df.sparkSession, models_dir
        )


def holdout_predictions(
    examples_df: DataFrame, model: Forecaster, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return the actual value, previous-day baseline and prediction for examples in the last ``test_days`` days."""
    return examples_df.filter(col("age") < test_days).select(
        SELLER,
        "sku",
        DAY,
        col(ACTUALS[model.target]).cast("double").alias("actual"),
        col(f"{model.target}_before").cast("double").alias("baseline"),
        model.forecast(model.level(), col("pressure_level")).alias("predicted"),
    )


def score_scenarios_with_models(days: DataFrame, models_dir: str) -> DataFrame:
    """Score each SKU's latest ``build_daily_features`` row at every pressure, using the models in ``models_dir``.

    ``days`` must include ``SCORING_COLUMNS``. ``is_best`` marks the most profitable row per SKU.
    """
    models = {
        target: Forecaster.load(days.sparkSession, models_dir, target)
        for target in TARGETS
    }
    levels = {
        f"{target}_forecast_level": model.level() for target, model in models.items()
    }

    def to_scenario_model(model: Forecaster) -> forecasting.Model:
        return lambda scenario: model.forecast(
            scenario[f"{model.target}_forecast_level"], scenario[PRESSURE]
        )

    latest_df = history.get_latest_per_sku(days).withColumns(levels)
    predictions_df = forecasting.forecast_scenarios(
        latest_df, models={t: to_scenario_model(m) for t, m in models.items()}
    )
    profit_rank = row_number().over(
        Window.partitionBy(*SKU_KEY).orderBy(*profit_sort_order())
    )
    return scenarios.scenario_profits(predictions_df).withColumn(
        "is_best", profit_rank == 1
    )
