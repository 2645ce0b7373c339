"""Forecast model selection per seller and target using rolling-origin validation."""

from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit, struct, when

from adgauge.keys import SELLER
from adgauge.learning import features
from adgauge.learning.features import INPUT_FEATURES, TARGET_SCALES
from adgauge.learning.forecaster import training_moments
from adgauge.operators.regression import fit_ridge
from adgauge.operators.reshape import unpivot_metrics
from adgauge.operators.skew import broadcast_if_small
from adgauge.plans.scenarios import ACTUALS, TARGETS
from adgauge.session import create_local_df

BASELINE_FAMILY = "day_before"
# Maps each trailing-mean window to its single input feature. None predicts the 30-day baseline.
TRAILING_MEANS = {"5 days": "level_recent", "30 days": None}
# Maps each regression family to its input features. Each is evaluated with every penalty.
REGRESSIONS = {
    "autoregression": ("level_yesterday", "level_recent"),
    "pressure_response": ("pressure_today", "pressure_yesterday", "pressure_recent"),
    "full_regression": INPUT_FEATURES,
}
PENALTIES = (0.0001, 0.3)
# Sentinel fold for the final refit on all available data.
REFIT_FOLD = -1
CANDIDATE_SCHEMA = "target string, fold int, family string, setting string, intercept double, weights array<double>"


def select_models(
    examples_df: DataFrame, folds: int = 3, fold_days: int = 7
) -> DataFrame:
    """Return the candidate with the lowest validation MAE per seller and target, refitted on all data.

    ``baseline_mae`` is the error of the naive previous-day forecast. ``intercept`` and ``weights``
    are ``Forecaster`` coefficients, with weights in ``features.INPUT_FEATURES`` order.
    """
    folds_df = with_folds(examples_df, folds, fold_days)
    candidates_df = fit_candidates(folds_df, folds)
    best_df = (
        validation_errors(folds_df.filter(col("fold") < folds), candidates_df)
        .groupBy(SELLER, "target")
        .agg(
            F.min(struct("mae", "family", "setting", "validation_rows")).alias("best"),
            F.max(when(col("family") == BASELINE_FAMILY, col("mae"))).alias(
                "baseline_mae"
            ),
        )
        .select(SELLER, "target", "best.*", "baseline_mae")
    )
    refitted_df = broadcast_if_small(candidates_df.filter(col("fold") == REFIT_FOLD))
    return best_df.join(refitted_df, ["target", "family", "setting"]).select(
        SELLER,
        "target",
        "family",
        "setting",
        "validation_rows",
        "mae",
        "baseline_mae",
        "intercept",
        "weights",
    )


def with_folds(examples_df: DataFrame, folds: int, fold_days: int) -> DataFrame:
    """Add a ``fold`` index per validation period, with 0 the most recent. All older rows get index ``folds``."""
    return examples_df.withColumn(
        "fold", least(floor(col("age") / fold_days), lit(folds)).cast("int")
    )


def fit_candidates(examples_df: DataFrame, folds: int) -> DataFrame:
    """Fit every candidate per target and fold in one pass, training on all sellers' data before that fold."""
    candidates = _generate_candidates(
        training_moments(examples_df, TARGETS, "fold"), folds
    )
    return create_local_df(examples_df.sparkSession, candidates, CANDIDATE_SCHEMA)


def validation_errors(validation_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Compute each candidate's mean absolute error across folds, per seller and target."""
    exprs_by_target = {
        target: [
            col(ACTUALS[target]),
            col(f"{target}_before"),
            features.baseline_level(target),
            *features.model_inputs(target),
        ]
        for target in TARGETS
    }
    unpivoted_df = unpivot_metrics(
        validation_df,
        [SELLER, "fold"],
        "target",
        ["actual", "before", "usual", *INPUT_FEATURES],
        exprs_by_target,
    )
    level = expr(
        " + ".join(
            [
                "usual + intercept",
                *(f"{name} * weights[{i}]" for i, name in enumerate(INPUT_FEATURES)),
            ]
        )
    )
    predicted = when(col("family") == BASELINE_FAMILY, col("before"))
    for target in TARGETS:
        predicted = predicted.when(
            col("target") == target, TARGET_SCALES[target].decode(col("level"))
        )
    return (
        unpivoted_df.join(broadcast_if_small(candidates_df), ["target", "fold"])
        .withColumn("level", level)
        .groupBy(SELLER, "target", "family", "setting")
        .agg(
            count("*").alias("validation_rows"),
            avg(F.abs(predicted - col("actual"))).alias("mae"),
        )
    )


def _generate_candidates(
    moments: dict[tuple, np.ndarray], folds: int
) -> Iterator[tuple]:
    """Yield rows matching ``CANDIDATE_SCHEMA``. Regressions with no training data get all-zero weights."""
    for target, fold in product(TARGETS, range(REFIT_FOLD, folds)):
        yield target, fold, BASELINE_FAMILY, "1 day", 0.0, None
        for setting, feature in TRAILING_MEANS.items():
            yield target, fold, "trailing_mean", setting, 0.0, [
                float(name == feature) for name in INPUT_FEATURES
            ]
        train_moments = [
            moments[target, train_fold]
            for train_fold in range(fold + 1, folds + 1)
            if (target, train_fold) in moments
        ]
        for (family, feature_names), penalty in product(REGRESSIONS.items(), PENALTIES):
            feature_indices = [INPUT_FEATURES.index(name) for name in feature_names]
            model = (
                fit_ridge(sum(train_moments), penalty, feature_indices)
                if train_moments
                else (0.0, [0.0] * len(INPUT_FEATURES))
            )
            yield target, fold, family, f"penalty {penalty}", *model
