"""Accuracy audits that compare history features and built-in forecasts with actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, when

from adgauge.functions.statistics import correlation
from adgauge.keys import DAY, SELLER, SKU_KEY
from adgauge.operators.reshape import unpivot_metrics
from adgauge.operators.timeseries import calendar_lag
from adgauge.plans import history, scenarios
from adgauge.plans.recommend import build_baselines
from adgauge.session import create_local_df


def history_feature_quality(daily_df: DataFrame) -> DataFrame:
    """Count each feature's fallback rows and compare its remaining rows with the day's actual value."""
    observed = daily_df.selectExpr(
        "*", *(f"{f.over_calendar(SKU_KEY, DAY)} AS {f.name}" for f in history.FEATURES)
    )
    column_pairs = {
        feature.name: (col(feature.name), col(feature.source))
        for feature in history.FEATURES
    }
    feature_value = col("past")
    actual_value = when(feature_value.isNotNull(), col("today"))
    feature_stats = (
        unpivot_metrics(observed, [], "feature", ["past", "today"], column_pairs)
        .groupBy("feature")
        .agg(
            count(feature_value).alias("observed_rows"),
            count_if(feature_value.isNull()).alias("fallback_rows"),
            avg(F.abs(feature_value - actual_value)).alias("mean_abs_error"),
            correlation(feature_value, actual_value).alias("correlation"),
        )
    )
    features = create_local_df(
        daily_df.sparkSession, [(name,) for name in column_pairs], "feature string"
    )
    return features.join(feature_stats, "feature", "left").fillna(
        0, ["observed_rows", "fallback_rows"]
    )


def forecast_backtest(daily_df: DataFrame) -> DataFrame:
    """Compute forecast bias, MAE and RMSE per seller and target at the actual pressure.

    Only days that follow a selling day are included; on other days the lags fall back to same-day values.
    """
    features = history.history_features(
        daily_df, [*scenarios.FORMULA_FEATURES, calendar_lag("day_before", DAY, 1)]
    )
    baselines = build_baselines(
        features.filter(col("day_before") < col(DAY)),
        keep=list(scenarios.ACTUALS.values()),
    )
    forecasts = baselines.withColumns(scenarios.forecasts_at(col("current_pressure")))
    errors = {
        target: [col(f"expected_{target}") - col(name)]
        for target, name in scenarios.ACTUALS.items()
    }
    error = col("error")
    return (
        unpivot_metrics(forecasts, [SELLER], "target", ["error"], errors)
        .groupBy(SELLER, "target")
        .agg(
            count("*").alias("day_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
