"""Training and estimation queries over a data directory.

Models and result tables are written to scratch directories unless ``models_dir`` or ``output`` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from adgauge.keys import DAY, SELLER
from adgauge.learning import calibrated, effects, forecaster, lift, segments, selection
from adgauge.plans.mart import read_daily_metrics
from adgauge.plans.recommend import to_result_schema
from adgauge.plans.scenarios import FORECASTS, PRESSURE
from adgauge.sources.files import materialize, new_scratch_path, write_parquet
from adgauge.sources.tables import read_tables


def learn_position(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Train and save a search position model, and evaluate it on the last two weeks."""
    return _learn(spark, data_dir, "position", models_dir)


def learn_impressions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Train and save a search impressions model, and evaluate it on the last two weeks."""
    return _learn(spark, data_dir, "impressions", models_dir)


def learn_cr1(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Train and save an impression-to-cart conversion model, and evaluate it on the last two weeks."""
    return _learn(spark, data_dir, "cr1", models_dir)


def learn_cr2(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Train and save a cart-to-order conversion model, and evaluate it on the last two weeks."""
    return _learn(spark, data_dir, "cr2", models_dir)


def select_forecast_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the best model family and hyperparameters per seller and target, validated on the last three weeks."""
    features_df = forecaster.build_daily_features(read_daily_metrics(spark, data_dir))
    best_models_df = selection.select_models(forecaster.examples(features_df))
    return write_parquet(
        best_models_df, output or new_scratch_path(spark, "selected_models")
    )


def calibrate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-seller values for the pressure slopes that the built-in formulas hard-code."""
    return effects.calibrate_forecast(read_daily_metrics(spark, data_dir))


def calibrated_optimal_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal pressure per SKU using its seller's estimated slopes, falling back to the built-in ones."""
    return calibrated.recommend_calibrated(read_daily_metrics(spark, data_dir))


def sku_pressure_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of search position on pressure for each SKU."""
    return effects.sku_pressure_slopes(
        **read_tables(spark, data_dir, "sales_funnel", "ad_stats")
    )


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of view-to-order conversion, which the mart treats as constant."""
    tables = read_tables(spark, data_dir, "sales_funnel", "products", "categories")
    return effects.category_price_elasticity(**tables)


def ad_lift_net_of_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate impression lift per point of pressure, controlling for SKU and day fixed effects."""
    return lift.estimate_seasonally_adjusted_lift(
        **read_tables(spark, data_dir, "sales_funnel", "ad_stats")
    )


def sku_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs by conversion, position and pressure."""
    return segments.cluster_skus(read_daily_metrics(spark, data_dir))


def _learn(
    spark: SparkSession, data_dir: str, target: str, models_dir: str | None
) -> DataFrame:
    models_dir = models_dir or new_scratch_path(spark, "models")
    examples_df = forecaster.examples(
        forecaster.build_daily_features(read_daily_metrics(spark, data_dir), [target])
    )
    forecaster.train(examples_df, models_dir, [target])
    return forecaster.holdout_predictions(
        examples_df, forecaster.Forecaster.load(spark, models_dir, target)
    )
