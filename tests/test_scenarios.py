"""Test the forecast formulas, the profit calculation and custom models that override the formulas."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit

from adgauge.plans.forecasting import predict_metrics, build_pressure_scenarios
from adgauge.plans.recommend import select_best_pressure
from adgauge.plans.scenarios import FORECASTS, PRESSURE, scenario_profits
from adgauge.plans.scoring import LinearModel
from tests.rows import day, make_df, values

FEATURES = {
    "sku": 1,
    "stats_date": day(1),
    "offer_id": "X",
    "advertising_pressure_today": 10,
    "advertising_pressure_yesterday": 10,
    "search_and_catalog_position_yesterday": 100,
    "impressions_yesterday": 1000,
    **dict.fromkeys(["cr1", "cr1_yesterday", "cr1_avg5", "cr1_avg15"], 0.1),
    **dict.fromkeys(["cr2", "cr2_yesterday", "cr2_avg5", "cr2_avg15"], 0.2),
    "product_price": 1000,
    "unit_cost_price": 450,
    "unit_margin": 500,
    "base_fixed_cost_per_unit": 0.5,
    "redemption_prct": 0.9,
}


def make_pandas_model(predict_fn, **attributes):
    """Create a stub model from a local class so that it is pickled by value for the workers."""
    return type("Model", (), {"predict": staticmethod(predict_fn), **attributes})()


def test_forecasts_and_profit_at_three_pressures(spark):
    profits_df = scenario_profits(
        predict_metrics(make_df(spark, FEATURES), [0, 50, 100])
    )
    expected = [
        (0, 108.5, 1000, 0.1, 0.2, 20, 8990),
        (50, 66, 1451.555556, 0.1175, 0.1975, 33.685161, -16.842581),
        (100, 23.5, 2031.555556, 0.135, 0.195, 53.4807, -24093.05535),
    ]
    np.testing.assert_allclose(
        values(profits_df, PRESSURE, *FORECASTS, "expected_profit"), expected, atol=1e-6
    )


def test_optimal_pressure_is_positive_for_low_cost_and_low_cart_rate(spark):
    row = (
        FEATURES
        | {name: 0.01 for name in FEATURES if name.startswith("cr1")}
        | {"unit_cost_price": 100}
    )
    best_row = select_best_pressure(
        scenario_profits(predict_metrics(make_df(spark, row)))
    ).first()
    assert (best_row.optimal_pressure, best_row.expected_profit) == pytest.approx(
        (42, 2817.565449)
    )


def test_position_uses_previous_day_pressure_and_output_reports_current_pressure(spark):
    scenarios_df = predict_metrics(
        make_df(spark, FEATURES | {"advertising_pressure_today": 30}), [10]
    )
    best_df = select_best_pressure(scenario_profits(scenarios_df))
    assert values(best_df, "expected_position", "current_pressure") == [(100, 30)]


def test_missing_columns_default_to_zero(spark):
    scenarios_df = predict_metrics(
        make_df(spark, {"sku": 1, "stats_date": day(1), "cr2_avg5": "0.5"}), [0]
    )
    assert values(scenarios_df, *FORECASTS) == [(1, 1.396, 0, 0.5, 0)]


def test_candidate_pressures_are_used_unmodified(spark):
    df = make_df(spark, FEATURES)
    assert values(build_pressure_scenarios(df, [150, -10, 150]), "slot", PRESSURE) == [
        (1, 150),
        (2, -10),
        (3, 150),
    ]
    empty_df = predict_metrics(df, [])
    assert empty_df.isEmpty()
    assert empty_df.dtypes == predict_metrics(df).dtypes


@pytest.mark.parametrize("changes", [{}, {"redemption_prct": 0, "unit_cost_price": 0}])
def test_profit_calculation_and_fallbacks(spark, changes):
    unit_economics = {
        "product_price": 100,
        "redemption_prct": 1,
        "unit_cost_price": 40,
        "unit_margin": 60,
    }
    row = {
        "expected_orders": 10,
        PRESSURE: 10,
        "base_fixed_cost_per_unit": 1,
        **unit_economics,
        **changes,
    }
    assert values(scenario_profits(make_df(spark, row)), "expected_profit") == [490]


def test_only_conversion_rate_predictions_are_clamped(spark):
    models = {
        "position": LinearModel({}, -5),
        "impressions": LinearModel({}, -7),
        "cr1": LinearModel({}, 1.5),
    }
    assert values(
        predict_metrics(make_df(spark, FEATURES), [0], models), *FORECASTS
    ) == [(-5, -7, 1, 0.2, 0)]


def test_missing_prediction_stays_null_and_is_treated_as_zero_downstream(spark):
    nan_model = make_pandas_model(lambda pdf: np.full(len(pdf), np.nan))
    scenarios_df = predict_metrics(
        make_df(spark, FEATURES), [0], {"position": nan_model, "cr1": nan_model}
    )
    assert values(scenarios_df, *FORECASTS) == [(None, 1400, None, 0.2, 0)]


def test_model_receives_all_columns_and_upstream_forecasts(spark):
    expected_columns = {
        *FEATURES,
        PRESSURE,
        "expected_position",
        "expected_impressions",
    }

    def check_columns_and_predict(pdf):
        assert (
            expected_columns <= set(pdf.columns) and "expected_cr2" not in pdf.columns
        )
        return pdf["stats_date"].dt.day / 10 + pdf[PRESSURE] / 100

    df = predict_metrics(
        make_df(spark, FEATURES),
        [0, 30],
        {"cr1": make_pandas_model(check_columns_and_predict)},
    )
    assert values(df, "expected_cr1") == pytest.approx([0.1, 0.4])


def test_model_receives_only_declared_features_in_order(spark):
    feature_names = [PRESSURE, "impressions_yesterday"]
    model = make_pandas_model(
        lambda pdf: pdf.to_numpy() @ [[1], [2]],
        feature_names_in_=np.array(feature_names),
    )
    assert values(
        predict_metrics(make_df(spark, FEATURES), [7], {"position": model}),
        "expected_position",
    ) == [2007]


def test_predictions_stay_aligned_with_rows_across_batches(spark):
    skus_df = spark.range(1500, numPartitions=1).select(
        col("id").alias("sku"), lit(day(1)).alias("stats_date")
    )
    scenarios_df = predict_metrics(
        skus_df, models={"position": LinearModel({"sku": 1000, PRESSURE: 1})}
    )
    assert (
        scenarios_df.where(f"expected_position = sku * 1000 + {PRESSURE}").count()
        == 1500 * 101
    )


def test_mllib_pandas_and_expression_models_can_be_mixed(spark):
    training_df = make_df(spark, *({PRESSURE: p, "label": 90.0 - p} for p in range(5)))
    stages = [
        VectorAssembler(inputCols=[PRESSURE], outputCol="features"),
        LinearRegression(),
    ]
    models = {
        "position": Pipeline(stages=stages).fit(training_df),
        "impressions": lambda scenario: scenario["impressions_yesterday"]
        - scenario["expected_position"],
        "cr1": LinearModel({"expected_impressions": 0.0001}),
        "cr2": lambda scenario: scenario["expected_cr1"] * 2,
    }
    forecasts = values(
        predict_metrics(make_df(spark, FEATURES), [10, 40], models), *FORECASTS[:4]
    )
    np.testing.assert_allclose(
        forecasts, [(50, 950, 0.095, 0.19), (80, 920, 0.092, 0.184)], rtol=1e-6
    )


def test_unknown_model_target_raises_value_error(spark):
    with pytest.raises(ValueError, match="orders"):
        predict_metrics(make_df(spark, FEATURES), models={"orders": LinearModel({})})
