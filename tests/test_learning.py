"""Tests for trained models on held-out days and for estimators against dense NumPy references."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from adgauge.definitions import build_sql_definition
from adgauge.learning import forecaster, queries, selection
from adgauge.learning.forecaster import Forecaster
from adgauge.learning.lift import estimate_seasonally_adjusted_lift
from adgauge.learning.segments import CLUSTER_FEATURES, cluster_skus
from adgauge.plans import mart
from adgauge.plans.scenarios import ACTUALS, FORECASTS, TARGETS
from tests.compare import assert_same_rows, run_sql
from tests.rows import day, sources, table, values


def make_examples(daily_df):
    return forecaster.examples(forecaster.build_daily_features(daily_df))


def make_daily_metrics(spark, **rows):
    return mart.daily_metrics(mart.Extracts.of(sources(spark, **rows)))


@pytest.mark.parametrize(
    ("target", "share"),
    [("position", 0.95), ("impressions", 0.95), ("cr1", 0.97), ("cr2", 0.9)],
)
def test_model_beats_previous_day_baseline_on_held_out_days(
    spark, data_dir, target, share
):
    predictions_df = getattr(queries, f"learn_{target}")(spark, data_dir)
    holdout_sql = f"""
        WITH days AS ({build_sql_definition("daily_metrics")})
        SELECT customer_key, sku, d.stats_date,
               d.{ACTUALS[target]}::DOUBLE AS actual, e.{ACTUALS[target]}::DOUBLE AS baseline
        FROM days d JOIN days e USING (customer_key, sku)
        WHERE e.stats_date = d.stats_date - 1 AND d.stats_date > (SELECT max(stats_date) - 14 FROM days)"""
    assert_same_rows(predictions_df.drop("predicted"), run_sql(data_dir, holdout_sql))
    pdf = predictions_df.toPandas()
    assert len(pdf) > 1000 and np.isfinite(pdf.predicted).all()
    assert (pdf.predicted - pdf.actual).abs().mean() <= share * (
        pdf.baseline - pdf.actual
    ).abs().mean()


def test_no_target_leakage_in_training_or_scoring(spark, awkward_dir, tmp_path):
    daily_df = mart.read_daily_metrics(spark, awkward_dir)
    is_last_day = col("stats_date") == daily_df.select(F.max("stats_date")).first()[0]
    perturbed_df = daily_df.withColumns(
        {name: when(is_last_day, 1).otherwise(col(name)) for name in ACTUALS.values()}
    )
    predictions = []
    for input_df in (daily_df, perturbed_df):
        examples_df = make_examples(input_df)
        forecaster.train(examples_df, tmp_path)
        models = [Forecaster.load(spark, tmp_path, target) for target in TARGETS]
        predictions.append(
            [
                forecaster.holdout_predictions(examples_df, model).drop("actual")
                for model in models
            ]
        )
    for original_predictions_df, perturbed_predictions_df in zip(
        *predictions, strict=True
    ):
        assert_same_rows(original_predictions_df, perturbed_predictions_df)


def test_model_falls_back_to_previous_day_without_training_data(spark, tmp_path):
    funnel_rows = [
        {"date_period": day(n), "position_category": 10 * n} for n in (1, 2, 3, 14)
    ]
    examples_df = make_examples(make_daily_metrics(spark, sales_funnel=funnel_rows))
    forecaster.train(examples_df, tmp_path)
    predictions_df = forecaster.holdout_predictions(
        examples_df, Forecaster.load(spark, tmp_path, "position")
    )
    assert values(predictions_df, "actual", "baseline", "predicted") == [
        (20, 10, 10),
        (30, 20, 20),
    ]


def test_selects_best_model_per_seller(spark):
    position_fns = {
        "drifting": lambda n: 500 * n,
        "steady": lambda n: 100 + 30 * (-1) ** n,
    }
    funnel_rows = [
        {
            "customer_key": seller,
            "date_period": day(n),
            "position_category": position_fn(n),
        }
        for seller, position_fn in position_fns.items()
        for n in range(1, 61)
    ]
    examples_df = selection.with_folds(
        make_examples(make_daily_metrics(spark, sales_funnel=funnel_rows)),
        folds=3,
        fold_days=7,
    )
    errors_df = selection.validation_errors(
        examples_df, selection.fit_candidates(examples_df, 3)
    ).where("target = 'position'")
    baseline_errors = values(
        errors_df.where("customer_key = 'steady' AND setting LIKE '%day%'"),
        "setting",
        "mae",
    )
    assert dict(baseline_errors) == pytest.approx(
        {"1 day": 60, "5 days": 36, "30 days": 30}
    )
    drifting, steady = (
        selection.select_models(examples_df)
        .where("target = 'position'")
        .orderBy("customer_key")
        .collect()
    )
    assert (drifting.family, drifting.mae, drifting.validation_rows) == (
        "day_before",
        500,
        21,
    )
    assert steady.family != "day_before" and steady.mae <= 30 < steady.baseline_mae


def test_fold_error_matches_model_trained_only_on_earlier_days(
    spark, awkward_dir, tmp_path
):
    examples_df = selection.with_folds(
        make_examples(mart.read_daily_metrics(spark, awkward_dir)),
        folds=1,
        fold_days=14,
    )
    errors_df = selection.validation_errors(
        examples_df, selection.fit_candidates(examples_df, 1)
    )
    regression_errors_df = errors_df.where(
        "target = 'cr1' AND family = 'full_regression' AND setting = 'penalty 0.0001'"
    )
    forecaster.train(examples_df, tmp_path)
    holdout_df = forecaster.holdout_predictions(
        examples_df, Forecaster.load(spark, tmp_path, "cr1")
    )
    expected_df = holdout_df.groupBy("customer_key").agg(
        expr("avg(abs(predicted - actual)) AS mae")
    )
    assert_same_rows(regression_errors_df.select("customer_key", "mae"), expected_df)


def test_selected_models_beat_previous_day_baseline_overall(spark, data_dir):
    selected = queries.select_forecast_models(spark, data_dir).toPandas()
    assert (
        not selected.duplicated(["customer_key", "target"]).any()
        and (selected.mae <= selected.baseline_mae).all()
    )
    total_errors = (
        selected[["mae", "baseline_mae"]]
        .mul(selected.validation_rows, axis=0)
        .groupby(selected.target)
        .sum()
    )
    assert (
        len(total_errors) == 4
        and (total_errors.mae < 0.9 * total_errors.baseline_mae).all()
    )


def test_lift_matches_ols_with_sku_and_day_fixed_effects(spark, any_dir):
    selling_days = (
        run_sql(any_dir, build_sql_definition("selling_days_with_pressure"))
        .to_pandas()
        .query("hits_view_search > 0")
    )
    fitted = queries.ad_lift_net_of_season(spark, any_dir).toPandas()
    merged = selling_days.merge(
        fitted, on=["customer_key", "sku", "stats_date", "pressure"]
    )
    assert len(merged) == len(selling_days) == len(fitted)
    sku_indices = merged.groupby(["customer_key", "sku"]).ngroup()
    design_matrix = np.column_stack(
        [
            merged.pressure,
            pd.get_dummies(sku_indices),
            pd.get_dummies(merged.stats_date),
        ]
    ).astype(float)
    coefficients = np.linalg.lstsq(design_matrix, np.log(merged.hits_view_search))[0]
    np.testing.assert_allclose(merged.lift, coefficients[0], rtol=1e-9)
    np.testing.assert_allclose(
        merged.fitted_impressions, np.exp(design_matrix @ coefficients), rtol=1e-9
    )


@pytest.mark.parametrize("pressure", [lambda sku, n: 0, lambda sku, n: 7 * sku + 3 * n])
def test_lift_is_null_when_pressure_is_collinear_with_fixed_effects(spark, pressure):
    # The last SKU has no dates in common with the others.
    sku_days = [(sku, n) for sku in (1, 2, 3) for n in range(sku, 6)] + [
        (4, 20),
        (4, 21),
    ]
    funnel_rows = [
        {"sku": sku, "date_period": day(n), "hits_view_search": sku * n * 10}
        for sku, n in sku_days
    ]
    ad_rows = [
        {"models_sku": sku, "date_period": day(n), "expences": pressure(sku, n)}
        for sku, n in sku_days
    ]
    rows = estimate_seasonally_adjusted_lift(
        table(spark, "sales_funnel", *funnel_rows), table(spark, "ad_stats", *ad_rows)
    ).collect()
    assert len(rows) == len(sku_days)
    for row in rows:
        day_number = (row.stats_date - day(0)) / timedelta(days=1)
        assert row.lift is None and math.isclose(
            row.fitted_impressions, row.sku * day_number * 10
        )


def test_clusters_are_compact_and_skus_are_near_their_centroid(spark, any_dir):
    segments_df = queries.sku_segments(spark, any_dir)
    profiles_sql = f"""
        SELECT customer_key, sku, avg(cr1) AS mean_cr1, avg(cr2) AS mean_cr2,
               avg(advertising_pressure_today) AS mean_pressure,
               ln(greatest(1, avg(search_and_catalog_position))) AS log_position
        FROM ({build_sql_definition("daily_metrics")}) GROUP BY ALL"""
    assert_same_rows(segments_df.drop("segment"), run_sql(any_dir, profiles_sql))
    pdf = segments_df.toPandas()
    points = (pdf[CLUSTER_FEATURES] - pdf[CLUSTER_FEATURES].mean()) / pdf[
        CLUSTER_FEATURES
    ].std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.6 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("positions", "segments"), [([], 0), ([5, 5, 5], 1), ([5, 5, 900], 2)]
)
def test_handles_fewer_distinct_sku_profiles_than_clusters(spark, positions, segments):
    daily_df = make_daily_metrics(
        spark,
        sales_funnel=[
            {"sku": sku, "position_category": p} for sku, p in enumerate(positions)
        ],
    )
    assert len(set(values(cluster_skus(daily_df), "segment"))) == segments
