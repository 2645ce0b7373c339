"""Forecast metrics for each candidate pressure, optionally overriding formulas with custom models."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, expr, inline_outer, struct

from adgauge.functions.numeric import clamp_rate, finite_or_null
from adgauge.plans import history, scoring
from adgauge.plans.scenarios import (
    ALL_PRESSURES,
    BASELINE,
    FORECASTS,
    FORMULAS,
    PRESSURE,
    RATE_TARGETS,
    TARGETS,
    Scenario,
    expected_orders,
    pressure_array,
    baseline_inputs,
)

Model = scoring.PandasModel | Transformer | Callable[[Scenario], Column]


def build_pressure_scenarios(
    features: DataFrame, pressures: Iterable[int] = ALL_PRESSURES
) -> DataFrame:
    """Expand each SKU's latest row into one unscored row per pressure. ``slot`` is the pressure's 1-based index."""
    return _explode_grid(_with_grid(history.get_latest_per_sku(features), pressures))


def forecast_scenarios(
    rows: DataFrame,
    pressures: Iterable[int] = ALL_PRESSURES,
    models: Mapping[str, Model] | None = None,
) -> DataFrame:
    """Expand each feature row into one row per candidate pressure and add the five ``FORECASTS``.

    ``models`` overrides the formula for any of the ``TARGETS`` with an object that has a pandas
    ``predict`` method, an MLlib transformer, or a function from a ``Scenario`` to a Column. Models can
    use all input columns, the candidate pressure and earlier forecasts. Predicted rates are clamped
    to [0, 1]; predicted position and impressions are not clamped.
    """
    models = validate_models(models)
    baseline_columns = baseline_inputs(rows)
    frame = _with_grid(rows.withColumns(baseline_columns), pressures)
    # Run formulas in the same runtime as the models, so rows are sent to Python at most once if all models use pandas.
    uses_pandas = any(map(_is_pandas_model, models.values()))
    for in_python, targets in groupby(
        TARGETS, lambda t: _is_pandas_model(models[t]) if t in models else uses_pandas
    ):
        forecast_fn = _forecast_in_python if in_python else _forecast_in_spark
        frame = forecast_fn(frame, {target: models.get(target) for target in targets})
    orders = expected_orders(_zero_filled_scenario())
    return (
        _explode_grid(frame)
        .withColumn("expected_orders", orders)
        .drop(*baseline_columns)
    )


def predict_metrics(
    features: DataFrame,
    pressures: Iterable[int] = ALL_PRESSURES,
    models: Mapping[str, Model] | None = None,
) -> DataFrame:
    """Run ``forecast_scenarios`` on each SKU's latest row of history features."""
    return forecast_scenarios(history.get_latest_per_sku(features), pressures, models)


def validate_models(models: Mapping[str, Model] | None) -> dict[str, Model]:
    """Return the non-None models. Raise on an unknown target instead of silently falling back to the formula."""
    overrides = {
        target: model for target, model in (models or {}).items() if model is not None
    }
    if unknown := sorted(overrides.keys() - set(TARGETS)):
        raise ValueError(
            f"no forecast is named {unknown}; the targets are {list(TARGETS)}"
        )
    return overrides


def _is_pandas_model(model: Model | None) -> bool:
    return hasattr(model, "predict") and not isinstance(model, Transformer)


def _with_grid(rows: DataFrame, pressures: Iterable[int]) -> DataFrame:
    candidates = list(pressures)
    slots = pressure_array(range(1, len(candidates) + 1)).alias("slot")
    rows_with_grid = rows.withColumn(
        "_grid", arrays_zip(slots, pressure_array(candidates).alias(PRESSURE))
    )
    return rows_with_grid if candidates else rows_with_grid.limit(0)


def _explode_grid(frame: DataFrame) -> DataFrame:
    # Use inline_outer: with inline, Spark adds an empty-array check that would evaluate every model twice.
    return (
        frame.select("*", inline_outer("_grid")).drop("_grid")
        if "_grid" in frame.columns
        else frame
    )


def _zero_filled_scenario() -> Scenario:
    """Return the ``Scenario`` used as formula input, with null model forecasts coalesced to 0."""
    return Scenario({name: expr(f"coalesce({name}, 0D)") for name in FORECASTS})


def _forecast_in_spark(
    frame: DataFrame, models: Mapping[str, Model | None]
) -> DataFrame:
    frame = _explode_grid(frame)
    formula_inputs = _zero_filled_scenario()
    for target, model in models.items():
        name = f"expected_{target}"
        if model is None:
            frame = frame.withColumn(name, FORMULAS[target](formula_inputs))
            continue
        if isinstance(model, Transformer):
            frame = scoring.with_prediction(frame, name, model)
        else:
            frame = frame.withColumn(name, model(Scenario()))
        prediction = finite_or_null(col(name).cast("double"))
        frame = frame.withColumn(
            name, clamp_rate(prediction) if target in RATE_TARGETS else prediction
        )
    return frame


def _forecast_in_python(
    frame: DataFrame, models: Mapping[str, scoring.PandasModel | None]
) -> DataFrame:
    if "_grid" not in frame.columns:
        frame = frame.withColumn("_grid", array(struct("slot", PRESSURE))).drop(
            "slot", PRESSURE
        )
    shared_columns = [name for name in frame.columns if name != "_grid"]
    model_input_columns = [
        scoring.get_input_columns(model)
        for model in models.values()
        if model is not None
    ]
    if all(model_input_columns):
        shared_columns = [
            name
            for name in shared_columns
            if any(
                name in names for names in (*model_input_columns, BASELINE, FORECASTS)
            )
        ]
    steps = {
        f"expected_{target}": partial(_forecast_batch, target, model)
        for target, model in models.items()
    }
    return scoring.extend_nested(frame, "_grid", shared_columns, steps)


def _forecast_batch(
    target: str, model: scoring.PandasModel | None, rows: pd.DataFrame
) -> np.ndarray:
    if model is None:
        input_columns = rows.columns.intersection([*BASELINE, PRESSURE, *FORECASTS])
        return FORMULAS[target](
            Scenario({name: rows[name].fillna(0).to_numpy() for name in input_columns})
        )
    predictions = scoring.predict(model, rows)
    return predictions.clip(0, 1) if target in RATE_TARGETS else predictions
