"""Score a DataFrame with a user-supplied pandas or MLlib model."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

Step = Callable[[pd.DataFrame], np.ndarray]

# Maximum batch size, which bounds the memory used by the pandas DataFrame passed to a model.
ROWS_PER_CALL = 20_000


class PandasModel(Protocol):
    """A picklable model that scores rows independently of each other.

    It receives every column unless it declares its inputs in ``feature_names_in_``, as
    scikit-learn estimators do. Dates are passed as ``datetime64``.
    """

    def predict(self, pdf: pd.DataFrame) -> Sequence[float]:
        """Return one prediction per row of ``pdf``."""


@dataclass(frozen=True)
class LinearModel:
    """A linear pandas model with fixed weights. A tuple of column names is an interaction (product) term."""

    weights: Mapping[str | tuple[str, ...], float]
    intercept: float = 0.0

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        """Return the intercept plus the weighted sum of the terms."""
        predictions = np.full(len(pdf), float(self.intercept))
        for term, weight in self.weights.items():
            col_names = [term] if isinstance(term, str) else term
            predictions += weight * np.prod(
                [pdf[name].to_numpy(dtype=float) for name in col_names], axis=0
            )
        return predictions


def predict(model: PandasModel, pdf: pd.DataFrame) -> np.ndarray:
    """Return the model's prediction for each row, replacing non-finite values with NaN."""
    input_cols = get_input_columns(model)
    predictions = np.asarray(
        model.predict(pdf[input_cols] if input_cols else pdf), dtype=float
    ).reshape(len(pdf))
    return np.where(np.isfinite(predictions), predictions, np.nan)


def get_input_columns(model: PandasModel) -> list[str]:
    """Return the model's declared input columns, or an empty list if it accepts all columns."""
    return [str(name) for name in getattr(model, "feature_names_in_", ())]


def extend_nested(
    df: DataFrame, array_col: str, shared_cols: Sequence[str], steps: Mapping[str, Step]
) -> DataFrame:
    """Add one double field per step to every struct in ``array_col``. NaN becomes null.

    Each step receives one row per struct, holding ``shared_cols``, the struct's fields and the results
    of earlier steps. Rows are exploded only inside the Python worker, so wide feature rows are
    serialized once rather than once per struct and step.
    """
    existing_fields = df.schema[array_col].dataType.elementType.fields
    element_type = StructType(
        [*existing_fields, *(StructField(name, DoubleType()) for name in steps)]
    ).toNullable()

    @arrow_udf(ArrayType(element_type))
    def apply_steps(rows: pa.Array) -> pa.Array:
        array_lengths = rows.field(array_col).value_lengths().to_numpy()
        parent_indices = np.repeat(np.arange(len(rows)), array_lengths)
        shared_pdf = (
            pa.RecordBatch.from_struct_array(rows)
            .select(shared_cols)
            .to_pandas(date_as_object=False)
        )
        elements = pa.RecordBatch.from_struct_array(rows.field(array_col).flatten())
        results = {name: np.empty(len(parent_indices)) for name in steps}
        for start in range(0, len(parent_indices), ROWS_PER_CALL):
            batch_slice = slice(start, start + ROWS_PER_CALL)
            batch_pdf = shared_pdf.take(parent_indices[batch_slice])
            batch_pdf.index = pd.RangeIndex(len(batch_pdf))
            batch_pdf[elements.schema.names] = elements[batch_slice].to_pandas()
            for name, step in steps.items():
                batch_pdf[name] = results[name][batch_slice] = step(batch_pdf)
        field_arrays = [
            *elements.columns,
            *(pa.array(values, from_pandas=True) for values in results.values()),
        ]
        offsets = pa.array(np.concatenate([[0], np.cumsum(array_lengths)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(field_arrays, element_type.names)
        )

    return df.withColumn(array_col, apply_steps(struct(array_col, *shared_cols)))


def with_prediction(df: DataFrame, output_col: str, model: Transformer) -> DataFrame:
    """Add an MLlib model's ``prediction`` as ``output_col``, dropping its intermediate columns."""
    return model.transform(df).select(*df.columns, col("prediction").alias(output_col))
