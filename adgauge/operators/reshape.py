"""Reshape metrics from wide to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, stack


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    value_cols: Sequence[str],
    metrics: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Unpivot each row to one row per metric: its name in ``label_col``, its values as doubles in ``value_cols``."""
    stack_args = (
        expr
        for name, values in metrics.items()
        for expr in (lit(name), *(value.cast("double") for value in values))
    )
    return df.select(
        *id_cols, stack(lit(len(metrics)), *stack_args).alias(label_col, *value_cols)
    )
