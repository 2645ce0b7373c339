"""Order-dependent operations on keys that may be too large for one task.

Rows are range-partitioned into slices of similar size. Each slice is processed independently, so
only one or two rows per key and slice pass through a window over the whole key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from adgauge.sources.files import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and the per-key total ``total_<name>`` for each amount.

    ``order_by`` must have no ties within a key.
    """
    sliced = _with_range_slices(df, keys, order_by)
    key_window = Window.partitionBy(*keys)
    preceding_slices = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    slice_totals = slice_totals.select(
        *keys,
        "_slice",
        *(
            coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                f"running_{name}"
            )
            for name in amounts
        ),
        *(F.sum(name).over(key_window).alias(f"total_{name}") for name in amounts),
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{n}": col(f"running_{n}") + F.sum(value).over(running_window)
        for n, value in amounts.items()
    }
    return (
        sliced.join(slice_totals, [*keys, "_slice"]).withColumns(running).drop("_slice")
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same non-null ``value_col`` into validity periods (SCD Type 2).

    ``df`` must have one row per key and ``time_col``. Each period has ``valid_from``, ``valid_to`` (the
    next period's start), ``previous_<value_col>`` and its number of ``observations``.
    """
    previous_col = f"previous_{value_col}"
    has_changed = ~col(previous_col).eqNullSafe(col(value_col))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = (
        count("*").over(full_slice_window) - row_number().over(slice_window) + 1
    )
    slice_periods = (
        _with_range_slices(df, keys, [time_col])
        .withColumns(
            {previous_col: lag(value_col).over(slice_window), "_left": remaining_rows}
        )
        .filter(has_changed)
        .select(
            *keys,
            col(time_col).alias("valid_from"),
            lead(time_col).over(slice_window).alias("valid_to"),
            value_col,
            previous_col,
            (col("_left") - lead("_left", 1, 0).over(slice_window)).alias(
                "observations"
            ),
        )
    )

    # The first and last period of a slice may continue in an adjacent slice; all others are final.
    is_final = isnotnull(previous_col) & isnotnull("valid_to")
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    boundary_exprs = {
        previous_col: coalesce(previous_col, lag(value_col).over(key_window)),
        "valid_to": coalesce("valid_to", lead("valid_from").over(key_window)),
    }
    merged_periods = (
        slice_periods.filter(~is_final)
        .withColumns(boundary_exprs)
        .withColumn("_period", count_if(has_changed).over(key_window))
        .groupBy(*keys, "_period", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            min_by(previous_col, "valid_from").alias(previous_col),
            F.sum("observations").alias("observations"),
        )
    )
    return slice_periods.filter(is_final).unionByName(merged_periods.drop("_period"))


def _with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the ascending range partition id as ``_slice``. Range bounds are sampled, so the result is materialized."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()), "sliced")
