"""Skew mitigation: distribute hot keys and small but expensive inputs across tasks."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
SALTS_PER_PARTITION = 4
MATCHES_PER_TASK = 1000
# Measured in Parquet bytes; rows grow to about 20x this size once a task has joined and sorted them.
LEAST_BYTES_PER_TASK = 1024 * 1024
MOST_BYTES_PER_TASK = 8 * 1024 * 1024
# Cap on the size-based task count, unless spark.sql.shuffle.partitions is higher.
MAX_TASKS = 4000
UNKNOWN_SIZE = 2**63 - 1


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a stored table's file size without running a job. Unknown sizes are reported as very large."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table is within ``BROADCAST_LIMIT_BYTES``."""
    return estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it ``is_broadcastable``.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(table) if is_broadcastable(table) else table


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition before a row fan-out, where Spark would otherwise use too few tasks based on input size."""
    return df.repartition(get_shuffle_partitions(df), *columns)


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate a task count that bounds the input per task, or return ``None`` if the source tables' size is unknown.

    AQE coalesces partitions but does not add any, so without this the data per task grows with the input.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if total_bytes >= UNKNOWN_SIZE:
        return None
    tasks_for_parallelism = min(
        total_bytes // LEAST_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    tasks_for_size = min(
        ceil(total_bytes / MOST_BYTES_PER_TASK),
        max(MAX_TASKS, get_shuffle_partitions(df)),
    )
    return max(1, tasks_for_parallelism, tasks_for_size)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column], spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row, as a skew-tolerant alternative to an unordered window.

    Rows are salted by ``spread_by``, which should vary within a group. Aggregates are replicated
    only to the salts that the group uses, which avoids inflating small groups. Rows with a
    null key get null aggregates.
    """
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(n_salts)))
    aggregates = (
        salted.groupBy(*keys)
        .agg(
            collect_set("_salt").alias("_salt"),
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(aggregates, [*keys, "_salt"], "left").select(
        *df.columns, *agg_exprs
    )


def skewed_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join to a skewed ``right``, salting its hot keys by ``spread_by``, which should vary within a key.

    Spark cannot split the right side of a left join, so one task would write all rows of a hot
    key. Such keys are salted into buckets of about ``MATCHES_PER_TASK`` rows and joined separately.
    A small job runs on ``right`` first to check for hot keys.
    """
    keys = list(keys)
    salt_counts = right.groupBy(*keys).agg(
        F.ceil(count("*") / MATCHES_PER_TASK).alias("_parts")
    )
    hot_keys = salt_counts.filter("_parts > 1")
    if hot_keys.isEmpty():
        return left.join(right, keys, "left")
    non_skewed = left.join(hot_keys, keys, "left_anti").join(
        right.join(hot_keys, keys, "left_anti"), keys, "left"
    )
    salted_left = left.join(hot_keys, keys).withColumn(
        "_part", F.expr("explode(sequence(0, _parts - 1))")
    )
    salted_right = right.join(hot_keys, keys).withColumn(
        "_part", pmod(xxhash64(spread_by), "_parts")
    )
    join_keys = [*keys, "_parts", "_part"]
    return non_skewed.unionByName(
        spread(salted_left, *join_keys)
        .join(spread(salted_right, *join_keys), join_keys)
        .drop("_parts", "_part")
    )
