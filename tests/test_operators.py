"""Test the generic operators against brute-force results on skewed data."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    sort_array,
    spark_partition_id,
)

from adgauge.operators import skew
from adgauge.operators.components import connected_components
from adgauge.operators.ordered import collapse_runs, with_running_totals
from adgauge.operators.regression import compute_moment_matrices, fit_ridge
from adgauge.operators.timeseries import as_of_join
from adgauge.session import create_local_df
from adgauge.sources.files import materialize
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan
from tests.rows import day, values


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so that keys span multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def lopsided():
    rng = Random(1)
    keys = ["hot"] * 7 + ["a", "b", "z"]
    return sorted(
        (rng.choice(keys), ts, rng.choice([1] * 12 + [2, -3])) for ts in range(400)
    )


def test_running_totals_accumulate_across_partitions(spark, many_partitions, lopsided):
    df = create_local_df(spark, lopsided, "key string, moment int, amount int")
    totals_df = with_running_totals(
        df, ["key"], [desc("moment")], {"sum": col("amount")}
    )
    expected = []
    for key, group in groupby(reversed(lopsided), lambda row: row[0]):
        _, timestamps, amounts = zip(*group, strict=True)
        expected += [
            (key, *pair, sum(amounts))
            for pair in zip(timestamps, accumulate(amounts), strict=True)
        ]
    assert values(totals_df, "key", "moment", "running_sum", "total_sum") == sorted(
        expected
    )


@pytest.mark.parametrize("steady_until", [0, 300, 400])
def test_collapse_runs_merges_runs_across_partitions(
    spark, many_partitions, lopsided, steady_until
):
    rows = [(key, ts, 1 if ts < steady_until else price) for key, ts, price in lopsided]
    periods_df = collapse_runs(
        create_local_df(spark, rows, "key string, at int, price int"),
        ["key"],
        "at",
        "price",
    )
    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        previous_prices = [None] + [run[0][2] for run in runs[:-1]]
        for run, end_time, previous_price in zip(
            runs, end_times, previous_prices, strict=True
        ):
            expected.append(
                (key, run[0][1], end_time, run[0][2], previous_price, len(run))
            )
    assert values(periods_df, *periods_df.columns) == expected


def test_group_aggregates_distribute_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 0 WHEN id < 3990 THEN id END AS key"
    )
    result_df = skew.with_group_aggregates(
        df, ["key"], {"size": count("*")}, spread_by="id"
    )
    assert values(result_df.groupBy("size").count(), "size", "count") == [
        (None, 10),
        (1, 990),
        (3000, 3000),
    ]
    counts_df = (
        result_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("size").alias("n"))
    )
    assert max(values(counts_df, "n")) < 1500


def test_skewed_left_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(12).selectExpr("id % 4 AS key", "id AS day")
    right_df = spark.range(30_002).selectExpr(
        "if(id < 30000, 0, 1) AS key", "id AS offer"
    )
    joined_df = skew.skewed_left_join(left_df, right_df, ["key"], spread_by="offer")
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 30_000
    )


def test_broadcast_if_small_respects_size_limit(spark, many_partitions, monkeypatch):
    lookup_df = materialize(spark.range(100), "lookup")
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(9).join(skew.broadcast_if_small(lookup_df), "id")
    )
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(
        spark.range(9).join(skew.broadcast_if_small(lookup_df), "id")
    )


def test_as_of_join_matches_latest_change_on_or_before_date(spark):
    days = create_local_df(
        spark, [(1, day(n)) for n in (1, 2, 4, 9)] + [(2, day(9))], "key int, day date"
    )
    changes = create_local_df(
        spark,
        [(1, day(2), 10), (1, day(5), None), (1, day(10), 30)],
        "key int, day date, v int",
    )
    joined_df = as_of_join(days, changes, ["key"], "day")
    assert [row[2] for row in values(joined_df, "key", "day", "v")] == [
        None,
        10,
        10,
        None,
        None,
    ]


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_handles_chains_stars_and_separate_graphs(
    spark, edges_per_task
):
    chain = Random(2).sample(range(-50, 70), 120)
    edges = [("g", a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [("g", 1000, leaf) for leaf in range(1001, 1040)] * 2
    edges += [("h", 1, 1000), ("h", 2, 3), ("h", 9, 9)]
    labels = connected_components(
        create_local_df(spark, edges, "graph string, a long, b long"),
        "graph",
        edges_per_task,
    )
    components_df = labels.groupBy("graph", "component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(components_df, "graph", "nodes") == [
        ("g", sorted(chain)),
        ("g", list(range(1000, 1040))),
        ("h", [1, 1000]),
        ("h", [2, 3]),
    ]


def test_regression_from_moments_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(3)
    features = np.column_stack([rng.normal(size=(200, 2)) * [1, 50], np.full(200, 0.3)])
    label = features @ [2, -0.1, 0] + 5 + rng.normal(size=200)
    rows = [(1, *row) for row in np.column_stack([features, label]).tolist()]
    df = create_local_df(
        spark, rows, "group int, a double, b double, constant double, label double"
    )
    intercept, weights = fit_ridge(
        compute_moment_matrices(df, ["group"], df.columns[1:])[(1,)], penalty=0
    )
    expected = np.linalg.lstsq(np.column_stack([np.ones(200), features[:, :2]]), label)[
        0
    ]
    assert [intercept, *weights] == pytest.approx([*expected, 0])
