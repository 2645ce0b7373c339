"""Tests that the partition count for per-SKU processing scales with input size."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from adgauge.operators import skew
from adgauge.plans.history import history_features
from adgauge.plans.mart import read_daily_metrics
from tests.rows import values, write_tables


def test_partition_size_stays_bounded_as_funnel_grows(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MOST_BYTES_PER_TASK", 4000)

    def count_rows_per_partition(num_skus):
        rows_by_table = {
            "sales_funnel": [{"sku": sku} for sku in range(num_skus)],
            "unit_costs": [{}],
            "products": [{}],
        }
        features_df = history_features(
            read_daily_metrics(
                spark, write_tables(tmp_path / str(num_skus), **rows_by_table)
            )
        )
        result_rows = values(
            features_df.withColumn("task", spark_partition_id()),
            "task",
            "offer_id",
            "unit_cost_price",
        )
        assert len(result_rows) == num_skus and [
            row[1:] for row in result_rows if row[1]
        ] == [("X", 100)]
        return Counter(row[0] for row in result_rows).values()

    assert max(count_rows_per_partition(12_000)) < 2 * max(
        count_rows_per_partition(3000)
    )


def test_task_count_is_none_when_source_size_is_unknown(spark):
    assert (
        skew.estimate_task_count(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "sku bigint")
        )
        is None
    )
