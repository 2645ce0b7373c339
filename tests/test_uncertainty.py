"""Test that partition sizes stay bounded when resampling multiplies the row count."""

from pyspark.sql.functions import lit, spark_partition_id

from adgauge.planning.uncertainty import RESAMPLED_COLUMNS, resample_baselines
from tests.rows import day, values


def test_resampling_keeps_partition_size_bounded_for_many_skus(spark, configure):
    configure("spark.sql.shuffle.partitions", "2")
    columns = {
        "customer_key": lit("A"),
        "stats_date": lit(day(1)),
        **dict.fromkeys(RESAMPLED_COLUMNS, lit(1.0)),
    }
    resampled_df = resample_baselines(
        spark.range(12_000).toDF("sku").withColumns(columns), replicates=100, seed=0
    )
    partition_sizes = values(
        resampled_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 12_000 * 101 and max(partition_sizes) < 120_000
