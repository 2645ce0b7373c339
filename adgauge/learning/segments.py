"""Clustering of similar SKUs into segments that can share models and advertising rules."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    when,
)

from adgauge.functions.numeric import clamp_min
from adgauge.functions.statistics import has_variation
from adgauge.keys import SELLER
from adgauge.sources.files import materialize

CLUSTER_FEATURES = ["mean_cr1", "mean_cr2", "mean_pressure", "log_position"]
# K-means converges once no centroid moves more than this many standard deviations.
TOLERANCE = 0.005
MAX_ITERATIONS = 100


def cluster_skus(
    daily_df: DataFrame, max_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each SKU's ``CLUSTER_FEATURES`` and its ``segment``, assigned by k-means on the standardized features."""
    profiles_df = daily_df.groupBy(SELLER, "sku").agg(
        avg("cr1").alias("mean_cr1"),
        avg("cr2").alias("mean_cr2"),
        avg("advertising_pressure_today").alias("mean_pressure"),
        log(clamp_min(1, avg("search_and_catalog_position"))).alias("log_position"),
    )
    profiles_df = materialize(profiles_df, "profiles")
    stats = profiles_df.select(
        *(
            when(has_variation(name), array(avg(name), stddev_pop(name))).alias(name)
            for name in CLUSTER_FEATURES
        )
    ).first()
    standardized = [
        (col(n) - stats[n][0]) / stats[n][1] if stats[n] else lit(0.0)
        for n in CLUSTER_FEATURES
    ]
    features_df = profiles_df.withColumn(
        "features", array_compact(array(*standardized))
    )
    # MLlib fails when there are fewer distinct points than clusters.
    num_clusters = features_df.select("features").distinct().limit(max_clusters).count()
    if num_clusters < 2:
        return profiles_df.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
