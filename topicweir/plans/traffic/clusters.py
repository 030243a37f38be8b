"""Cluster sources with similar traffic so they can share reader settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from topicweir.functions.records import SOURCE_COLUMNS
from topicweir.functions.time import SECOND, time_to_bucket
from topicweir.operators.counting import count_with_bytes
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint

FEATURES = ("log_records", "log_size", "log_burst")
N_CLUSTERS = 5

_SEED = 7
_SOURCES_PER_TASK = 100_000


def build_traffic_features(records: DataFrame) -> DataFrame:
    """Compute each source's log-scaled volume, mean record size and records per active second."""
    bucketed = records.withColumn("second", time_to_bucket("appended_at", SECOND))
    n_records = F.sum("n_records")
    return (
        count_with_bytes(bucketed, [*SOURCE_COLUMNS, "second"])
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            log(n_records).alias("log_records"),
            log(1 + F.sum("n_bytes") / n_records).alias("log_size"),
            log(n_records / count("*")).alias("log_burst"),
        )
    )


def cluster_sources(
    sources: DataFrame,
    feature_columns: Sequence[str] = FEATURES,
    n_clusters: int = N_CLUSTERS,
) -> DataFrame:
    """Add ``cluster_no`` using k-means on the standardised features. Results are deterministic."""
    sources = checkpoint(sources)
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in feature_columns]
    n_sources, *feature_stats = sources.agg(count("*"), *stat_exprs).first()
    if n_sources == 0:
        return sources.withColumn("cluster_no", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_columns, feature_stats)
    ]
    # Seeded initialisation depends on partitioning and row order, so derive both from the data only.
    training_data = (
        sources.repartition(n_sources // _SOURCES_PER_TASK + 2, *SOURCE_COLUMNS)
        .sortWithinPartitions(*SOURCE_COLUMNS)
        .withColumn("features", array_to_vector(array(*standardised)))
    )
    kmeans = KMeans(
        k=n_clusters, seed=_SEED, maxIter=50, tol=0.01, predictionCol="cluster_no"
    )
    return kmeans.fit(training_data).transform(training_data).drop("features")


def source_traffic_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster sources by volume, record size and burstiness."""
    features = build_traffic_features(Archive(spark, data_dir).records())
    return cluster_sources(features, n_clusters=n_clusters)
