"""K-means clustering of providers into peer groups by volume, procedure diversity and price."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimwright.functions.statistics import mean, sample_stddev, z_score
from claimwright.storage.scratch import checkpoint
from claimwright.storage.tables import Warehouse

MODEL_NAME = "peer_groups"
FEATURE_COLUMNS = ("total_claims", "unique_procedures", "avg_payment_per_claim")
NUM_CLUSTERS = 8

_POINTS_PER_TASK = 25_000
_SEED = 1


def _standardize_features(log_features: DataFrame, scaling_stats: Row) -> DataFrame:
    """Convert the features to z-scores.

    The result is partitioned and sorted deterministically because k-means initialization depends on row order.
    """
    scaled_columns = [
        F.zeroifnull(
            z_score(
                name,
                F.lit(scaling_stats[f"{name}_mean"]),
                F.lit(scaling_stats[f"{name}_stddev"]),
            )
        ).alias(name)
        for name in FEATURE_COLUMNS
    ]
    num_partitions = max(math.ceil(scaling_stats.provider_count / _POINTS_PER_TASK), 1)
    scaled_features = log_features.select("provider_npi", *scaled_columns)
    return checkpoint(
        scaled_features.repartition(
            num_partitions, "provider_npi"
        ).sortWithinPartitions("provider_npi")
    )


def _assign_clusters(scaled_features: DataFrame, num_clusters: int) -> DataFrame:
    if scaled_features.isEmpty():
        return scaled_features.withColumn("peer_group", F.lit(0))
    vectors = scaled_features.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    kmeans = KMeans(
        k=num_clusters, seed=_SEED, maxIter=100, tol=0.01, predictionCol="peer_group"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def peer_groups(
    provider_totals: DataFrame, warehouse: Warehouse, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster providers and store the scaling statistics, centroids, and assignments with distance to centroid.

    ``provider_totals`` can be the full provider mart or just its totals.
    """
    log_features = checkpoint(
        provider_totals.select(
            "provider_npi", *[F.log1p(name).alias(name) for name in FEATURE_COLUMNS]
        )
    )
    scaling_stats = log_features.agg(
        F.count("*").alias("provider_count"),
        *[mean(name).alias(f"{name}_mean") for name in FEATURE_COLUMNS],
        *[sample_stddev(name).alias(f"{name}_stddev") for name in FEATURE_COLUMNS],
    )
    clustered = _assign_clusters(
        _standardize_features(
            log_features,
            warehouse.store(f"{MODEL_NAME}/scaling", scaling_stats).first(),
        ),
        num_clusters,
    )
    centroids = clustered.groupBy("peer_group").agg(
        F.count("*").alias("group_size"),
        *[mean(name).alias(f"{name}_center") for name in FEATURE_COLUMNS],
    )
    distance = F.sqrt(
        sum(F.expr(f"pow({name} - {name}_center, 2)") for name in FEATURE_COLUMNS)
    )
    # The centroids are safe to broadcast: there is only one row per cluster.
    with_centroids = clustered.join(
        F.broadcast(warehouse.store(f"{MODEL_NAME}/centers", centroids)), "peer_group"
    )
    assignments = with_centroids.select(
        "provider_npi", "peer_group", "group_size", distance.alias("distance")
    )
    return warehouse.store(f"{MODEL_NAME}/assignments", assignments)
