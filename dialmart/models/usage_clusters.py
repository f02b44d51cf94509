"""Segment customers by network usage with k-means.

MLlib's k-means uses random initial centroids that depend on partitioning and can't be supplied.
Segments must be reproducible across runs, so this implementation initializes clusters from each
customer's largest usage share. Later iterations can only improve on that assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_staged_records

SHARES = ("voice_share", "sms_share", "data_share", "roaming_share")

# K-means has converged once another iteration would reassign at most this fraction of customers.
CONVERGENCE_THRESHOLD = 0.005

Centroid = Sequence[float]


def usage_shares(records: DataFrame) -> DataFrame:
    """Compute the shares of each customer's records that are voice, SMS, data and roaming."""
    conditions = [
        *(F.col("call_type") == call_type for call_type in ("Voice", "Sms", "Data")),
        F.col("roaming"),
    ]
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARES, conditions)
    ]
    return (
        records.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*shares)
    )


def usage_clusters(records: DataFrame) -> DataFrame:
    """Return each customer's usage shares and ``cluster_id`` (0 to 3).

    Iterates until convergence, which is guaranteed because every iteration reduces the
    within-cluster sum of squares. Each iteration is one small aggregation.
    """
    customers_df = checkpoint(usage_shares(records))
    cluster_id = _argmin(F.array(*(-F.col(name) for name in SHARES)))
    centroids, _ = _update_centroids(customers_df, cluster_id, cluster_id)
    while centroids:
        extra_centroids = (
            _find_farthest_point(customers_df, centroids)
            if len(centroids) < len(SHARES)
            else []
        )
        new_cluster_id = _argmin(_squared_distances([*centroids, *extra_centroids]))
        centroids, reassigned_fraction = _update_centroids(
            customers_df, cluster_id, new_cluster_id
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and not extra_centroids:
            break
        cluster_id = new_cluster_id
    return customers_df.withColumn("cluster_id", cluster_id)


def _update_centroids(
    customers_df: DataFrame, old_cluster_id: Column, new_cluster_id: Column
) -> tuple[list[Centroid], float]:
    """Return the centroids of the new clusters and the fraction of customers reassigned."""
    clusters = (
        customers_df.withColumns({"before": old_cluster_id, "after": new_cluster_id})
        .groupBy("after")
        .agg(
            F.array(*map(F.avg, SHARES)).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(F.col("before") != F.col("after")).alias("moved"),
        )
        .collect()
    )
    reassigned_count, total_count = (
        sum(cluster[name] for cluster in clusters) for name in ("moved", "size")
    )
    return [cluster.centre for cluster in sorted(clusters)], reassigned_count / max(
        total_count, 1
    )


def _find_farthest_point(
    customers_df: DataFrame, centroids: Sequence[Centroid]
) -> list[Centroid]:
    """Return the point farthest from its nearest centroid, if any, to seed an empty cluster."""
    candidates_df = (
        customers_df.select(
            F.array_min(_squared_distances(centroids)).alias("distance"), *SHARES
        )
        .where(F.col("distance") > 1e-20)
        .orderBy(F.desc("distance"), *SHARES)
    )
    return [customer[1:] for customer in candidates_df.take(1)]


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    """Return a customer's squared Euclidean distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {mean!r}D, 2)" for name, mean in zip(SHARES, centroid)
        )
        for centroid in centroids
    )
    return F.array(*map(F.expr, distance_exprs))


def _argmin(values: Column) -> Column:
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def customer_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by network usage."""
    return usage_clusters(read_staged_records(spark, data_dir))
