"""K-means clustering of zones by their hourly pickup profile."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import array_sum
from farehouse.sources.scratch import materialize

HOURS = range(24)

# Distances below this are floating-point noise.
CONVERGENCE_TOLERANCE = 1e-12

MAX_ITERATIONS = 500

Centre = list[float]


def build_zone_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Build a ``profile`` of 24 hourly pickup shares for each zone with at least ``min_trips`` trips.

    Ties for ``peak_hour`` go to the earliest hour.
    """
    hourly_counts = F.array(
        *(
            F.sum(F.when(F.col("pickup_hour") == hour, F.col("count")).otherwise(0))
            for hour in HOURS
        )
    )
    return (
        trips.groupBy("pulocationid", "pickup_hour")
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("trips"), hourly_counts.alias("in_hour"))
        .filter(F.col("trips") >= min_trips)
        .select(
            "pulocationid",
            "trips",
            (F.array_position("in_hour", F.array_max("in_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("in_hour", lambda pickups: pickups / F.col("trips")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each zone a ``cluster_id`` (the cluster's lowest zone id) and its ``squared_distance`` to the centroid.

    Lloyd's algorithm is initialised by bucketing zones on peak hour, so the result is deterministic and its cost is
    no higher than that of the initial grouping. MLlib's k-means neither supports this initialisation nor guarantees
    non-empty clusters. An empty cluster is reseeded with the zone farthest from its centroid. Only the centroids are
    collected to the driver.
    """
    profiles = materialize(profiles)
    centroids = _compute_centroids(
        profiles, F.floor(F.col("peak_hour") * num_clusters / len(HOURS))
    )
    for _ in range(MAX_ITERATIONS):
        assigned = _assign_clusters(profiles, centroids)
        if len(centroids) < num_clusters:
            farthest_zone = assigned.orderBy(
                F.desc("squared_distance"), "pulocationid"
            ).first()
            if (
                farthest_zone
                and farthest_zone.squared_distance > CONVERGENCE_TOLERANCE**2
            ):
                centroids.append(farthest_zone.profile)
                continue
        new_centroids = _compute_centroids(assigned, F.col("cluster"))
        if len(new_centroids) == len(centroids) and all(
            distance < CONVERGENCE_TOLERANCE
            for distance in map(math.dist, new_centroids, centroids)
        ):
            break
        centroids = new_centroids
    else:
        raise RuntimeError(
            f"The clusters have not settled after {MAX_ITERATIONS} passes"
        )
    cluster_ids = assigned.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return assigned.join(cluster_ids, "cluster").select(
        "pulocationid", "trips", "peak_hour", "cluster_id", "squared_distance"
    )


def _compute_centroids(profiles: DataFrame, cluster: Column) -> list[Centre]:
    means = profiles.groupBy(cluster).agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS))
    )
    return [centroid for _, centroid in sorted(means.collect())]


def _assign_clusters(profiles: DataFrame, centroids: list[Centre]) -> DataFrame:
    distances = F.transform(
        F.lit(centroids).cast("array<array<double>>"),
        lambda centroid: array_sum(
            F.zip_with("profile", centroid, lambda x, mean: (x - mean) * (x - mean))
        ),
    )
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", distances).withColumns(
        {
            "cluster": F.array_position("distances", min_distance),
            "squared_distance": min_distance,
        }
    )
