"""Cluster EC2 instances by daily CPU profile, such as idle, steady, office hours or nightly."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import utc_hour
from fleetgauge.operators.samples import deduplicate_non_null_samples, is_ec2_cpu
from fleetgauge.runtime import materialize
from fleetgauge.sources.tables import Tables

HOURS_PER_DAY = 24

# Convergence tolerance: the maximum fraction of profiles closer to another centroid than their own.
MAX_MISPLACED = 0.005
_MAX_PASSES = 100

Centroids = list[list[float]]


def build_daily_profiles(samples: DataFrame) -> DataFrame:
    """Build a ``profile`` of 24 hourly mean loads for each instance with samples in every hour."""
    hour = utc_hour("ts").alias("hour")
    hourly_df = (
        deduplicate_non_null_samples(samples.filter(is_ec2_cpu()), "resource_id", hour)
        .groupBy("resource_id", "hour")
        .agg(F.avg("value").alias("load"))
    )
    profiles_df = hourly_df.groupBy("resource_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "load")))["load"].alias("profile"),
        F.avg("load").alias("profile_mean"),
    )
    return profiles_df.filter(F.size("profile") == HOURS_PER_DAY)


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", centroid, lambda load, mean: (load - mean) * (load - mean)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``distance`` and index (``number``) of the centroid nearest to the profile."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _euclidean_distance(centroid).alias("distance"), index.alias("number")
        )

    return F.array_min(F.transform(F.lit(centroids), build_candidate))


def _compute_cluster_means(profiles_df: DataFrame, centroids: Centroids) -> Centroids:
    """Return the mean of the profiles nearest to each centroid, omitting empty clusters."""
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    cluster_rows = (
        profiles_df.groupBy(_nearest_centroid(centroids)["number"])
        .agg(mean_profile)
        .collect()
    )
    return [centroid for _, centroid in sorted(cluster_rows)]


def _fit_centroids(profiles_df: DataFrame, clusters: int, seed: int) -> Centroids:
    if clusters == 1:
        return [[0.0] * HOURS_PER_DAY]
    features_df = profiles_df.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=clusters, seed=seed, maxIter=_MAX_PASSES).fit(features_df)
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)


def cluster_profiles(profiles_df: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add each profile's ``cluster`` and its ``distance`` from that cluster's mean.

    K-means may stop early or leave a cluster empty, so its result is refined: an empty cluster is
    reseeded with the profile farthest from any centroid, and centroids are updated to convergence.
    """
    clusters = profiles_df.select("profile").distinct().limit(clusters).count()
    if clusters == 0:
        return profiles_df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    centroids = _fit_centroids(profiles_df, clusters, seed)
    for _ in range(_MAX_PASSES):
        prev_centroids = centroids
        centroids = _compute_cluster_means(profiles_df, centroids)
        if len(centroids) < clusters:
            centroids.append(
                profiles_df.agg(
                    F.max_by("profile", _nearest_centroid(centroids)["distance"])
                ).first()[0]
            )
            continue
        is_reassigned = (
            _nearest_centroid(prev_centroids)["number"]
            != _nearest_centroid(centroids)["number"]
        )
        if (
            profiles_df.agg(F.avg(is_reassigned.cast("int"))).first()[0]
            <= MAX_MISPLACED
        ):
            break
    else:
        raise RuntimeError(f"the clusters have not settled after {_MAX_PASSES} passes")
    assigned_df = profiles_df.withColumn(
        "cluster", _nearest_centroid(prev_centroids)["number"]
    )
    return assigned_df.withColumn(
        "distance", _euclidean_distance(F.get(F.lit(centroids), "cluster"))
    )


def workload_shape_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster EC2 instances by mean daily CPU profile, numbering clusters from the lowest load."""
    profiles_df = materialize(
        build_daily_profiles(Tables(spark, data_dir).cloud_samples)
    )
    return cluster_profiles(profiles_df, clusters, seed).drop("profile")
