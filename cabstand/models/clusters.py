"""K-means clustering of zones by their daily demand profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.analytics.demand import filter_valid_pickups
from cabstand.models.store import ModelStore
from cabstand.operators.concurrency import map_concurrently
from cabstand.operators.joins import broadcast_if_small
from cabstand.schemas import PICKUP
from cabstand.sources.filesystem import materialize

NUM_CLUSTERS = 4
MIN_PICKUPS = 30
NUM_RESTARTS = 4
PROFILES_PER_TASK = 100_000
HOURS = range(24)


def build_daily_profiles(trips: DataFrame, min_pickups: int = MIN_PICKUPS) -> DataFrame:
    """Return `trip_count` and a `profile` of 24 hourly shares for each zone with enough pickups."""
    hourly = (
        filter_valid_pickups(trips)
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
    )
    shares = [
        F.expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in HOURS
    ]
    return (
        hourly.groupBy("pulocationid")
        .agg(F.sum("count").alias("trip_count"), F.array(shares).alias("profile"))
        .filter(F.col("trip_count") >= min_pickups)
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(F.col("profile")))


def _fit_best_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Return the k-means restart with the fewest empty clusters, breaking ties by training cost."""

    def fit(restart: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            initMode="random",
            weightCol="count",
            predictionCol="cluster_id",
        )
        return kmeans.setSeed(seed * NUM_RESTARTS + restart).fit(_with_features(points))

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_non_empty, round(model.summary.trainingCost, 9)

    return min(
        map_concurrently(points.sparkSession, fit, range(NUM_RESTARTS)),
        key=selection_key,
    )


def cluster_zones(
    trips: DataFrame, store: ModelStore, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each zone's `cluster_id` and `distance` to its centroid, and save the centroids."""
    zones = materialize(build_daily_profiles(trips))
    points = zones.groupBy("profile").count()
    num_points = points.count()
    if num_points > 1:
        # Initial centroids are sampled by position. Deduplicating the profiles keeps them distinct,
        # and deterministic partitioning and sorting makes them reproducible across runs.
        points = points.repartition(1 + num_points // PROFILES_PER_TASK, "profile")
        model = _fit_best_kmeans(
            points.sortWithinPartitions("profile"), min(num_clusters, num_points), seed
        )
        assignments = model.transform(_with_features(zones))
    else:
        assignments = zones.withColumn("cluster_id", F.lit(0))
    mean_profile = F.array([F.avg(F.col("profile")[hour]) for hour in HOURS]).alias(
        "mean_profile"
    )
    zone_count = F.count("*").alias("zone_count")
    centroids = store.parameters.replace(
        assignments.groupBy("cluster_id").agg(zone_count, mean_profile)
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroids = assignments.join(broadcast_if_small(centroids), "cluster_id")
    return with_centroids.select(
        "pulocationid", "trip_count", "cluster_id", distance.alias("distance")
    )
