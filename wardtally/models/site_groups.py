"""Clustering of sites by hourly arrival profile, so similar sites can share a staffing plan."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from wardtally.functions import arrival
from wardtally.functions.times import hour_of_day
from wardtally.session import materialize

_MAX_KMEANS_RUNS = 20


def cluster_site_profiles(
    archive: DataFrame, num_clusters: int = 3, num_runs: int = 3
) -> DataFrame:
    """Cluster sites with k-means on their share of arrivals in each of the 24 UTC hours.

    ``distance`` is the Euclidean distance from a site's profile to its cluster centroid. There are
    fewer than ``num_clusters`` clusters only if there are fewer distinct profiles. The best of
    ``num_runs`` runs is used.
    """
    profiles = materialize(_build_site_profiles(archive))
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered = profiles.withColumn("cluster_no", lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        clustered = _fit_best_kmeans(points, num_clusters, num_runs).transform(points)
    centroid = array(*(avg(col("profile")[hour]) for hour in range(24)))
    centroids = clustered.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(broadcast(centroids), "cluster_no").select(
        "site", "arrivals", "peak_hour", "cluster_no", distance.alias("distance")
    )


def _build_site_profiles(archive: DataFrame) -> DataFrame:
    counts = array(*(count_if(col("hour") == hour) for hour in range(24)))
    return (
        archive.select(
            arrival.site().alias("site"), hour_of_day("stored_at").alias("hour")
        )
        .groupBy("site")
        .agg(F.count("*").alias("arrivals"), counts.alias("counts"))
        .select(
            "site",
            "arrivals",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("arrivals")).alias("profile"),
        )
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost of ``num_runs`` converged models, skipping any with empty clusters."""
    kmeans = KMeans(k=num_clusters, tol=0, maxIter=300, predictionCol="cluster_no")
    models = []
    for seed in range(max(num_runs, _MAX_KMEANS_RUNS)):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            models.append(model)
        if len(models) == num_runs:
            break
    if not models:
        raise RuntimeError(f"k-means found no {num_clusters} non-empty groups")
    return min(models, key=lambda model: model.summary.trainingCost)
