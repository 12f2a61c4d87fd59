"""K-means clustering of stations by hourly departure profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, expr, lit, sqrt, zip_with

from keywharf.concurrency import run_in_parallel
from keywharf.operators.filters import drop_null_keys
from keywharf.plans.trips.cleaning import DEPARTURE_COLUMNS, count_trips
from keywharf.workspace import make_unique_path, write_and_read

HOURS = range(24)


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Compute each station's ``trip_count`` and ``profile``, the share of its trips that start in each hour."""
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, trip_count, 0)) / sum(trip_count)" for hour in HOURS
    )
    return (
        count_trips(
            drop_null_keys(trips, DEPARTURE_COLUMNS),
            "start_station_id",
            F.hour("starttime").alias("hour"),
        )
        .groupBy("start_station_id")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            expr(f"array({shares_sql})").alias("profile"),
        )
    )


def _fit_best_kmeans(
    features: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost of several fits, preferring no empty clusters. A single fit can converge on outliers."""

    def fit(seed: int) -> KMeansModel:
        init_mode = "random" if seed else "k-means||"
        return KMeans(
            k=num_clusters, seed=seed, initMode=init_mode, maxIter=100, solver="row"
        ).fit(features)

    models = sorted(
        run_in_parallel(features.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return next(
        (model for model in models if all(model.summary.clusterSizes)), models[0]
    )


def cluster_by_usage(
    trips: DataFrame, num_clusters: int = 3, num_runs: int = 4
) -> DataFrame:
    """Assign each station a ``cluster_id`` and compute its Euclidean distance from the cluster centroid."""
    profiles = write_and_read(
        build_hourly_profiles(trips),
        make_unique_path(trips.sparkSession, "station-profiles"),
    )
    features = profiles.rows.withColumn("features", array_to_vector("profile"))
    if profiles.row_count:
        assignments = (
            _fit_best_kmeans(features, num_clusters, num_runs)
            .setPredictionCol("cluster_id")
            .transform(features)
        )
    else:
        assignments = features.withColumn("cluster_id", lit(0))
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    centroids = assignments.groupBy("cluster_id").agg(
        expr(f"array({means_sql})").alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of stations.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "start_station_id",
        "trip_count",
        "cluster_id",
        distance.alias("centre_distance"),
    )
