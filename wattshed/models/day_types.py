"""Cluster daily coverage profiles into day types, such as sunny, windy, or dark and calm."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from wattshed.errors import warn_if_max_iterations_reached
from wattshed.functions.statistics import mean_where
from wattshed.sources.folders import checkpoint
from wattshed.sources.store import Store, Table

CENTROIDS = Table("day_type_centres")

N_TYPES = 6
MAX_ITERATIONS = 100

_HOURS = range(24)
# KMeans has converged once no centroid moves further than this, in units of coverage.
_TOLERANCE = 1e-3


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def build_day_profiles(view: DataFrame) -> DataFrame:
    """Compute the 24 hourly coverage means and their average per area and local date.

    Days with no coverage value for one or more hours are dropped.
    """
    profile = array(
        *(mean_where(col("hour") == hour, "coverage_ratio") for hour in _HOURS)
    )
    return (
        view.groupBy("area_id", "date_local")
        .agg(profile.alias("profile"))
        .withColumn("mean_coverage", _array_sum(col("profile")) / len(_HOURS))
        .filter(col("mean_coverage").isNotNull())
    )


def cluster_days(
    store: Store,
    profiles: DataFrame,
    n_types: int = N_TYPES,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each day a `day_type` and its `distance` to that type's centroid.

    Day types are numbered in ascending order of coverage. The centroids and their day counts are
    stored in `CENTROIDS`. Warns if KMeans reaches `max_iterations`.
    """
    days = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    # KMeans fails if it is asked for more clusters than there are distinct points.
    n_types = days.select(xxhash64("profile")).distinct().limit(n_types).count()
    if n_types < 2:
        clustered = days.withColumn("cluster", lit(0))
    else:
        k_means = KMeans(
            k=n_types,
            seed=seed,
            maxIter=max_iterations,
            tol=_TOLERANCE,
            predictionCol="cluster",
        )
        model = k_means.fit(days)
        warn_if_max_iterations_reached("KMeans", model.summary.numIter, max_iterations)
        clustered = model.transform(days)
    centroids = store.publish(CENTROIDS, _compute_centroids(clustered)).select(
        "cluster", "day_type", "centre"
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda value, centroid: (value - centroid) ** 2
    )
    distance = sqrt(_array_sum(squared_diffs)).alias("distance")
    return clustered.join(centroids, "cluster").select(
        "area_id", "date_local", "mean_coverage", "day_type", distance
    )


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    per_cluster = clustered.groupBy("cluster").agg(
        avg("mean_coverage").alias("mean_coverage"),
        count("*").alias("n_days"),
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    sorted_clusters = sort_array(
        collect_list(struct("mean_coverage", "cluster", "n_days", "centre"))
    )
    return (
        per_cluster.agg(sorted_clusters.alias("clusters"))
        .select(posexplode("clusters"))
        .select((col("pos") + 1).alias("day_type"), "col.*")
    )
