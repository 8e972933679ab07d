"""K-means clustering of pickup zones by their hourly pickup distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, element_at, expr, lit, when

from tripstrata.schemas import PICKUP
from tripstrata.scratch import materialize

_HOURS_PER_DAY = 24
_NUM_CLUSTERS = 4
_MIN_TRIPS = 20

Profile = list[float]


def hour_profiles(silver: DataFrame) -> DataFrame:
    """Return `peak_hour` and `profile` (24 hourly trip shares) for each zone with enough trips."""
    hourly_counts = [
        F.sum(when(col("hour") == h, col("count")).otherwise(0))
        for h in range(_HOURS_PER_DAY)
    ]
    return (
        silver.dropna(subset=[PICKUP, "pulocationid"])
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("trips"), array(*hourly_counts).alias("counts"))
        .filter(col("trips") >= _MIN_TRIPS)
        .selectExpr(
            "pulocationid",
            "trips",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / trips) AS profile",
        )
    )


def _squared_distances(centroids: list[Profile]) -> Column:
    """Return the squared Euclidean distance from a row's profile to each centroid."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    return expr(
        f"transform(array({centroids_sql}), centre -> aggregate("
        "zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x))"
    )


def _assign_clusters(zones: DataFrame, centroids: list[Profile]) -> DataFrame:
    """Add the nearest centroid's 1-based index as `cluster`, along with `squared_distance`."""
    return zones.withColumn("distances", _squared_distances(centroids)).selectExpr(
        *zones.columns,
        "array_position(distances, array_min(distances)) AS cluster",
        "array_min(distances) AS squared_distance",
    )


def _compute_centroids(clustered_zones: DataFrame) -> dict[int, Profile]:
    """Return each cluster's mean profile, keyed by its lowest zone id."""
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS_PER_DAY))})"
    )
    clusters = (
        clustered_zones.groupBy("cluster")
        .agg(F.min("pulocationid"), mean_profile)
        .collect()
    )
    return {min_zone_id: centroid for _, min_zone_id, centroid in sorted(clusters)}


def _has_converged(old_centroids: list[Profile], new_centroids: list[Profile]) -> bool:
    deltas = (
        abs(a - b)
        for old, new in zip(old_centroids, new_centroids)
        for a, b in zip(old, new)
    )
    return len(old_centroids) == len(new_centroids) and max(deltas) < 1e-12


def cluster_zones(silver: DataFrame) -> DataFrame:
    """Group zones into four clusters, each identified by its lowest zone id.

    Lloyd's algorithm is initialized by grouping zones by the quarter of the day in which they
    peak, so the final within-cluster sum of squares is no worse than that baseline. It iterates
    until assignments stop changing. Empty clusters are reseeded with the zone farthest from its
    nearest centroid. Only the four centroids are collected to the driver.
    """
    zones = materialize(hour_profiles(silver))
    num_clusters = zones.select("profile").distinct().limit(_NUM_CLUSTERS).count()
    centroids_by_id = _compute_centroids(
        zones.withColumn(
            "cluster", expr(f"peak_hour div {_HOURS_PER_DAY // _NUM_CLUSTERS}")
        )
    )
    while centroids_by_id:
        centroids = list(centroids_by_id.values())
        while len(centroids) < num_clusters:
            farthest_zones = _assign_clusters(zones, centroids).orderBy(
                desc("squared_distance"), "pulocationid"
            )
            centroids.append(farthest_zones.first().profile)
        centroids_by_id = _compute_centroids(_assign_clusters(zones, centroids))
        if _has_converged(centroids, list(centroids_by_id.values())):
            break
    centroids_by_id = centroids_by_id or {0: [0.0] * _HOURS_PER_DAY}
    cluster_id = element_at(
        lit(list(centroids_by_id)), col("cluster").cast("int")
    ).alias("cluster_id")
    return _assign_clusters(zones, list(centroids_by_id.values())).select(
        "pulocationid", "trips", "peak_hour", cluster_id, "squared_distance"
    )
