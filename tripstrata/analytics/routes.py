"""Traffic, fare and travel time reports by route, an ordered (pickup zone, dropoff zone) pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    log2,
    row_number,
    trunc,
    when,
)

from tripstrata.functions.numbers import finite_or_null
from tripstrata.functions.times import (
    filter_dated_trips,
    trip_duration,
    has_typical_duration,
    has_valid_duration,
    to_seconds,
)
from tripstrata.operators.graphs import all_pairs_shortest_paths, page_rank
from tripstrata.operators.joins import lookup_join
from tripstrata.operators.quantiles import values_at_ranks
from tripstrata.schemas import ROUTE_COLUMNS
from tripstrata.scratch import materialize

_PERCENTILES = (50, 90, 99)
_MIN_FARES_PER_ROUTE = 10
_MIN_TRIPS_PER_LEG = 3


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and dropoff zones."""
    return trips.filter(
        col("pulocationid").isNotNull() & col("dolocationid").isNotNull()
    )


def get_busiest_routes(silver: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's top routes by trip count, with their trip share and average fare."""
    average_fare = avg(finite_or_null("fare_amount")).alias("average_fare")
    monthly_routes = (
        filter_dated_trips(filter_trips_with_route(silver))
        .groupBy(trunc("trip_date", "month").alias("month_start"), *ROUTE_COLUMNS)
        .agg(count("*").alias("trips"), average_fare)
    )
    rank_order = (desc("trips"), *ROUTE_COLUMNS)
    # A month's top N routes are also in their pickup zone's top N, so only those need monthly ranks.
    zone_window = Window.partitionBy("month_start", "pulocationid")
    month_window = Window.partitionBy("month_start")
    month_trips = F.sum(when(col("zone_rank") == 1, col("zone_trips"))).over(
        month_window
    )
    return (
        monthly_routes.withColumn("zone_trips", F.sum("trips").over(zone_window))
        .withColumn("zone_rank", row_number().over(zone_window.orderBy(*rank_order)))
        .filter(col("zone_rank") <= top_n)
        .select(
            "month_start",
            row_number().over(month_window.orderBy(*rank_order)).alias("route_rank"),
            *ROUTE_COLUMNS,
            "trips",
            (col("trips") / month_trips).alias("trip_share"),
            "average_fare",
        )
        .filter(col("route_rank") <= top_n)
    )


def compute_duration_percentiles(silver: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip durations per route, with linear interpolation."""
    trips = (
        filter_trips_with_route(silver)
        .filter(has_valid_duration())
        .withColumn("time", to_seconds(trip_duration()))
    )

    def fractional_rank(percent: int) -> Column:
        return (col("n") - 1) * percent / 100 + 1

    def interpolate(percent: int) -> Column:
        low = col(f"low_{percent}")
        high = col(f"high_{percent}")
        return (low + (fractional_rank(percent) % 1) * (high - low)).alias(
            f"p{percent}_seconds"
        )

    ranks = {
        f"low_{percent}": floor(fractional_rank(percent)) for percent in _PERCENTILES
    }
    ranks |= {
        f"high_{percent}": ceil(fractional_rank(percent)) for percent in _PERCENTILES
    }
    bounds = values_at_ranks(
        trips, ROUTE_COLUMNS, "time", floor(col("time") / 10), **ranks
    )
    return bounds.select(
        *ROUTE_COLUMNS, col("n").alias("trips"), *map(interpolate, _PERCENTILES)
    )


def find_fare_outliers(silver: DataFrame) -> DataFrame:
    """Find trips with a fare over three interquartile ranges (IQR) outside the route's quartiles.

    The IQR has a floor of 1, so that small differences on flat-fare routes are not flagged.
    """
    fare, n = col("fare_amount"), col("n")
    fares = (
        filter_trips_with_route(silver)
        .filter(finite_or_null(fare) > 0)
        .select("id", *ROUTE_COLUMNS, fare)
    )
    bucket = floor(log2(fare) * 32)
    ranks = {"q1": ceil(n / 4), "q3": ceil(n * 3 / 4)}
    quartiles = values_at_ranks(fares, ROUTE_COLUMNS, "fare_amount", bucket, **ranks)
    q1, q3 = col("q1"), col("q3")
    margin = 3 * greatest(q3 - q1, lit(1.0))
    direction = when(fare > q3 + margin + 0.005, "high").when(
        fare < q1 - margin - 0.005, "low"
    )
    return (
        lookup_join(
            fares,
            quartiles.filter(n >= _MIN_FARES_PER_ROUTE),
            ROUTE_COLUMNS,
            spread_by="id",
        )
        .select("id", *ROUTE_COLUMNS, fare, q1, q3, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def compute_zone_pagerank(silver: DataFrame) -> DataFrame:
    """Score zones with 20 iterations of PageRank over routes weighted by trip count."""
    edges = (
        filter_trips_with_route(silver)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations=20, damping=0.85).selectExpr(
        "node AS zone_id", "score", "weight_out AS trips_out", "weight_in AS trips_in"
    )


def compute_shortest_travel_times(silver: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting routes by median duration."""
    # In whole seconds a route has at most 10,741 distinct durations, regardless of trip count.
    histogram = (
        silver.filter(
            (col("pulocationid") != col("dolocationid")) & has_typical_duration()
        )
        .groupBy(*ROUTE_COLUMNS, floor(to_seconds(trip_duration())))
        .count()
        .toDF("source", "target", "cost", "trips")
    )
    route_window = Window.partitionBy("source", "target")
    edges = materialize(
        histogram.withColumn("n", F.sum("trips").over(route_window))
        .withColumn("through", F.sum("trips").over(route_window.orderBy("cost")))
        .filter((col("n") >= _MIN_TRIPS_PER_LEG) & (2 * col("through") >= col("n")))
        .groupBy("source", "target")
        .agg(F.min("cost").alias("cost"))
    )
    return (
        all_pairs_shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct"), ["source", "target"], "left")
        .toDF("from_zone", "to_zone", "best_seconds", "direct_seconds")
    )
