"""Aggregate expressions for the six gold table metrics.

Sums and means ignore nulls, return null if there are no values, and return NaN if any value is NaN.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from tripstrata.functions.times import filter_dated_trips
from tripstrata.schemas import PICKUP

# Source trip column for each metric except total_trips, which is a row count.
_MEASURE_BY_METRIC = {
    "total_revenue": "total_amount",
    "average_fare": "fare_amount",
    "average_trip_distance": "trip_distance",
    "average_tip": "tip_amount",
    "total_passengers": "passenger_count",
}
_MEAN_METRICS = ("average_fare", "average_trip_distance", "average_tip")

METRICS = ("total_trips", *_MEASURE_BY_METRIC)
MEASURES = tuple(_MEASURE_BY_METRIC.values())
METRIC_INPUT_COLUMNS = (PICKUP, *MEASURES)
SUBTOTAL_SUMS = tuple(f"{measure}_sum" for measure in MEASURES)
SUBTOTAL_COUNTS = (
    "total_trips",
    *(f"{_MEASURE_BY_METRIC[metric]}_count" for metric in _MEAN_METRICS),
)


def metric_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the metrics for a group of trips."""
    return [count("*").alias("total_trips")] + [
        (avg if metric in _MEAN_METRICS else F.sum)(measure).alias(metric)
        for metric, measure in _MEASURE_BY_METRIC.items()
    ]


def compute_daily_metrics(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the metrics and any extra aggregates by pickup date."""
    return (
        filter_dated_trips(trips)
        .groupBy("trip_date")
        .agg(*metric_aggregates(), *extra_aggs)
    )


def subtotal_aggregates() -> list[Column]:
    """Return partial aggregates (sums and counts), which are additive, unlike means."""
    mean_measures = [_MEASURE_BY_METRIC[metric] for metric in _MEAN_METRICS]
    return [
        count("*").alias("total_trips"),
        *(count(measure).alias(f"{measure}_count") for measure in mean_measures),
        *(F.sum(measure).alias(f"{measure}_sum") for measure in MEASURES),
    ]


def merge_subtotals() -> list[Column]:
    """Return aggregate expressions that merge subtotal rows by summing them."""
    return [F.sum(name).alias(name) for name in (*SUBTOTAL_COUNTS, *SUBTOTAL_SUMS)]


def metrics_from_subtotals() -> list[Column]:
    """Return expressions that derive the final metrics from a subtotal row."""
    columns = [col("total_trips")]
    for metric, measure in _MEASURE_BY_METRIC.items():
        total = col(f"{measure}_sum")
        value = (
            try_divide(total, f"{measure}_count") if metric in _MEAN_METRICS else total
        )
        columns.append(value.alias(metric))
    return columns
