"""Entry points that run the business reports against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.analytics import fleet, revenue, routes
from tripstrata.analytics.near_duplicates import find_near_duplicate_groups
from tripstrata.functions.payloads import parse_trip_records
from tripstrata.schemas import RIDES_TOPIC, ROUTE_COLUMNS
from tripstrata.scratch import create_scratch_folder
from tripstrata.snapshot import Snapshot
from tripstrata.sources.tables import ParquetTable


def _read_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Snapshot(spark, sf_dir).read("silver_trips")


def gold_clean_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily metrics from bronze, ignoring duplicate payloads and non-finite values."""
    return revenue.compute_clean_daily_metrics(
        Snapshot(spark, sf_dir).read("bronze_trips")
    )


def gold_period_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the gold metrics by week, month and overall, per vendor and across vendors."""
    return revenue.compute_period_metrics(_read_silver(spark, sf_dir))


def zone_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily trips and revenue per pickup zone, with rolling totals."""
    return revenue.compute_revenue_trend(_read_silver(spark, sf_dir))


def daily_charge_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily charges and refunds separately, by payment type and charge type."""
    return revenue.build_charge_ledger(_read_silver(spark, sf_dir))


def refund_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each refund in silver to the charge it reverses, if any."""
    return revenue.match_refunds(_read_silver(spark, sf_dir))


def top_routes_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's top 20 routes by trip count."""
    return routes.get_busiest_routes(_read_silver(spark, sf_dir))


def route_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip durations per route."""
    return routes.compute_duration_percentiles(_read_silver(spark, sf_dir))


def route_fare_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return routes.find_fare_outliers(_read_silver(spark, sf_dir))


def zone_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score zones by PageRank over pickup-to-dropoff flows."""
    return routes.compute_zone_pagerank(_read_silver(spark, sf_dir))


def zone_travel_time_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute shortest travel times between connected zones, even those with no direct trips."""
    return routes.compute_shortest_travel_times(_read_silver(spark, sf_dir))


def zone_hourly_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the net inflow of cabs by zone, weekday and hour."""
    return fleet.compute_hourly_zone_balance(_read_silver(spark, sf_dir))


def daily_peak_active_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return fleet.compute_peak_concurrent_trips(_read_silver(spark, sf_dir))


def near_duplicate_trip_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group silver rows that record the same ride with slightly different timestamps."""
    return find_near_duplicate_groups(_read_silver(spark, sf_dir))
