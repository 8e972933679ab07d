"""Streaming jobs that monitor the feed: demand per zone and outages per log partition."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.numbers import is_finite, sum_where
from tripstrata.functions.payloads import parse_trip_records
from tripstrata.functions.times import to_seconds, time_bucket
from tripstrata.schemas import DOUBLE, INT, LONG, PICKUP, STRING, TIME, table_schema
from tripstrata.sources.tables import ChangeLogTable, Table
from tripstrata.streaming.sinks import StreamRun

ZONE_DEMAND = table_schema(
    pulocationid=INT,
    window_start=TIME,
    window_end=TIME,
    pickups=LONG,
    passengers=DOUBLE,
)
FEED_ACTIVITY = table_schema(
    topic=STRING,
    log_partition=INT,
    slot=LONG,
    first_time=TIME,
    last_time=TIME,
    records=LONG,
    min_offset=LONG,
    max_offset=LONG,
)

_SESSION_GAP = timedelta(minutes=30)


def open_demand_table(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Open the output table of `stream_demand` for reading or writing."""
    return ChangeLogTable(spark, folder, ZONE_DEMAND, ["pulocationid", "window_start"])


def open_activity_table(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Open the output table of `stream_feed_activity` for reading or writing."""
    return ChangeLogTable(
        spark, folder, FEED_ACTIVITY, ["topic", "log_partition", "slot"]
    )


def aggregate_zone_demand(records: DataFrame) -> DataFrame:
    """Aggregate pickups and passengers per zone over one-hour windows sliding every 15 minutes."""
    sliding_window = window(PICKUP, "60 minutes", "15 minutes").alias("hour")
    return (
        parse_trip_records(records, (PICKUP, "pulocationid", "passenger_count"))
        .dropna(subset=[PICKUP, "pulocationid"])
        .groupBy("pulocationid", sliding_window)
        .agg(
            count("*").alias("pickups"),
            sum_where(is_finite("passenger_count"), "passenger_count").alias(
                "passengers"
            ),
        )
        .withColumns({"window_start": col("hour.start"), "window_end": col("hour.end")})
        .select(*ZONE_DEMAND.names)
    )


def stream_demand(records: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Upsert demand for the zones and windows updated by each micro-batch."""
    return run.upserting(aggregate_zone_demand(records), table, large_state=True)


def _build_activity_aggregates(
    first_time: str,
    last_time: str,
    record_count: Column,
    min_offset: str,
    max_offset: str,
) -> list[Column]:
    return [
        F.min(first_time).alias("first_time"),
        F.max(last_time).alias("last_time"),
        F.sum(record_count).alias("records"),
        F.min(min_offset).alias("min_offset"),
        F.max(max_offset).alias("max_offset"),
    ]


def aggregate_feed_activity(records: DataFrame) -> DataFrame:
    """Aggregate record counts, time ranges and offsets per log partition and 30-minute bucket.

    Records in the same bucket always belong to the same session, so sessions can be derived from
    these rows. Unlike a session window, this allows partial aggregation before the shuffle, and a
    late record updates only one row.
    """
    bucket = time_bucket(col("log_timestamp"), _SESSION_GAP).alias("slot")
    aggregates = _build_activity_aggregates(
        "log_timestamp", "log_timestamp", lit(1), "log_offset", "log_offset"
    )
    return records.groupBy("topic", "log_partition", bucket).agg(*aggregates)


def stream_feed_activity(
    records: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the 30-minute activity buckets updated by each micro-batch."""
    return run.upserting(aggregate_feed_activity(records), table)


def sessionize_feed_activity(activity: DataFrame) -> DataFrame:
    """Merge activity buckets into sessions, starting a new one after a gap of over 30 minutes."""
    partition_window = Window.partitionBy("topic", "log_partition").orderBy(
        "first_time"
    )
    gap = col("first_time") - lag("last_time").over(partition_window)
    session_gap_seconds = when(gap > _SESSION_GAP, to_seconds(gap))
    aggregates = _build_activity_aggregates(
        "first_time", "last_time", col("records"), "min_offset", "max_offset"
    )
    return (
        activity.withColumn("silence", session_gap_seconds)
        .withColumn("session", count("silence").over(partition_window))
        .groupBy("topic", "log_partition", "session")
        .agg(*aggregates, F.max("silence").alias("silence_seconds"))
        .withColumnsRenamed({"first_time": "session_start", "last_time": "session_end"})
        .drop("session")
    )
