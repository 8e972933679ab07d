"""Queries that run the streaming jobs against a snapshot.

Each query replays a full table through its streaming job in micro-batches, stopping and
restarting the job partway through, and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.drills import (
    FailAfterWriteTable,
    stream_log_with_restart,
    stream_table_with_restart,
)
from tripstrata.schemas import (
    FARES_TOPIC,
    LAKE_BRONZE,
    LOG_KEY,
    RIDES_TOPIC,
    TRIP,
    table_schema,
)
from tripstrata.scratch import create_scratch_folder
from tripstrata.snapshot import Snapshot
from tripstrata.sources.layers import Layers, open_parquet_layer
from tripstrata.sources.tables import ParquetTable
from tripstrata.streaming import monitors, trips
from tripstrata.streaming.sinks import StreamRun


def _prepare_stream_run(
    spark: SparkSession, sf_dir: str
) -> tuple[Snapshot, str, StreamRun]:
    """Return the snapshot, an empty output folder and a run with its own checkpoint folder."""
    scratch_folder = create_scratch_folder(spark)
    return (
        Snapshot(spark, sf_dir),
        f"{scratch_folder}/output",
        StreamRun(f"{scratch_folder}/checkpoint"),
    )


def stream_resend_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the trip log and return the deduplicated trips."""
    snapshot, output_folder, run = _prepare_stream_run(spark, sf_dir)
    table = ParquetTable(spark, output_folder, trips.DISTINCT_TRIPS)
    stream_log_with_restart(
        snapshot,
        lambda log: trips.stream_distinct_trips(log.stream(RIDES_TOPIC), table, run),
    )
    return table.read().drop("batch_id")


def stream_quick_refunds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the trip log and return charges refunded within an hour, paired with their refunds."""
    snapshot, output_folder, run = _prepare_stream_run(spark, sf_dir)
    stream_log_with_restart(
        snapshot,
        lambda log: trips.stream_refund_pairs(
            log.stream(RIDES_TOPIC), output_folder, run
        ),
    )
    return spark.read.parquet(output_folder)


def stream_fare_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the lake's fare messages and return each trip's first and current fare."""
    snapshot, output_folder, run = _prepare_stream_run(spark, sf_dir)
    table = trips.open_fare_history_table(spark, output_folder)
    stream_table_with_restart(
        snapshot,
        "lake_bronze",
        lambda messages: trips.stream_fare_history(messages, table, run),
    )
    return table.read()


def stream_zone_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the trip log and return pickups per zone and one-hour sliding window."""
    snapshot, output_folder, run = _prepare_stream_run(spark, sf_dir)
    table = monitors.open_demand_table(spark, output_folder)
    stream_log_with_restart(
        snapshot,
        lambda log: monitors.stream_demand(log.stream(RIDES_TOPIC), table, run),
    )
    return table.read()


def stream_feed_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the full log and return each partition's sessions and the gaps between them."""
    snapshot, output_folder, run = _prepare_stream_run(spark, sf_dir)
    table = monitors.open_activity_table(spark, output_folder)
    stream_table_with_restart(
        snapshot,
        "trip_log",
        lambda records: monitors.stream_feed_activity(records, table, run),
    )
    return monitors.sessionize_feed_activity(table.read())
