"""Lake jobs: a simplified fare pipeline stored entirely in Parquet folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tripstrata.functions.payloads import parse_fares
from tripstrata.operators.joins import lookup_join
from tripstrata.schemas import (
    DOUBLE,
    INT,
    LAKE_BRONZE,
    LAKE_SILVER,
    LONG,
    STRING,
    TIME,
    table_schema,
)
from tripstrata.scratch import materialize, materialize_with_metric
from tripstrata.sources.arrivals import read_parquet_stream
from tripstrata.sources.swaps import SwapManager
from tripstrata.sources.tables import ParquetTable, Table
from tripstrata.streaming.sinks import StreamRun

PARSED_FARES_SCHEMA = table_schema(trip_id=INT, fare=DOUBLE, kafka_timestamp=TIME)
LATEST_FARES_SCHEMA = table_schema(LAKE_SILVER, action=STRING)
FARE_SUMMARIES_SCHEMA = table_schema(
    run_id=INT, total_trips=LONG, total_fare=DOUBLE, avg_fare=DOUBLE
)


def transform_fares(
    spark: SparkSession, bronze_folder: str, silver_folder: str
) -> None:
    """Parse unprocessed bronze files and append the messages that have a trip id to silver.

    The job runs as a stream that stops once it has caught up. Spark checkpoints the processed
    files, so runs are incremental and idempotent.
    """
    fares = parse_fares(read_parquet_stream(spark, bronze_folder, LAKE_BRONZE))
    StreamRun(f"{silver_folder}/_progress").into_folder(
        fares, silver_folder
    ).awaitTermination()


def summarize_fares(
    spark: SparkSession, silver_folder: str, gold_folder: str, run_id: int
) -> ParquetTable:
    """Aggregate all silver rows into one summary row and upsert it into gold by `run_id`."""
    SwapManager(spark, silver_folder).finish()
    fares = spark.read.schema(LAKE_SILVER).parquet(silver_folder)
    gold = ParquetTable(spark, gold_folder, FARE_SUMMARIES_SCHEMA, key=["run_id"])
    measures = (lit(run_id), count("*"), F.sum("fare"), avg("fare"))
    gold.upsert(fares.agg(*measures).toDF(*FARE_SUMMARIES_SCHEMA.names))
    return gold


def run_lake(
    spark: SparkSession,
    bronze_folder: str,
    silver_folder: str,
    gold_folder: str,
    run_id: int,
) -> ParquetTable:
    """Write silver and, if that succeeds, summarize it into gold."""
    transform_fares(spark, bronze_folder, silver_folder)
    return summarize_fares(spark, silver_folder, gold_folder, run_id)


def merge_latest_fares(messages: DataFrame, silver: Table) -> None:
    """Merge raw fare messages into a table, keeping only the latest fare for each trip.

    Timestamp ties prefer an incoming message over a stored row, then the higher fare. `action`
    records whether the last merge to write a trip `inserted`, `updated` or `kept` it, and is null
    for rows that were never merged. Messages are deduplicated by trip id first to avoid skew when
    many meters share an id. Only incoming and unmerged trips are compared, and only changed rows
    are written.
    """
    version = struct("kafka_timestamp", "is_new", "fare")
    incoming = parse_fares(messages).withColumn("is_new", lit(True))
    incoming = materialize(
        incoming.groupBy(col("trip_id").cast(LONG).alias("trip_id")).agg(
            F.max(version).alias("new")
        )
    )
    stored = silver.read().withColumn("is_new", lit(False))
    unmerged = stored.filter("action IS NULL")
    merged = stored.filter("action IS NOT NULL")
    affected_ids = (
        incoming.select("trip_id").union(unmerged.select("trip_id")).distinct()
    )
    latest_stored = (
        lookup_join(merged, affected_ids, ["trip_id"], how="left_semi")
        .unionByName(unmerged)
        .groupBy("trip_id")
        .agg(
            F.max(version).alias("old"), bool_or(isnull("action")).alias("is_unmerged")
        )
    )
    new, old = col("new"), col("old")
    action = when(old.isNull(), "inserted").when(new > old, "updated").otherwise("kept")
    is_changed = (new > old) & (new.dropFields("is_new") != old.dropFields("is_new"))
    changes, change_count = materialize_with_metric(
        incoming.join(latest_stored, "trip_id", "full")
        .filter(old.isNull() | col("is_unmerged") | is_changed)
        .select("trip_id", greatest(new, old).alias("latest"), action.alias("action"))
        .select("trip_id", "latest.fare", "latest.kafka_timestamp", "action"),
        count("*"),
    )
    if change_count:
        # Sort by trip id to cluster recent trips, which later merges update, in a few files.
        silver.exchange(changes.select("trip_id"), changes.orderBy("trip_id"))
