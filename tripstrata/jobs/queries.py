"""Queries that run the batch jobs on scratch copies of a snapshot and return their output."""

import dataclasses
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when
from tripstrata.drills import TruncatedLog, PlannedStop, FailBeforeCommitTable
from tripstrata.functions.numbers import or_zero
from tripstrata.functions.payloads import parse_payload, parse_trips
from tripstrata.functions.times import time_literal
from tripstrata.jobs import lake
from tripstrata.jobs.bronze import load_bronze
from tripstrata.jobs.files import first_rows, ingest_files
from tripstrata.jobs.gold_totals import (
    DAILY_TOTALS_SCHEMA,
    GOLD_WITH_LINEAGE_SCHEMA,
    apply_increment,
)
from tripstrata.jobs.publish import PUBLISHED_SCHEMA, publish_trips
from tripstrata.jobs.quarantine import QUARANTINE_SCHEMA, split_bronze
from tripstrata.jobs.restatement import (
    restate_from_files,
    open_restatement_tables,
    source_name,
)
from tripstrata.operators.joins import lookup_join
from tripstrata.plans.backlog import filter_after_position, get_max_id
from tripstrata.plans.checkpoints import JobPositions
from tripstrata.schemas import (
    DOUBLE,
    INT,
    LONG,
    PICKUP,
    RIDES_TOPIC,
    SILVER,
    STRING,
    TRIP_FILE,
    Field,
    payload_fields,
    table_schema,
)
from tripstrata.scratch import create_scratch_folder
from tripstrata.session import create_local_dataframe
from tripstrata.snapshot import Snapshot
from tripstrata.sources.folders import Folder
from tripstrata.sources.layers import Layers, open_parquet_layer
from tripstrata.sources.log import ParquetLog
from tripstrata.sources.tables import ParquetTable


def trip_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the trip files into an empty bronze folder in two runs and return its rows."""
    scratch_dir = create_scratch_folder(spark)
    files = Snapshot(spark, sf_dir).read("trip_files")
    fetch = when(F.hash("file_name") < 0, "first").otherwise("second")
    files.withColumn("fetch", fetch).write.partitionBy("fetch", "file_name").parquet(
        f"{scratch_dir}/in"
    )
    for fetch_dir in Folder(spark, f"{scratch_dir}/in").names("fetch=*"):
        ingest_files(spark, f"{scratch_dir}/in/{fetch_dir}", f"{scratch_dir}/bronze")
    return ParquetTable(spark, f"{scratch_dir}/bronze", TRIP_FILE).read()


def trip_file_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 1,000 trips of each source file."""
    return first_rows(Snapshot(spark, sf_dir).read("trip_files"))


def files_to_gold_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the first fetch of each source, then all later fetches, and return gold."""
    scratch_dir = create_scratch_folder(spark)
    files = Snapshot(spark, sf_dir).read("trip_files")
    silver, gold = open_restatement_tables(
        spark, f"{scratch_dir}/silver", f"{scratch_dir}/gold"
    )
    by_source = files.select("file_name").distinct().groupBy(source_name())
    first_fetches = by_source.agg(F.min("file_name").alias("file_name")).select(
        "file_name"
    )
    for how in ("left_semi", "left_anti"):
        restate_from_files(
            lookup_join(files, first_fetches, ["file_name"], "file_row", how),
            silver,
            gold,
        )
    return gold.read()


def trip_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all trip files to an empty log and return each record with three parsed fields."""
    log = ParquetLog(spark, f"{create_scratch_folder(spark)}/log")
    publish_trips(Snapshot(spark, sf_dir).read("trip_files"), log, RIDES_TOPIC)
    records = ParquetTable(spark, log.path, PUBLISHED_SCHEMA).read()
    payload = col("log_value").cast("string").alias("json_data")
    sample_fields = (
        Field(PICKUP, STRING, "pickup_text"),
        *payload_fields(PULocationID=INT, total_amount=DOUBLE),
    )
    projected = records.select(
        "file_name", "file_row", "topic", "log_partition", "log_offset", payload
    )
    return parse_payload(projected, "json_data", sample_fields)


def bronze_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the trip log from the checkpointed offsets and return the rows appended to bronze."""
    snapshot = Snapshot(spark, sf_dir)
    bronze = snapshot.copy("bronze")
    load = load_bronze(
        snapshot.log(), RIDES_TOPIC, bronze, snapshot.copy("checkpoints")
    )
    return filter_after_position(bronze.read(), load.after_id)


def bronze_reset_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a recreated topic (failed commit, retry, rerun) and summarize each partition."""
    snapshot = Snapshot(spark, sf_dir)
    log = snapshot.log("recreated_log")
    bronze = snapshot.copy("bronze")
    checkpoints = snapshot.copy("checkpoints")
    start_positions = JobPositions(checkpoints.read())
    prev_max_id = get_max_id(bronze.read(), start_positions.silver)

    with suppress(PlannedStop):
        load_bronze(log, RIDES_TOPIC, bronze, FailBeforeCommitTable(checkpoints))
    load_bronze(log, RIDES_TOPIC, bronze, checkpoints)
    load_bronze(log, RIDES_TOPIC, bronze, checkpoints)

    old = start_positions.of_topic(RIDES_TOPIC)
    new = JobPositions(checkpoints.read()).of_topic(RIDES_TOPIC)
    schema = table_schema(
        kafka_partition=INT, old_position=LONG, new_position=LONG, kafka_generation=INT
    )
    offset_changes = [
        dict(
            zip(
                schema.names,
                (partition, old.offsets.get(partition, 0), end, new.generation),
            )
        )
        for partition, end in new.offsets.items()
    ]
    metrics = {
        "appended_rows": count("*"),
        "appended_bytes": F.sum(octet_length("json_data")),
    }
    appended = (
        filter_after_position(bronze.read(), prev_max_id)
        .groupBy("kafka_partition")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    summary = create_local_dataframe(spark, offset_changes, schema).join(
        appended, "kafka_partition", "left"
    )
    return summary.withColumns({name: or_zero(name) for name in metrics})


def bronze_typed_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every bronze row into a typed trip as the silver job would, without writing."""
    return parse_trips(Snapshot(spark, sf_dir).read("bronze_trips")).drop("json_data")


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split all of bronze into empty silver and quarantine tables and return the rejected rows."""
    scratch_dir = create_scratch_folder(spark)
    silver = open_parquet_layer(spark, "silver", f"{scratch_dir}/silver")
    quarantine = ParquetTable(spark, f"{scratch_dir}/quarantine", QUARANTINE_SCHEMA)
    split_bronze(Snapshot(spark, sf_dir).copy("bronze"), silver, quarantine)
    return quarantine.read()


def gold_refresh_without_rescan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold from running totals over three increments, delivering the last one twice."""
    snapshot = Snapshot(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark)
    silver = snapshot.read("silver_trips")
    totals = ParquetTable(spark, f"{scratch_dir}/totals", DAILY_TOTALS_SCHEMA)
    gold = ParquetTable(spark, f"{scratch_dir}/gold", GOLD_WITH_LINEAGE_SCHEMA)
    position = snapshot.positions().gold
    midpoint = (position + get_max_id(silver, position)) // 2
    processed = silver.filter(col("id") <= position)
    earlier = silver.filter(col("id").between(position + 1, midpoint))
    later = filter_after_position(silver, midpoint)
    for increment in (processed, earlier, later, later):
        apply_increment(increment, totals, gold)
    return gold.read()


def lake_silver_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transform the lake's raw fare messages and return the resulting silver rows."""
    silver_folder = f"{create_scratch_folder(spark)}/silver"
    lake.transform_fares(
        spark, Snapshot(spark, sf_dir).path("lake_bronze"), silver_folder
    )
    return spark.read.schema(lake.PARSED_FARES_SCHEMA).parquet(silver_folder)


def lake_gold_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the lake's existing silver folder once and return gold."""
    silver_folder = Snapshot(spark, sf_dir).path("lake_silver")
    summaries = lake.summarize_fares(
        spark, silver_folder, f"{create_scratch_folder(spark)}/gold", 1
    )
    return summaries.read().drop("run_id")


def lake_batch_run(
    spark: SparkSession, sf_dir: str, first_run_at: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Run the lake pipeline on two successive bronze batches, rerun the second and return gold."""
    scratch_dir = create_scratch_folder(spark)
    folders = [f"{scratch_dir}/{layer}" for layer in ("bronze", "silver", "gold")]
    messages = Snapshot(spark, sf_dir).read("lake_bronze")
    in_first_batch = col("kafka_timestamp") < time_literal(first_run_at)
    for run_id, batch_filter in ((1, in_first_batch), (2, ~in_first_batch)):
        messages.filter(batch_filter).write.mode("append").parquet(folders[0])
        lake.run_lake(spark, *folders, run_id)
    return lake.run_lake(spark, *folders, run_id=2).read()


def lake_latest_fare_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new messages into the lake's silver table and return the latest fare per trip."""
    snapshot = Snapshot(spark, sf_dir)
    folder = f"{create_scratch_folder(spark)}/silver"
    silver = ParquetTable(
        spark, folder, lake.LATEST_FARES_SCHEMA, base=snapshot.path("lake_silver")
    )
    lake.merge_latest_fares(snapshot.read("lake_bronze"), silver)
    return silver.read()
