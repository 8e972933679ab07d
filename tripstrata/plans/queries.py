"""Read-only planning reports on a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripstrata.functions.times import filter_dated_trips
from tripstrata.plans.backlog import backlog_by_date, stage_backlogs, with_serial_ids
from tripstrata.plans.range_pages import range_pages
from tripstrata.schemas import RIDES_TOPIC
from tripstrata.snapshot import Snapshot


def stage_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the checkpoint position and pending row count of the silver and gold jobs."""
    snapshot = Snapshot(spark, sf_dir)
    return stage_backlogs(
        *map(snapshot.read, ("load_checkpoints", "bronze_trips", "silver_trips"))
    )


def serial_id_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the serial ids from appending the full trip log and then the full recreated log."""
    snapshot = Snapshot(spark, sf_dir)

    def read_batch(batch_no: int, table: str) -> DataFrame:
        records = snapshot.log(table).records(RIDES_TOPIC)
        return records.select(
            lit(batch_no).alias("batch_no"),
            col("log_partition").alias("kafka_partition"),
            col("log_offset").alias("kafka_offset"),
        )

    batches = read_batch(1, "trip_log").unionByName(read_batch(2, "recreated_log"))
    last_id = snapshot.read("bronze_trips").agg(F.max("id")).first()[0] or 0
    return with_serial_ids(batches, batches.columns, last_id).select(
        *batches.columns, "id"
    )


def gold_affected_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dates that the next gold refresh will recompute, with the backlog for each."""
    snapshot = Snapshot(spark, sf_dir)
    return filter_dated_trips(
        backlog_by_date(snapshot.read("silver_trips"), snapshot.positions().gold)
    )
