"""Audit queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata.audits import deliveries, log, payloads, quality
from tripstrata.plans.checkpoints import GOLD_JOB, SILVER_JOB
from tripstrata.schemas import RIDES_TOPIC
from tripstrata.scratch import create_scratch_folder
from tripstrata.snapshot import Snapshot
from tripstrata.sources.tables import ParquetTable


def log_end_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the records retained in each topic partition of the log."""
    return log.summarize_retention(Snapshot(spark, sf_dir).read("trip_log"))


def log_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the missing offset ranges within each log partition."""
    return log.find_offset_gaps(Snapshot(spark, sf_dir).read("trip_log"))


def silent_reset_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check both exported logs for a topic reset by comparing payloads with bronze by offset."""
    snapshot = Snapshot(spark, sf_dir)
    bronze = snapshot.read("bronze_trips")
    generation = snapshot.positions().of_topic(RIDES_TOPIC).generation

    def count_mismatches(table_name: str) -> DataFrame:
        counts_df = log.count_mismatched_records(
            snapshot.log(table_name), RIDES_TOPIC, bronze, generation
        )
        return counts_df.select(lit(table_name).alias("source_table"), "*")

    return count_mismatches("trip_log").unionByName(count_mismatches("recreated_log"))


def log_bronze_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find trip records that are missing, altered, duplicated or uncommitted in bronze."""
    snapshot = Snapshot(spark, sf_dir)
    position = snapshot.positions().of_topic(RIDES_TOPIC)
    return log.reconcile_log_with_bronze(
        snapshot.log(), RIDES_TOPIC, snapshot.read("bronze_trips"), position
    )


def payload_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the parse outcomes for each trip field in bronze."""
    return payloads.profile_fields(Snapshot(spark, sf_dir).read("bronze_trips"))


def payload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the keys and JSON types observed in bronze payloads."""
    return payloads.detect_schema_drift(Snapshot(spark, sf_dir).read("bronze_trips"))


def bronze_resent_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate payloads in bronze."""
    return payloads.find_duplicate_payloads(
        Snapshot(spark, sf_dir).read("bronze_trips")
    )


def trip_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily silver quality report to a scratch table and read it back."""
    report_table = ParquetTable(
        spark, f"{create_scratch_folder(spark)}/report", quality.QUALITY_REPORT_SCHEMA
    )
    quality.write_quality_report(Snapshot(spark, sf_dir).copy("silver"), report_table)
    return report_table.read()


def silver_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute null counts and summary statistics for the numeric trip columns in silver."""
    return quality.profile_columns(Snapshot(spark, sf_dir).read("silver_trips"))


def file_redelivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of fetched files with overlapping trips."""
    return deliveries.find_overlapping_files(Snapshot(spark, sf_dir).read("trip_files"))


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile how many days late each day's trip records arrived in the log."""
    return deliveries.profile_arrival_delays(
        Snapshot(spark, sf_dir).log().records(RIDES_TOPIC)
    )


def vendor_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a vendor's volume in silver deviates sharply from its weekday baseline."""
    return deliveries.detect_volume_anomalies(
        Snapshot(spark, sf_dir).read("silver_trips")
    )
