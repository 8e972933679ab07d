"""Dry runs of the maintenance jobs against scratch copies of a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tripstrata.maintenance.bronze import (
    archive_bronze,
    backfill_log_keys,
    restore_missing_records,
    retention_report,
)
from tripstrata.maintenance.compaction import compact_by_date, date_manifest
from tripstrata.maintenance.corrections import (
    repair_altered_records,
    roll_back_silver,
    trace_rows,
)
from tripstrata.maintenance.silver import (
    UPGRADED_SILVER_SCHEMA,
    backfill_from_files,
    repair_duplicates,
    restore_lost_rows,
    upgrade_schema,
)
from tripstrata.schemas import RIDES_TOPIC
from tripstrata.scratch import create_scratch_folder
from tripstrata.snapshot import Snapshot
from tripstrata.sources.layers import open_parquet_layer
from tripstrata.sources.tables import DatePartitionedTable


def bronze_missing_record_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore committed log records that were never stored, and return their new bronze rows."""
    snapshot = Snapshot(spark, sf_dir)
    layers = snapshot.copy_layers()
    return restore_missing_records(
        snapshot.log(), RIDES_TOPIC, layers.bronze, layers.silver, layers.checkpoints
    )


def bronze_key_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing log keys in bronze, and return the outcome for each keyless row."""
    snapshot = Snapshot(spark, sf_dir)
    layers = snapshot.copy_layers()
    return backfill_log_keys(
        snapshot.log(), RIDES_TOPIC, layers.bronze, layers.checkpoints
    )


def bronze_retention_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive bronze rows that are no longer needed, and return archived and retained counts."""
    layers = Snapshot(spark, sf_dir).copy_layers()
    archive = open_parquet_layer(
        spark, "bronze", f"{create_scratch_folder(spark)}/archive"
    )
    archive_bronze(
        RIDES_TOPIC, layers.bronze, layers.silver, layers.checkpoints, archive
    )
    return retention_report(layers.bronze.read(), archive.read())


def silver_duplicate_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete and return the duplicate silver rows appended by retried loads."""
    return repair_duplicates(Snapshot(spark, sf_dir).copy("silver"))


def silver_lost_row_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess committed bronze rows missing from silver, and return the new silver rows."""
    layers = Snapshot(spark, sf_dir).copy_layers()
    return restore_lost_rows(layers.bronze, layers.silver, layers.checkpoints)


def silver_gold_rollback(
    spark: SparkSession, sf_dir: str, cutoff: datetime = datetime(2024, 4, 9, 2)
) -> DataFrame:
    """Roll back silver loads after `cutoff`, and return deleted counts and gold metrics by date."""
    return roll_back_silver(Snapshot(spark, sf_dir).copy_layers(), cutoff)


def silver_file_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill silver with missing trips from the historical files, and return the added rows."""
    snapshot = Snapshot(spark, sf_dir)
    layers = snapshot.copy_layers()
    return backfill_from_files(
        snapshot.read("trip_files"), layers.silver, layers.checkpoints
    )


def silver_schema_upgrade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver with the upgraded schema, and return the rows with newly populated fields."""
    upgraded = DatePartitionedTable(
        spark, f"{create_scratch_folder(spark)}/silver", UPGRADED_SILVER_SCHEMA
    )
    upgrade_schema(Snapshot(spark, sf_dir).copy("bronze"), upgraded)
    changed_rows = upgraded.read().filter(col("gained_fields") > 0)
    return changed_rows.select(
        "bronze_id", "trip_date", "vendorid", "airport_fee", "zone_fee", "gained_fields"
    )


def silver_date_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact silver by pickup date, and return a manifest of the compacted table."""
    silver = Snapshot(spark, sf_dir).copy("silver")
    compact_by_date(silver)
    return date_manifest(silver)
