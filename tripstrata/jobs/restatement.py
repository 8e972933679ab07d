"""Restate gold directly from trip files, where a newer fetch of a file supersedes earlier ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace

from tripstrata.functions.times import collect_pickup_dates, with_trip_date
from tripstrata.jobs.files import conform_to_trip_schema
from tripstrata.jobs.gold import restate_dates
from tripstrata.operators.joins import lookup_join
from tripstrata.schemas import FILE_POSITION, GOLD, STRING, TRIP_FILE, table_schema
from tripstrata.scratch import materialize_with_metric
from tripstrata.sources.tables import DatePartitionedTable, ParquetTable, Table

RESTATED_GOLD_SCHEMA = table_schema(GOLD, newest_file=STRING)

_FETCH_TIME_PATTERN = "^[0-9]{8}_[0-9]{6}_"


def source_name() -> Column:
    """Return the `source` column: `file_name` without its fetch timestamp prefix."""
    return regexp_replace("file_name", _FETCH_TIME_PATTERN, "").alias("source")


def open_restatement_tables(
    spark: SparkSession, silver_folder: str, gold_folder: str
) -> tuple[Table, Table]:
    """Open the silver and gold tables for `restate_from_files`."""
    silver = DatePartitionedTable(spark, silver_folder, TRIP_FILE, FILE_POSITION.names)
    return silver, ParquetTable(spark, gold_folder, RESTATED_GOLD_SCHEMA, ["trip_date"])


def restate_from_files(files: DataFrame, silver: Table, gold: Table) -> None:
    """Load complete files, keeping only the latest fetch per source in silver, and restate gold.

    The file name that sorts last is the latest fetch. Gold is written first, from silver's pending
    state. Until silver is updated, a rerun detects the same files as new, so the job can safely be
    interrupted at any point.
    """
    incoming = with_trip_date(conform_to_trip_schema(files))
    stored = with_trip_date(silver.read())
    fetches = _get_latest_fetches(incoming, "new").join(
        _get_latest_fetches(stored, "old"), "source", "left"
    )
    changes, change_count = materialize_with_metric(
        fetches.filter("old IS NULL OR new > old"), count("*")
    )
    if not change_count:
        return

    def filter_by_file(df: DataFrame, file_col: str, how: str) -> DataFrame:
        return lookup_join(
            df,
            changes.selectExpr(f"{file_col} AS file_name"),
            ["file_name"],
            "file_row",
            how,
        )

    added = filter_by_file(incoming, "new", "left_semi")
    removed = filter_by_file(stored, "old", "left_semi")
    restated = filter_by_file(stored, "old", "left_anti").unionByName(added)
    newest_file = F.max("file_name").alias("newest_file")
    restate_dates(
        restated, gold, collect_pickup_dates(added.unionByName(removed)), newest_file
    )
    silver.exchange(changes.selectExpr("old AS file_name"), added)


def _get_latest_fetches(df: DataFrame, output_col: str) -> DataFrame:
    files = df.select("file_name").distinct()
    return files.groupBy(source_name()).agg(F.max("file_name").alias(output_col))
