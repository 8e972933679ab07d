"""Compact silver's small files into a few larger files per pickup date partition."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, input_file_name, pmod

from tripstrata.schemas import DATE, INT, PICKUP, table_schema
from tripstrata.session import create_local_dataframe
from tripstrata.sources.tables import DatePartitionedTable

_MIN_ROWS_TO_SPLIT = 100_000
_MAX_ROWS_PER_FILE = 4_000_000
_LAYOUT_SCHEMA = table_schema(day=DATE, first_file=INT, files=INT)


def _rows_per_date(trips: DataFrame) -> dict[date | None, int]:
    return dict(trips.groupBy("trip_date").count().collect())


def _repartition_by_output_file(
    trips: DataFrame, files_per_date: dict[date | None, int]
) -> DataFrame:
    """Hash-partition each date's rows across its files, sorted by id so reads can skip old rows."""
    layout, total_files = [], 0
    for day, file_count in files_per_date.items():
        layout.append({"day": day, "first_file": total_files, "files": file_count})
        total_files += file_count
    # One row per calendar date, so it is safe to broadcast.
    layout_df = create_local_dataframe(trips.sparkSession, layout, _LAYOUT_SCHEMA)
    return (
        trips.join(broadcast(layout_df), col("trip_date").eqNullSafe(col("day")))
        .repartitionById(
            max(total_files, 1), col("first_file") + pmod(F.hash("id"), "files")
        )
        .select(*trips.columns)
        .sortWithinPartitions("trip_date", "id")
    )


def compact_by_date(
    silver: DatePartitionedTable, rows_per_file: int | None = None
) -> None:
    """Rewrite each date partition into files of up to roughly `rows_per_file` rows.

    The default is four million rows per file, or fewer if that would leave cores idle. The new
    table version is published only if the row count of every date is unchanged.
    """
    trips = silver.read()
    row_counts = _rows_per_date(trips)
    if rows_per_file is None:
        rows_per_task = sum(row_counts.values()) // (
            4 * silver.spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(max(rows_per_task, _MIN_ROWS_TO_SPLIT), _MAX_ROWS_PER_FILE)
    files_per_date = {
        day: math.ceil(count / rows_per_file) for day, count in row_counts.items()
    }
    repartitioned = _repartition_by_output_file(trips, files_per_date)
    with silver.new_version() as version_path:
        repartitioned.write.partitionBy("trip_date").parquet(version_path)
        if (
            _rows_per_date(
                DatePartitionedTable(silver.spark, version_path, silver.schema).read()
            )
            != row_counts
        ):
            raise RuntimeError(
                "The compacted table has other row counts; the old one stays live."
            )


def date_manifest(silver: DatePartitionedTable) -> DataFrame:
    """Return the row count, id range, pickup range and file count of each date partition."""
    return (
        silver.read()
        .withColumn("file", input_file_name())
        .groupBy("trip_date")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            count_distinct("file").alias("data_files"),
        )
    )
