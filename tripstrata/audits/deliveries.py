"""Data delivery audits: overlapping files, late-arriving records and vendor volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tripstrata.functions.numbers import sum_where
from tripstrata.functions.payloads import digest, parse_trip_records
from tripstrata.functions.times import filter_dated_trips
from tripstrata.schemas import PICKUP, TRIP_COLUMNS

_FILES_PER_TILE = 256
_BASELINE_WEEKS = 4


def find_overlapping_files(file_rows: DataFrame) -> DataFrame:
    """Return each pair of files with trips in common and the number of rows they share.

    To avoid a trip-level self-join, each trip is reduced to a list of (file name, row count)
    entries, the `spread` column, and trips with the same list are counted together. Only files
    within each distinct list are paired, so every pair contributes to the result. Long lists are
    split into tiles to distribute the join across tasks.
    """
    file_lists = (
        file_rows.groupBy(*TRIP_COLUMNS, "file_name")
        .agg(count("*").alias("copies"))
        .groupBy(*TRIP_COLUMNS)
        .agg(sort_array(collect_list(struct("file_name", "copies"))).alias("spread"))
        .filter(size("spread") > 1)
        .groupBy("spread")
        .agg(count("*").alias("trips"), digest(to_json("spread")).alias("spread_id"))
    )
    file_entries = file_lists.selectExpr(
        "spread_id",
        "trips",
        "size(spread) AS files",
        "posexplode(spread) AS (place, holder)",
    ).withColumn("tile", expr(f"place div {_FILES_PER_TILE}"))
    remaining_tiles = explode(
        expr(f"sequence(tile, (files - 1) div {_FILES_PER_TILE})")
    )
    left = file_entries.withColumn("tile", remaining_tiles).withColumnRenamed(
        "holder", "a"
    )
    right = file_entries.select("spread_id", "tile", col("holder").alias("b"))
    pairs = (
        left.join(right, ["spread_id", "tile"])
        .filter(col("a.file_name") < col("b.file_name"))
        .groupBy(col("a.file_name").alias("file_a"), col("b.file_name").alias("file_b"))
        .agg(F.sum(col("trips") * least("a.copies", "b.copies")).alias("shared_rows"))
    )
    row_counts = file_rows.groupBy("file_name").count()
    is_identical = col("shared_rows") == greatest("rows_a", "rows_b")
    return (
        pairs.join(row_counts.toDF("file_a", "rows_a"), "file_a")
        .join(row_counts.toDF("file_b", "rows_b"), "file_b")
        .select("file_a", "file_b", "rows_a", "rows_b", "shared_rows")
        .withColumn("is_identical", is_identical)
    )


def profile_arrival_delays(records: DataFrame) -> DataFrame:
    """Compute each pickup date's cumulative completeness by arrival delay in days."""
    days_late = datediff(col("log_timestamp").cast("date"), "trip_date").alias(
        "days_late"
    )
    day_window = Window.partitionBy("trip_date")
    return (
        filter_dated_trips(parse_trip_records(records, [PICKUP]))
        .groupBy("trip_date", days_late)
        .agg(count("*").alias("records"))
        .withColumn(
            "records_so_far", F.sum("records").over(day_window.orderBy("days_late"))
        )
        .withColumn(
            "share_complete", col("records_so_far") / F.sum("records").over(day_window)
        )
    )


def detect_volume_anomalies(silver: DataFrame) -> DataFrame:
    """Flag days on which a vendor's trip count is below 0.5 or above 1.5 times its baseline.

    The baseline is the median for the same weekday over the previous four weeks, and all four
    days must have trips. Each daily count is exploded to the later dates whose baseline includes
    it. This surfaces zero-trip days without a date spine, which bad timestamps would stretch
    over decades.
    """
    weeks_back = col("weeks_back")
    prior_count = when(weeks_back > 0, col("count"))
    middle_two_sum = F.sum(prior_count) - F.min(prior_count) - F.max(prior_count)
    trips = col("trips")
    expected = col("expected_trips")
    alert = when(trips < expected * 0.5, "low").when(trips > expected * 1.5, "high")
    return (
        filter_dated_trips(silver)
        .filter(col("vendorid").isNotNull())
        .groupBy("vendorid", "trip_date")
        .count()
        .withColumn(
            "last_date", F.max("trip_date").over(Window.partitionBy("vendorid"))
        )
        .withColumn("weeks_back", explode(lit(list(range(_BASELINE_WEEKS + 1)))))
        .withColumn("trip_date", date_add("trip_date", weeks_back * 7))
        .filter(col("trip_date") <= col("last_date"))
        .groupBy("vendorid", "trip_date")
        .agg(
            sum_where(weeks_back == 0, "count").alias("trips"),
            when(count(prior_count) == _BASELINE_WEEKS, middle_two_sum / 2).alias(
                "expected_trips"
            ),
        )
        .withColumn("alert", alert)
        .filter(col("alert").isNotNull())
    )
