"""Cross-layer corrections: repair altered payloads and roll back loads.

Both jobs write gold first, based on the pending state of silver, and fix the source of the error
last. Until then, a rerun detects the same error and applies the same corrections, so the jobs are
safe to interrupt at any point.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripstrata.functions.payloads import digest, parse_trips
from tripstrata.functions.times import (
    collect_pickup_dates,
    time_literal,
    with_trip_date,
)
from tripstrata.jobs.bronze import log_key_in_ranges, to_raw_rows
from tripstrata.jobs.gold import restate_dates
from tripstrata.operators.joins import lookup_join
from tripstrata.plans.backlog import filter_after_position
from tripstrata.plans.checkpoints import SILVER_JOB, JobPositions, ProgressTracker
from tripstrata.schemas import LOG_KEY, TRIP_COLUMNS
from tripstrata.scratch import materialize, materialize_with_metric
from tripstrata.sources.layers import Layers
from tripstrata.sources.log import Log
from tripstrata.sources.tables import Wanted


def find_payload_corrections(
    log: Log, topic: str, bronze: DataFrame, generation: int
) -> DataFrame:
    """Return bronze rows that differ from their log record, with the log's payload substituted.

    Rows are compared by digest, so only the payloads of altered rows are shuffled.
    """
    ranges = log.extents(topic)
    key_columns = LOG_KEY.names
    log_rows = to_raw_rows(log.read(topic, ranges), generation).dropna(
        subset=["json_data"]
    )
    bronze_rows = bronze.filter(log_key_in_ranges(ranges, generation))
    altered = materialize(
        bronze_rows.select("id", *key_columns, digest("json_data").alias("stored"))
        .join(
            log_rows.select(*key_columns, digest("json_data").alias("logged")),
            key_columns,
        )
        .filter(~col("stored").eqNullSafe(col("logged")))
        .select("id", *key_columns)
    )
    return altered.join(
        lookup_join(
            log_rows, altered.select(*key_columns).distinct(), key_columns
        ).distinct(),
        key_columns,
    )


def repair_altered_records(log: Log, topic: str, layers: Layers) -> DataFrame:
    """Repair altered payloads across bronze, silver and gold, and return the bronze `id` of each.

    The log must be the one originally loaded, not a topic that has since been recreated.
    """
    generation = JobPositions(layers.checkpoints.read()).of_topic(topic).generation
    corrections, correction_count = materialize_with_metric(
        find_payload_corrections(log, topic, layers.bronze.read(), generation),
        count("*"),
    )
    if correction_count:
        trips = with_trip_date(layers.silver.read())
        payloads = corrections.select(col("id").alias("bronze_id"), "json_data")
        stale_trips = materialize(
            lookup_join(trips, payloads, ["bronze_id"], spread_by="id")
        )
        corrected_trips = materialize(
            with_trip_date(parse_trips(stale_trips.drop(*TRIP_COLUMNS, "trip_date")))
        )
        unchanged_trips = lookup_join(
            trips, stale_trips.select("id"), ["id"], how="left_anti"
        )
        affected_dates = collect_pickup_dates(stale_trips.unionByName(corrected_trips))
        restate_dates(
            unchanged_trips.unionByName(corrected_trips.drop("json_data")),
            layers.gold,
            affected_dates,
        )
        layers.silver.exchange(corrected_trips.select("id"), corrected_trips)
        layers.bronze.exchange(corrections.select("id"), corrections)
    return corrections.select("id")


def trace_rows(bronze_ids: DataFrame, layers: Layers) -> DataFrame:
    """Return the payload, silver trip and daily gold metrics for each given bronze id."""
    raw = lookup_join(layers.bronze.read(), bronze_ids, ["id"]).selectExpr(
        "id AS bronze_id", "json_data"
    )
    trips = (
        lookup_join(
            with_trip_date(layers.silver.read()),
            bronze_ids.toDF("bronze_id"),
            ["bronze_id"],
            "id",
        )
        .groupBy("bronze_id")
        .agg(
            count("*").alias("rows"),
            *(F.max(c).alias(c) for c in ("trip_date", "total_amount"))
        )
    )
    return (
        raw.join(trips, "bronze_id", "left")
        .join(layers.gold.read(), "trip_date", "left")
        .selectExpr(
            "bronze_id",
            "json_data",
            "coalesce(rows, 0) AS silver_rows",
            "trip_date",
            "total_amount",
            "total_trips AS gold_trips",
            "total_revenue AS gold_revenue",
        )
    )


def roll_back_silver(layers: Layers, cutoff: datetime) -> DataFrame:
    """Roll back the silver loads committed after `cutoff` so the next load reprocesses them.

    Rows whose bronze row no longer exists are retained, since they cannot be reloaded. Returns the
    `deleted_rows` count per `trip_date`, with the new `silver_position` and updated gold metrics.
    """
    progress = ProgressTracker(layers.checkpoints)
    history = layers.checkpoints.read()
    positions_at_cutoff = JobPositions(
        history.filter(col("last_run") <= time_literal(cutoff))
    )
    target_position = min(positions_at_cutoff.silver, progress.silver)
    trips = with_trip_date(layers.silver.read())
    bronze_ids = filter_after_position(
        layers.bronze.read(Wanted(target_position)), target_position
    ).selectExpr("id AS bronze_id")
    reloadable_trips = trips.filter(col("bronze_id") > target_position).join(
        bronze_ids, "bronze_id", "left_semi"
    )
    rows_to_delete, delete_count = materialize_with_metric(
        reloadable_trips.select("id", "trip_date"), count("*")
    )
    if delete_count:
        remaining_trips = lookup_join(
            trips, rows_to_delete.select("id"), ["id"], how="left_anti"
        )
        restate_dates(
            remaining_trips, layers.gold, collect_pickup_dates(rows_to_delete)
        )
        layers.silver.delete(rows_to_delete)
    if target_position != progress.silver:
        progress.commit_job(SILVER_JOB, target_position, "MANUAL")
    deleted_per_date = rows_to_delete.groupBy("trip_date").agg(
        count("*").alias("deleted_rows"),
        lit(target_position).cast("long").alias("silver_position"),
    )
    return deleted_per_date.join(layers.gold.read(), "trip_date", "left")
