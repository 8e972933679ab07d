"""Silver maintenance: deduplicate, restore lost rows, backfill history and upgrade the schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from tripstrata.functions.offsets import has_log_key
from tripstrata.functions.payloads import parse_payload, trip_digest
from tripstrata.functions.times import (
    filter_by_pickup_dates,
    collect_pickup_dates,
    with_trip_date,
)
from tripstrata.jobs.files import conform_to_trip_schema
from tripstrata.jobs.silver import silver_rows
from tripstrata.operators.joins import lookup_join
from tripstrata.operators.spreading import across_cores
from tripstrata.plans.backlog import filter_after_position, get_max_id, with_serial_ids
from tripstrata.plans.checkpoints import JobPositions
from tripstrata.schemas import (
    DOUBLE,
    FILE_POSITION,
    INT,
    LOG_KEY,
    LOG_POSITION_COLUMNS,
    PICKUP,
    SILVER,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_FILE,
    TRIP_KEY,
    Field,
    table_schema,
)
from tripstrata.scratch import materialize, materialize_with_metric
from tripstrata.sources.tables import Table

UPGRADED_SILVER_SCHEMA = table_schema(SILVER, zone_fee=DOUBLE, gained_fields=INT)

# Payload keys sent by newer meters: lowercase aliases of two existing fields, and one new field.
_FIELD_ALIASES = {
    "vendorid": Field("vendorid", INT, "new_vendorid"),
    "airport_fee": Field("airport_fee", DOUBLE, "new_airport_fee"),
}
_NEW_FIELDS = (Field("zone_fee", DOUBLE, "zone_fee"),)


def _find_duplicates_by_source(
    trips: DataFrame, source_key: Column, matched_by: Column
) -> DataFrame:
    """Return the rows that share a source key with a row of lower id."""
    keyed_trips = trips.withColumn("source", source_key)
    groups = keyed_trips.groupBy("source").agg(
        F.min("id").alias("kept_id"), count("*").alias("rows")
    )
    return (
        lookup_join(
            keyed_trips, groups.filter(col("rows") > 1), ["source"], spread_by="id"
        )
        .filter(col("id") > col("kept_id"))
        .select("id", "kept_id", "trip_date", matched_by.alias("matched_by"))
    )


def find_duplicate_rows(silver: DataFrame) -> DataFrame:
    """Return the rows whose source record is already stored under a lower id, `kept_id`.

    The deduplication key is the log key, falling back to the bronze id and then to partition,
    offset and all trip values. Trip values are read only for rows that need this last fallback.
    Identical trips from different records are treated as resends, not duplicates.
    """
    trips = with_trip_date(silver)
    position_columns = ["kafka_partition", "kafka_offset"]
    has_key = has_log_key() | col("bronze_id").isNotNull()
    source_key = struct(
        *(when(has_log_key(), col(name)).alias(name) for name in LOG_KEY.names),
        when(~has_log_key(), col("bronze_id")).alias("bronze_id"),
    )
    key_type = when(has_log_key(), "log_key").otherwise("bronze_id")
    keyless = trips.filter(~has_key).dropna(subset=position_columns)
    return _find_duplicates_by_source(
        trips.filter(has_key), source_key, key_type
    ).unionByName(
        _find_duplicates_by_source(
            keyless, struct(*position_columns, *TRIP_COLUMNS), lit("content")
        )
    )


def repair_duplicates(silver: Table) -> DataFrame:
    """Delete and return duplicate silver rows. The affected dates need a gold backfill."""
    duplicates, duplicate_count = materialize_with_metric(
        find_duplicate_rows(silver.read()), count("*")
    )
    if duplicate_count:
        silver.delete(duplicates)
    return duplicates


def restore_lost_rows(bronze: Table, silver: Table, checkpoints: Table) -> DataFrame:
    """Parse and append committed bronze rows missing from silver, and return the new rows.

    A row is missing if silver has neither its id nor its log key, so rows removed by
    `repair_duplicates` are never restored. Only missing rows are parsed. They are then deduplicated
    by partition, offset and trip values against silver rows without a bronze id. New ids are above
    the gold checkpoint, so the next gold refresh picks the rows up.
    """
    positions = JobPositions(checkpoints.read())
    silver_df = silver.read()
    after_id = get_max_id(silver_df, positions.gold)
    committed = bronze.read().filter(col("id") <= positions.silver)
    min_id = committed.agg(F.min("id")).first()[0]
    if min_id is not None:
        raw = committed.withColumnRenamed("id", "bronze_id")
        parsed_ids = (
            silver_df.filter(col("bronze_id") >= min_id).select("bronze_id").distinct()
        )
        unparsed = materialize(
            raw.drop("json_data").join(parsed_ids, "bronze_id", "left_anti")
        )
        candidate_keys = unparsed.select(*LOG_KEY.names).distinct()
        existing_keys = lookup_join(
            silver_df, candidate_keys, LOG_KEY.names, "id"
        ).select(*LOG_KEY.names)
        missing_keys = lookup_join(
            unparsed, existing_keys.distinct(), LOG_KEY.names, "bronze_id", "left_anti"
        )
        missing_rows = lookup_join(raw, missing_keys.select("bronze_id"), ["bronze_id"])
        content_digest = trip_digest(*LOG_POSITION_COLUMNS).alias("content")
        trips = materialize(
            silver_rows(missing_rows, after_id + 1 - min_id).select("*", content_digest)
        )
        without_bronze_id = silver_df.filter(isnull("bronze_id")).select(
            "id", content_digest
        )
        existing_trips = lookup_join(
            without_bronze_id, trips.select("content").distinct(), ["content"], "id"
        )
        silver.append(
            lookup_join(
                trips,
                existing_trips.select("content").distinct(),
                ["content"],
                "id",
                "left_anti",
            )
        )
    return filter_after_position(silver.read(), after_id).select(*SILVER.names)


def find_missing_trips(file_trips: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the latest fetched version of each trip that is in the files but not in silver."""
    trip_key = struct(*TRIP_KEY).alias("identity")
    existing_keys = (
        filter_by_pickup_dates(silver, collect_pickup_dates(file_trips))
        .select(trip_key)
        .distinct()
    )
    return (
        file_trips.filter(col(PICKUP).isNotNull())
        .groupBy(trip_key)
        .agg(F.max(struct(*TRIP_FILE.names)).alias("latest"))
        .join(existing_keys, "identity", "left_anti")
        .select("latest.*")
    )


def backfill_from_files(
    file_trips: DataFrame, silver: Table, checkpoints: Table
) -> DataFrame:
    """Append missing trips from historical files and return them with their new ids.

    The ids are above the gold checkpoint, so the next gold refresh picks the trips up.
    """
    silver_df = silver.read()
    after_id = get_max_id(silver_df, JobPositions(checkpoints.read()).gold)
    missing = materialize(
        find_missing_trips(conform_to_trip_schema(file_trips), silver_df)
    )
    new_rows = with_serial_ids(missing, FILE_POSITION.names, after_id).select(
        "id", *TRIP_FILE.names
    )
    silver.append(
        new_rows.withColumns(dict.fromkeys((*LOG_KEY.names, "bronze_id"), lit(None)))
    )
    return new_rows


def parse_with_upgraded_schema(bronze: DataFrame) -> DataFrame:
    """Parse bronze with the upgraded schema, preserving values the old schema already parsed.

    `gained_fields` counts the fields populated only by the upgraded schema.
    """
    fields = (*TRIP_FIELDS, *_FIELD_ALIASES.values(), *_NEW_FIELDS)
    new_value_flags = [col(field.column).isNotNull() for field in _NEW_FIELDS] + [
        col(name).isNull() & col(field.column).isNotNull()
        for name, field in _FIELD_ALIASES.items()
    ]
    columns = {
        name: coalesce(name, field.column) for name, field in _FIELD_ALIASES.items()
    }
    columns |= {
        "bronze_id": col("id"),
        "gained_fields": sum(flag.cast("int") for flag in new_value_flags),
    }
    parsed = parse_payload(bronze, "json_data", fields)
    return parsed.withColumns(columns).select(*UPGRADED_SILVER_SCHEMA.names)


def upgrade_schema(bronze: Table, upgraded: Table) -> None:
    """Rebuild silver from all of bronze as a new version, reusing bronze ids as silver ids."""
    upgraded.replace(parse_with_upgraded_schema(across_cores(bronze.read())))
