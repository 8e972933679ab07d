"""Split bronze into valid trips and quarantined rows that cannot be aggregated into gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripstrata.functions.payloads import (
    get_last_entry,
    parse_trips,
    parse_payload_entries,
)
from tripstrata.jobs.silver import silver_rows
from tripstrata.operators.joins import exclude_existing_rows
from tripstrata.operators.spreading import across_cores
from tripstrata.plans.backlog import get_max_id
from tripstrata.schemas import LOG_KEY, LONG, PICKUP, STRING, table_schema
from tripstrata.sources.tables import Table

QUARANTINE_SCHEMA = table_schema(
    table_schema(id=LONG), LOG_KEY, json_data=STRING, reason=STRING
)


def get_rejected_rows(bronze_df: DataFrame) -> DataFrame:
    """Return bronze rows without a parsable pickup time, tagged with the first matching reason.

    The reasons are `empty`, `malformed` (not a JSON object), `no_pickup` (key missing or null)
    and `bad_pickup`. Only rejected payloads are parsed a second time to determine the reason.
    """
    is_blank = col("json_data").isNull() | ~col("json_data").rlike(r"[^ \t\r\n]")
    reason = (
        when(is_blank, "empty")
        .when(col("entries").isNull(), "malformed")
        .when(get_last_entry("entries", PICKUP)["value"].isNull(), "no_pickup")
        .otherwise("bad_pickup")
    )
    return (
        parse_trips(bronze_df, [PICKUP])
        .filter(col(PICKUP).isNull())
        .withColumn("entries", parse_payload_entries("json_data"))
        .withColumn("reason", reason)
        .select(*QUARANTINE_SCHEMA.names)
    )


def split_bronze(bronze: Table, silver: Table, quarantine: Table) -> None:
    """Route each bronze row to either silver or quarantine, skipping rows already written."""
    bronze_df = bronze.read()
    silver_df = silver.read()
    min_id = bronze_df.agg(F.min("id")).first()[0]
    if min_id is None:
        return
    bronze_df = across_cores(bronze_df)
    new_df = exclude_existing_rows(
        bronze_df.withColumnRenamed("id", "bronze_id"), silver_df.select("bronze_id")
    )
    trips = silver_rows(new_df, get_max_id(silver_df) + 1 - min_id)
    silver.append(trips.filter(col(PICKUP).isNotNull()))
    quarantine.append(
        exclude_existing_rows(
            get_rejected_rows(bronze_df), quarantine.read().select("id")
        )
    )
