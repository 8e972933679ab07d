"""Stateful trip-level streaming jobs: deduplication, refund matching and fare corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.numbers import is_finite
from tripstrata.functions.payloads import parse_fares, parse_trip_records
from tripstrata.functions.times import to_seconds, time_bucket
from tripstrata.schemas import (
    DOUBLE,
    INT,
    LONG,
    PICKUP,
    RIDE_KEY,
    TIME,
    TRIP,
    TRIP_KEY,
    table_schema,
)
from tripstrata.sources.tables import ChangeLogTable, Table
from tripstrata.streaming.sinks import IdempotentAppendWriter, StreamRun

DISTINCT_TRIPS = table_schema(
    **{name: TRIP[name].dataType for name in TRIP_KEY}, batch_id=LONG
)
FARE_HISTORY = table_schema(
    trip_id=INT,
    first_fare=DOUBLE,
    first_seen=TIME,
    current_fare=DOUBLE,
    last_seen=TIME,
    messages=LONG,
)

_REFUND_WINDOW = timedelta(hours=1)
_JOIN_SLOT_DURATION = 4 * _REFUND_WINDOW
_CHARGE_SALT_BUCKETS = 4

# Safe as a prefilter: any JSON payload with a negative number as a field value matches.
_NEGATIVE_VALUE_PATTERN = r":\s*-"


def stream_distinct_trips(
    records: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Deduplicate trips, appending each in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a trip to one task. An aggregation combines
    them before the shuffle, and a trip is new if its earliest and latest batch times are equal.
    """
    flagged_trips = (
        parse_trip_records(records, TRIP_KEY)
        .filter(col(PICKUP).isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy(*TRIP_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    new_trips = flagged_trips.filter("is_new").drop("is_new")
    return run.for_each_batch(
        new_trips, IdempotentAppendWriter(table, TRIP_KEY), large_state=True
    )


def _parse_payments(records: DataFrame, prefix: str, condition: str) -> DataFrame:
    metadata_columns = [
        f"log_{field} AS {prefix}_{field}"
        for field in ("partition", "offset", "timestamp")
    ]
    return (
        parse_trip_records(records, TRIP_KEY)
        .dropna(subset=list(RIDE_KEY))
        .filter(is_finite("total_amount") & expr(condition))
        .selectExpr(*RIDE_KEY, "abs(total_amount) AS amount", *metadata_columns)
    )


def explode_refund_join_keys(records: DataFrame) -> DataFrame:
    """Replicate each refund for every `slot` and `salt` its charge can have (5 rows on average)."""
    refund_time = col("refund_timestamp")
    candidate_buckets = array(
        time_bucket(refund_time - _REFUND_WINDOW, _JOIN_SLOT_DURATION),
        time_bucket(refund_time, _JOIN_SLOT_DURATION),
    )
    candidate_refunds = records.filter(
        col("log_value").cast("string").rlike(_NEGATIVE_VALUE_PATTERN)
    )
    return (
        _parse_payments(candidate_refunds, "refund", "total_amount < 0")
        .withColumn("slot", explode(array_distinct(candidate_buckets)))
        .withColumn("salt", explode(lit(list(range(_CHARGE_SALT_BUCKETS)))))
    )


def match_quick_refunds(records: DataFrame) -> DataFrame:
    """Join each charge to the matching refunds sent at most an hour after it.

    The join key includes a four-hour time bucket, so duplicates sent far apart are never compared.
    To mitigate skew from heavily duplicated charges, charges are salted and refunds, which are
    rare, are replicated across all salt values.
    """
    salt = pmod(F.hash("charge_partition", "charge_offset"), lit(_CHARGE_SALT_BUCKETS))
    charges = _parse_payments(records, "charge", "total_amount > 0").withColumns(
        {
            "slot": time_bucket(col("charge_timestamp"), _JOIN_SLOT_DURATION),
            "salt": salt,
        }
    )
    refunds = explode_refund_join_keys(records)
    delay = col("refund_timestamp") - col("charge_timestamp")
    return (
        charges.join(refunds, [*RIDE_KEY, "amount", "slot", "salt"])
        .filter(delay.between(timedelta(0), _REFUND_WINDOW))
        .select(
            "charge_partition",
            "charge_offset",
            "refund_partition",
            "refund_offset",
            "amount",
            to_seconds(delay).alias("delay_seconds"),
        )
    )


def stream_refund_pairs(
    records: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Append each matched charge-refund pair to a Parquet folder once both records have arrived."""
    return run.into_folder(match_quick_refunds(records), folder, large_state=True)


def aggregate_fare_history(messages: DataFrame) -> DataFrame:
    """Return each trip's first and latest finite fare by producer timestamp, not arrival order."""
    version = struct("kafka_timestamp", "fare")
    first_version = F.min(version)
    latest_version = F.max(version)
    return (
        parse_fares(messages)
        .filter(is_finite("fare"))
        .groupBy("trip_id")
        .agg(
            first_version["fare"].alias("first_fare"),
            first_version["kafka_timestamp"].alias("first_seen"),
            latest_version["fare"].alias("current_fare"),
            latest_version["kafka_timestamp"].alias("last_seen"),
            count("*").alias("messages"),
        )
    )


def open_fare_history_table(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Open the output table of `stream_fare_history` for reading or writing."""
    return ChangeLogTable(spark, folder, FARE_HISTORY, ["trip_id"])


def stream_fare_history(
    messages: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the fare history of the trips updated by each micro-batch."""
    return run.upserting(aggregate_fare_history(messages), table, large_state=True)
