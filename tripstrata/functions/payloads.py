"""JSON payload parsing and serialization.

Parsing never fails or drops a row. Top-level keys must match exactly, and duplicate keys use the
last value. A missing key, type mismatch or invalid timestamp yields null for that field. Null,
malformed or non-object JSON yields null for all fields. NaN is a valid value.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    length,
    lit,
    map_entries,
    rpad,
    sha2,
    struct,
    to_json,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.types import StructField, StructType

from tripstrata.schemas import (
    DOUBLE,
    FARE_FIELDS,
    STRING,
    TIME,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    Field,
)

# A cast alone would also accept "2024" or "2024-1-5" as a timestamp.
_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,9})?\z"
_WHOLE_SECOND_LENGTH = len("2024-01-01 00:00:00")
_MICROSECOND_LENGTH = len("2024-01-01 00:00:00.000000")


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS[.ffffff]` with a space or T separator. Other input yields null."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast(TIME))


def format_timestamp(timestamp: Column) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS`, with six fractional digits if the fraction is nonzero."""
    text = timestamp.cast("string")
    has_fraction = length(text) > _WHOLE_SECOND_LENGTH
    return when(has_fraction, rpad(text, _MICROSECOND_LENGTH, "0")).otherwise(text)


def parse_payload(
    df: DataFrame, payload: Column | str, fields: Sequence[Field]
) -> DataFrame:
    """Parse the JSON in `payload` and add one typed column per field."""
    schema = StructType(
        [
            StructField(field.key, STRING if field.type == TIME else field.type)
            for field in fields
        ]
    )
    # Spark inlines a projected expression into every filter on its result. A generator acts as
    # an optimization barrier, so each payload is parsed exactly once.
    values = inline(array(from_json(payload, schema)))
    parsed_df = df.select("*", values.alias(*(field.column for field in fields)))
    timestamp_columns = [field.column for field in fields if field.type == TIME]
    return parsed_df.withColumns(
        {name: parse_timestamp(col(name)) for name in timestamp_columns}
    )


def parse_trips(
    df: DataFrame,
    columns: Collection[str] = TRIP_COLUMNS,
    payload: Column | str = "json_data",
) -> DataFrame:
    """Add trip columns parsed from a JSON payload. Requesting fewer columns is faster."""
    return parse_payload(
        df, payload, [field for field in TRIP_FIELDS if field.column in columns]
    )


def parse_trip_records(
    records: DataFrame, columns: Collection[str] = TRIP_COLUMNS
) -> DataFrame:
    """Add trip columns parsed from log record values."""
    return parse_trips(records, columns, col("log_value").cast("string"))


def parse_fares(messages: DataFrame) -> DataFrame:
    """Extract trip id, fare and timestamp from raw fare messages, dropping those with no trip id."""
    return (
        parse_payload(messages, "kafka_value", FARE_FIELDS)
        .filter(col("trip_id").isNotNull())
        .select("trip_id", "fare", "kafka_timestamp")
    )


def serialize_trip() -> Column:
    """Serialize a row's trip columns as a JSON object, including null fields."""
    values = [
        (
            format_timestamp(col(column)) if dtype == TIME else col(column).cast(dtype)
        ).alias(key)
        for key, dtype, column in TRIP_FIELDS
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def parse_payload_entries(payload: Column | str) -> Column:
    """Return a payload's top-level (key, value) string pairs in order, or null for a non-object."""
    return map_entries(from_json(payload, "map<string,string>"))


def get_last_entry(entries: Column | str, key: str) -> Column:
    """Return the last entry for a key, or null if the key is absent."""
    return try_element_at(F.filter(entries, lambda entry: entry["key"] == key), lit(-1))


def digest(payload: Column | str) -> Column:
    """Hash the full payload with SHA-256 so only 32 bytes are shuffled. Null input yields null."""
    return unhex(sha2(payload, 256))


def trip_digest(*extra_columns: Column | str) -> Column:
    """Hash a row's trip columns and any extra columns. Null matches null and NaN matches NaN."""
    # Adding zero normalizes -0.0 to 0.0.
    values = [
        col(name) + 0.0 if dtype == DOUBLE else col(name)
        for _, dtype, name in TRIP_FIELDS
    ]
    values += [
        col(value) if isinstance(value, str) else value for value in extra_columns
    ]
    return digest(to_json(array(*(value.cast(STRING) for value in values))))
