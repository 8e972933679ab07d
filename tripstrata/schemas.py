"""Schemas for the JSON payloads and all stored tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()


class Field(NamedTuple):
    """A top-level JSON key with its data type and target column."""

    key: str
    type: DataType
    column: str


def payload_fields(**types: DataType) -> tuple[Field, ...]:
    """Build fields that map each JSON key to its lowercase column name."""
    return tuple(Field(key, data_type, key.lower()) for key, data_type in types.items())


def table_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate the schemas in `parts` and append `columns` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RIDES_TOPIC = "taxi-rides"
FARES_TOPIC = "taxi-fares"

# Trip payload fields, with the spelling and order used by the taxi meters.
TRIP_FIELDS = payload_fields(
    VendorID=INT,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    RatecodeID=DOUBLE,
    store_and_fwd_flag=STRING,
    PULocationID=INT,
    DOLocationID=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    Airport_fee=DOUBLE,
)

# Fare payload fields.
FARE_FIELDS = payload_fields(trip_id=INT, fare=DOUBLE)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")
TRIP_COLUMNS = tuple(field.column for field in TRIP_FIELDS)

# A ride is one journey. Its charge and refund are separate trip records with different amounts.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_COLUMNS)
TRIP_KEY = (*RIDE_KEY, "total_amount")

# Charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Offsets reset when a topic is recreated, so the key needs the generation to be unique.
LOG_KEY = table_schema(kafka_partition=INT, kafka_offset=LONG, kafka_generation=INT)
LOG_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

LOG = table_schema(
    log_offset=LONG,
    log_partition=INT,
    topic=STRING,
    log_key=BINARY,
    log_value=BINARY,
    log_timestamp=TIME,
)
TRIP = table_schema(**{field.column: field.type for field in TRIP_FIELDS})
FILE_POSITION = table_schema(file_name=STRING, file_row=LONG)
TRIP_FILE = table_schema(FILE_POSITION, TRIP)
BRONZE = table_schema(table_schema(id=LONG, json_data=STRING), LOG_KEY)
SILVER = table_schema(table_schema(id=LONG), TRIP, LOG_KEY, bronze_id=LONG)
GOLD = table_schema(
    trip_date=DATE,
    total_trips=LONG,
    total_revenue=DOUBLE,
    average_fare=DOUBLE,
    average_trip_distance=DOUBLE,
    average_tip=DOUBLE,
    total_passengers=DOUBLE,
)
CHECKPOINTS = table_schema(
    commit_id=LONG,
    job_name=STRING,
    topic=STRING,
    kafka_partition=INT,
    last_processed_id=LONG,
    last_processed_offset=LONG,
    kafka_generation=INT,
    last_run=TIME,
    status=STRING,
)
LAKE_BRONZE = table_schema(kafka_key=STRING, kafka_value=STRING, kafka_timestamp=TIME)
LAKE_SILVER = table_schema(trip_id=LONG, fare=DOUBLE, kafka_timestamp=TIME)
