"""Publish trips from source files to the log, one JSON record per trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tripstrata.functions.numbers import lookup_long
from tripstrata.functions.payloads import serialize_trip
from tripstrata.functions.times import time_literal, utc_now
from tripstrata.jobs.files import conform_to_trip_schema
from tripstrata.operators.ordering import with_row_numbers
from tripstrata.schemas import FILE_POSITION, LOG, table_schema
from tripstrata.sources.log import Log

# A Parquet log also stores the source file and row of each published record.
PUBLISHED_SCHEMA = table_schema(LOG, FILE_POSITION)

_DEFAULT_TOPIC_PARTITIONS = 24


def publish_trips(
    files: DataFrame, log: Log, topic: str, num_partitions: int | None = None
) -> None:
    """Append one null-keyed record per trip to a topic, using its existing partitions by default.

    Rows are hash-partitioned by file position, so a large file does not cause skew. Within each
    partition, offsets continue from the end offset without gaps and preserve each file's row order.
    """
    offset_ranges = log.extents(topic) if log.exists() else {}
    end_offsets = {
        partition: offsets.stop for partition, offsets in offset_ranges.items()
    }
    num_partitions = num_partitions or (
        max(end_offsets) + 1 if end_offsets else _DEFAULT_TOPIC_PARTITIONS
    )
    partition = pmod(F.hash(*FILE_POSITION.names), lit(num_partitions))
    numbered_trips = with_row_numbers(
        conform_to_trip_schema(files).withColumn("log_partition", partition),
        keys=["log_partition"],
        order=FILE_POSITION.names,
        name="place",
        start=0,
    )
    log_columns = {
        "log_offset": col("place")
        + lookup_long(end_offsets, "log_partition", default=0),
        "topic": lit(topic),
        "log_key": lit(None).cast("binary"),
        "log_value": serialize_trip().cast("binary"),
        "log_timestamp": time_literal(utc_now()),
    }
    log.append(numbered_trips.withColumns(log_columns).select(*PUBLISHED_SCHEMA.names))
