"""Audit log retention and offset gaps, and reconcile the log against bronze."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, octet_length, when

from tripstrata.functions.numbers import lookup_long, or_zero, sum_where
from tripstrata.functions.offsets import OffsetRanges, has_log_key
from tripstrata.functions.payloads import digest
from tripstrata.jobs.bronze import log_key_in_ranges, to_raw_rows
from tripstrata.operators.ordering import with_lag_values
from tripstrata.plans.checkpoints import TopicPosition
from tripstrata.schemas import INT, table_schema
from tripstrata.session import create_local_dataframe
from tripstrata.sources.log import Log, offset_extents

_PARTITION_KEY = ["topic", "log_partition"]
_PARTITION_OFFSET_COLUMNS = ["kafka_partition", "kafka_offset"]


def summarize_retention(records: DataFrame) -> DataFrame:
    """Return the offset range, volume and timestamp range of each topic partition."""
    return records.groupBy(*_PARTITION_KEY).agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
        count("*").alias("records"),
        count_if(col("log_value").isNull()).alias("null_values"),
        or_zero(F.sum(octet_length("log_value"))).alias("value_bytes"),
        F.min("log_timestamp").alias("oldest_time"),
        F.max("log_timestamp").alias("newest_time"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the offset gaps in each partition, with the timestamps of the adjacent records."""
    lagged_df = with_lag_values(
        records,
        _PARTITION_KEY,
        ["log_offset"],
        gap_start=col("log_offset") + 1,
        time_before=col("log_timestamp"),
    )
    return lagged_df.filter(col("log_offset") > col("gap_start")).select(
        *_PARTITION_KEY,
        "gap_start",
        (col("log_offset") - 1).alias("gap_end"),
        (col("log_offset") - col("gap_start")).alias("missing_offsets"),
        "time_before",
        col("log_timestamp").alias("time_after"),
    )


def _get_stored_offset_ranges(bronze: DataFrame, generation: int) -> dict[int, range]:
    stored_df = bronze.filter(has_log_key() & (col("kafka_generation") == generation))
    return offset_extents(stored_df, *_PARTITION_OFFSET_COLUMNS)


def _count_stored_copies(
    log: Log, topic: str, ranges: OffsetRanges, bronze: DataFrame, generation: int
) -> DataFrame:
    """Return the total copies, matching copies and minimum id in bronze for each record in `ranges`.

    Uses a union and aggregation instead of a join, so heavily duplicated records are partially
    aggregated before the shuffle.
    """
    ranges = {partition: offsets for partition, offsets in ranges.items() if offsets}
    payload_hash = digest("json_data").alias("payload")
    log_df = to_raw_rows(log.read(topic, ranges), generation).select(
        *_PARTITION_OFFSET_COLUMNS, payload_hash
    )
    stored_df = bronze.filter(log_key_in_ranges(ranges, generation))
    return (
        log_df.unionByName(
            stored_df.select(*_PARTITION_OFFSET_COLUMNS, payload_hash, "id"),
            allowMissingColumns=True,
        )
        .groupBy(*_PARTITION_OFFSET_COLUMNS, "payload")
        .agg(
            bool_or(col("id").isNull()).alias("is_logged"),
            count("id").alias("rows"),
            F.min("id").alias("id"),
        )
        .groupBy(*_PARTITION_OFFSET_COLUMNS)
        .agg(
            bool_or("is_logged").alias("has_record"),
            F.sum("rows").alias("copies"),
            sum_where(col("is_logged"), "rows").alias("equal_copies"),
            F.min("id").alias("first_bronze_id"),
        )
        .filter("has_record")
        .drop("has_record")
    )


def reconcile_log_with_bronze(
    log: Log, topic: str, bronze: DataFrame, position: TopicPosition
) -> DataFrame:
    """Return log records that are `missing`, `altered`, `doubled` or `uncommitted` in bronze.

    Records past both the committed position and the last stored offset are backlog and are not read.
    """
    stored_end_offsets = {
        p: offsets.stop
        for p, offsets in _get_stored_offset_ranges(bronze, position.generation).items()
    }
    ranges = {}
    for partition, offsets in log.extents(topic).items():
        processed_end = max(
            position.offsets.get(partition, 0),
            stored_end_offsets.get(partition, offsets.start),
        )
        ranges[partition] = range(offsets.start, min(offsets.stop, processed_end))
    committed_end = lookup_long(position.offsets, "kafka_partition", default=0)
    is_committed = col("kafka_offset") < committed_end
    copies = col("copies")
    finding = (
        when((copies == 0) & is_committed, "missing")
        .when(col("equal_copies") < copies, "altered")
        .when(copies > 1, "doubled")
        .when((copies == 1) & ~is_committed, "uncommitted")
    )
    return (
        _count_stored_copies(log, topic, ranges, bronze, position.generation)
        .select(
            *_PARTITION_OFFSET_COLUMNS,
            finding.alias("finding"),
            "copies",
            "first_bronze_id",
        )
        .filter(col("finding").isNotNull())
    )


def count_mismatched_records(
    log: Log, topic: str, bronze: DataFrame, generation: int
) -> DataFrame:
    """Count, per partition, the log records whose payload differs from bronze at the same offset.

    Offsets alone cannot reveal a recreated topic that has refilled past its checkpoint, but its
    payloads can. `is_suspect` is true if more than half of all compared records differ. Payloads
    are read only where the log and bronze offset ranges overlap.
    """
    log_ranges = log.extents(topic)
    stored_ranges = _get_stored_offset_ranges(bronze, generation)
    overlapping_ranges = {
        p: range(
            max(log_ranges[p].start, stored_ranges[p].start),
            min(log_ranges[p].stop, stored_ranges[p].stop),
        )
        for p in log_ranges.keys() & stored_ranges.keys()
    }
    mismatched_offset = when(col("equal_copies") == 0, col("kafka_offset"))
    counts_df = (
        _count_stored_copies(log, topic, overlapping_ranges, bronze, generation)
        .filter(col("copies") > 0)
        .groupBy("kafka_partition")
        .agg(
            count("*").alias("compared"),
            count(mismatched_offset).alias("differing"),
            F.min(mismatched_offset).alias("first_differing_offset"),
        )
    )
    partitions_df = create_local_dataframe(
        bronze.sparkSession,
        [{"kafka_partition": partition} for partition in log_ranges],
        table_schema(kafka_partition=INT),
    )
    topic_window = Window.partitionBy()
    is_majority_mismatched = (
        F.sum(2 * col("differing") - col("compared")).over(topic_window) > 0
    )
    return (
        partitions_df.join(counts_df, "kafka_partition", "left")
        .fillna(0, ["compared", "differing"])
        .withColumn("is_suspect", is_majority_mismatched)
    )


def was_silently_reset(
    log: Log, topic: str, bronze: DataFrame, generation: int
) -> bool:
    """Return whether payload mismatches indicate the topic was recreated since this generation."""
    return (
        not count_mismatched_records(log, topic, bronze, generation)
        .filter("is_suspect")
        .isEmpty()
    )
