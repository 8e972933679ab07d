"""Bronze ingestion: store each log record exactly once, as raw text with its log key."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripstrata.functions.numbers import lookup_long
from tripstrata.functions.offsets import OffsetRanges, within_ranges
from tripstrata.operators.joins import exclude_existing_rows
from tripstrata.plans.backlog import (
    LoadCounts,
    filter_after_position,
    get_max_id,
    prepare_append,
)
from tripstrata.plans.checkpoints import ProgressTracker
from tripstrata.plans.offsets import LoadPlan, plan_from_log
from tripstrata.schemas import LOG_KEY
from tripstrata.sources.log import Log
from tripstrata.sources.tables import Table, Wanted

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeLoadResult:
    """Per-partition results of a load, which appended exactly the rows with ids above `after_id`."""

    plan: LoadPlan
    after_id: int
    counts: Mapping[int, LoadCounts]


def to_raw_rows(records: DataFrame, generation: int) -> DataFrame:
    """Convert log records to rows containing the raw payload text and log key."""
    return records.select(
        col("log_value").cast("string").alias("json_data"),
        col("log_partition").alias("kafka_partition"),
        col("log_offset").alias("kafka_offset"),
        lit(generation).alias("kafka_generation"),
    )


def log_key_in_ranges(ranges: OffsetRanges, generation: int) -> Column:
    """Check whether a stored row's log key matches the given generation and offset ranges."""
    is_current = col("kafka_generation") == generation
    return is_current & within_ranges(ranges, "kafka_partition", "kafka_offset")


def read_candidate_rows(
    bronze: Table, ranges: OffsetRanges, generation: int, after_id: int
) -> DataFrame:
    """Read a superset of the rows that are in the offset ranges or have an id above `after_id`."""
    first_offset = min((offsets.start for offsets in ranges.values()), default=0)
    return bronze.read(
        Wanted(after_id, generation=generation, first_offset=first_offset)
    )


def summarize_missing_records(
    log: Log, topic: str, bronze_df: DataFrame, ranges: OffsetRanges, generation: int
) -> dict[int, tuple[int, int]]:
    """Return (minimum offset, count) per partition for records in `ranges` missing from bronze."""
    existing_keys = bronze_df.filter(log_key_in_ranges(ranges, generation)).select(
        *LOG_KEY.names
    )
    missing_df = to_raw_rows(log.read(topic, ranges), generation).join(
        existing_keys, LOG_KEY.names, "left_anti"
    )
    stats = (
        missing_df.groupBy("kafka_partition")
        .agg(F.min("kafka_offset"), F.count("*"))
        .collect()
    )
    return {partition: (min_offset, count) for partition, min_offset, count in stats}


def append_raw_rows(
    bronze: Table,
    raw_df: DataFrame,
    ranges: OffsetRanges,
    generation: int,
    id_floor: int,
) -> tuple[int, bool]:
    """Append raw rows from the given offset ranges, skipping those already in bronze.

    New ids are greater than `id_floor` and all existing ids. Returns that exclusive lower bound
    and whether bronze already had rows in the ranges. Each partition's offset range maps to its
    own block of ids, so ids are unique, increase with the offset, require no shuffle, and are
    deterministic across task retries.
    """
    existing_df = read_candidate_rows(bronze, ranges, generation, id_floor)
    in_ranges = log_key_in_ranges(ranges, generation)
    after_id, overlap_size = prepare_append(
        existing_df, LOG_KEY.names, in_ranges, id_floor
    )
    new_df = exclude_existing_rows(
        raw_df, existing_df.filter(in_ranges).select(*LOG_KEY.names), overlap_size
    )
    id_shifts, next_id = {}, after_id + 1
    for partition, offsets in sorted(ranges.items()):
        id_shifts[partition] = next_id - offsets.start
        next_id += len(offsets)
    row_id = col("kafka_offset") + lookup_long(id_shifts, "kafka_partition")
    bronze.append(new_df.withColumn("id", row_id))
    return after_id, overlap_size > 0


def load_bronze(
    log: Log,
    topic: str,
    bronze: Table,
    checkpoints: Table,
    *,
    silver: Table | None = None,
    known_reset: bool = False,
) -> BronzeLoadResult:
    """Load a topic from its committed offsets to its current end offsets, then commit them.

    End offsets are captured once, so records arriving during the load are left for the next run.
    A run that failed before committing is safe to retry because existing log keys are skipped.

    If `silver` is given, new ids also avoid those of purged bronze rows that silver references.
    `known_reset` starts a new generation for a topic that was recreated and has already grown
    past its checkpoint, which cannot be detected from offsets alone.
    """
    progress = ProgressTracker(checkpoints)
    committed = progress.of_topic(topic)
    plan = plan_from_log(log, topic, committed, known_reset)
    generation = plan.target.generation
    after_id = progress.silver
    if plan.is_reset:
        logger.warning("%s was made anew; starting generation %d", topic, generation)
    if plan.expired:
        logger.warning(
            "offsets of %s expired unread, by partition: %s", topic, plan.expired
        )
    received_counts = written_counts = {}
    if plan.ranges:
        if silver:
            after_id = get_max_id(silver.read(), after_id, "bronze_id")
        raw_df = to_raw_rows(log.read(topic, plan.ranges), generation)
        after_id, has_overlap = append_raw_rows(
            bronze, raw_df, plan.ranges, generation, after_id
        )
        # Re-read the log only if some records were already in bronze.
        written_counts = _count_rows_per_partition(
            filter_after_position(bronze.read(Wanted(after_id)), after_id)
        )
        received_counts = (
            _count_rows_per_partition(raw_df) if has_overlap else written_counts
        )
    else:
        after_id = get_max_id(bronze.read(Wanted(after_id)), after_id)
    if plan.target != committed:
        progress.commit_topic(topic, plan.target)
    counts = {}
    for partition in sorted(plan.target.offsets):
        received = received_counts.get(partition, 0)
        written = written_counts.get(partition, 0)
        counts[partition] = LoadCounts(
            received, received - written, written, plan.expired.get(partition, 0)
        )
    logger.info(
        "bronze loaded %s: %s", topic, LoadCounts(*map(sum, zip(*counts.values())))
    )
    return BronzeLoadResult(plan, after_id, counts)


def _count_rows_per_partition(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("kafka_partition").count().collect())
