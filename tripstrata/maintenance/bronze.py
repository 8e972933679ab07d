"""Bronze maintenance: restore missing records, backfill log keys and archive processed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    octet_length,
    when,
)

from tripstrata.functions.numbers import lookup_long, sum_where
from tripstrata.functions.offsets import has_log_key
from tripstrata.functions.payloads import digest, parse_trips, trip_digest
from tripstrata.jobs.bronze import append_raw_rows, log_key_in_ranges, to_raw_rows
from tripstrata.operators.joins import lookup_join, exclude_existing_rows
from tripstrata.operators.ordering import with_row_numbers
from tripstrata.plans.backlog import filter_after_position, get_max_id
from tripstrata.plans.checkpoints import JobPositions, TopicPosition
from tripstrata.plans.offsets import committed_ranges
from tripstrata.schemas import LOG_KEY, LOG_POSITION_COLUMNS
from tripstrata.scratch import materialize, materialize_with_metric
from tripstrata.sources.log import Log
from tripstrata.sources.tables import Table, Wanted


def restore_missing_records(
    log: Log, topic: str, bronze: Table, silver: Table, checkpoints: Table
) -> DataFrame:
    """Append committed records missing from both bronze and silver, and return the new rows.

    Regular loads never reread these records. Their new ids are above the silver checkpoint, so the
    next silver load picks them up. A record found only in silver was archived or purged, not lost.
    Rows without a log key are also checked: bronze rows via `recover_log_keys`, and orphaned silver
    rows by trip values, provided their partition and offset do not conflict.
    """
    positions = JobPositions(checkpoints.read())
    position = positions.of_topic(topic)
    bronze_df = bronze.read()
    silver_df = silver.read()
    ranges = committed_ranges(log.extents(topic), position)
    generation = position.generation
    key_columns = LOG_KEY.names
    raw = to_raw_rows(log.read(topic, ranges), generation)
    existing_keys = recover_log_keys(bronze_df, log.records(topic), generation).select(
        *key_columns
    )
    for df in (bronze_df, silver_df):
        existing_keys = existing_keys.union(
            df.filter(log_key_in_ranges(ranges, generation)).select(*key_columns)
        )
    unmatched = lookup_join(
        raw,
        raw.select(*key_columns).join(
            existing_keys.distinct(), key_columns, "left_anti"
        ),
        key_columns,
    )
    missing = _exclude_silver_orphan_matches(
        materialize(unmatched), bronze_df, silver_df
    )
    max_bronze_id = get_max_id(silver_df, positions.silver, "bronze_id")
    after_id, _ = append_raw_rows(bronze, missing, ranges, generation, max_bronze_id)
    return filter_after_position(bronze.read(), after_id)


def _exclude_silver_orphan_matches(
    raw: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Drop raw rows whose trip matches a silver row with neither a log key nor a bronze row."""
    has_position = isnotnull("kafka_partition") & isnotnull("kafka_offset")
    content_digest = trip_digest(
        when(has_position, concat_ws(" ", *LOG_POSITION_COLUMNS))
    ).alias("content")
    digest_variants = explode(array(content_digest, trip_digest(lit(None)))).alias(
        "content"
    )
    raw_digests = materialize(
        parse_trips(raw).select(*LOG_POSITION_COLUMNS, digest_variants)
    )
    keyless = silver.filter(~has_log_key()).select("id", "bronze_id", content_digest)
    silver_matches = lookup_join(
        keyless, raw_digests.select("content").distinct(), ["content"], spread_by="id"
    )
    bronze_ids = bronze.selectExpr("id AS bronze_id")
    orphans = (
        silver_matches.drop("id").distinct().join(bronze_ids, "bronze_id", "left_anti")
    )
    raw_matches = lookup_join(
        raw_digests, orphans.select("content").distinct(), ["content"], "kafka_offset"
    )
    return lookup_join(
        raw,
        raw_matches.select(*LOG_POSITION_COLUMNS).distinct(),
        LOG_POSITION_COLUMNS,
        how="left_anti",
    )


def recover_log_keys(
    bronze: DataFrame, records: DataFrame, generation: int
) -> DataFrame:
    """Match each bronze row without a log key to its source log record.

    The nth keyless row with a given payload matches the nth record with that payload, so no record
    is used twice. The outcome is `filled`, `duplicate` if bronze already contains that record's
    key, or `unmatched`.
    """
    payload_digest = digest("json_data").alias("payload")
    keyless = materialize(bronze.filter(~has_log_key()).select("id", payload_digest))
    keyless_with_payload = keyless.dropna()
    log_rows = to_raw_rows(records, generation).select(payload_digest, *LOG_KEY.names)
    candidates = materialize(
        lookup_join(
            log_rows,
            keyless_with_payload.select("payload").distinct(),
            ["payload"],
            "kafka_offset",
        )
    )
    pairs = with_row_numbers(keyless_with_payload, ["payload"], ["id"], "nth").join(
        with_row_numbers(
            candidates, ["payload"], ["kafka_partition", "kafka_offset"], "nth"
        ),
        ["payload", "nth"],
    )
    existing_keys = (
        bronze.filter(col("kafka_generation") == generation)
        .select(*LOG_KEY.names, lit("duplicate").alias("outcome"))
        .distinct()
    )
    matched = pairs.join(existing_keys, LOG_KEY.names, "left").fillna(
        {"outcome": "filled"}
    )
    return (
        keyless.select("id")
        .join(matched.select("id", *LOG_KEY.names, "outcome"), "id", "left")
        .fillna({"outcome": "unmatched"})
    )


def backfill_log_keys(
    log: Log, topic: str, bronze: Table, checkpoints: Table
) -> DataFrame:
    """Backfill recovered log keys, delete duplicate keyless rows, and return each row's outcome."""
    bronze_df = bronze.read()
    generation = JobPositions(checkpoints.read()).of_topic(topic).generation
    is_matched = col("outcome") != "unmatched"
    outcomes, matched_count = materialize_with_metric(
        recover_log_keys(bronze_df, log.records(topic), generation),
        count_if(is_matched),
    )
    if matched_count:
        keyless = bronze_df.filter(~has_log_key()).select("id", "json_data")
        backfilled = lookup_join(keyless, outcomes.filter("outcome = 'filled'"), ["id"])
        bronze.exchange(outcomes.filter(is_matched).select("id"), backfilled)
    return outcomes


def _is_replayable(position: TopicPosition) -> Column:
    """Return whether a load may reread a row's record and so needs the row for deduplication."""
    generation = col("kafka_generation")
    is_uncommitted = col("kafka_offset") >= lookup_long(
        position.offsets, "kafka_partition", default=0
    )
    is_current = generation == position.generation
    is_newer = generation > position.generation
    return has_log_key() & (is_newer | (is_current & is_uncommitted))


def archive_bronze(
    topic: str, bronze: Table, silver: Table, checkpoints: Table, archive: Table
) -> None:
    """Move rows that are committed to silver and no longer replayable to the archive.

    Rows are deleted from bronze only after being read back from the archive, so the job is safe to
    interrupt and rerun. Only the files containing those rows are rewritten.
    """
    positions = JobPositions(checkpoints.read())
    bronze_df = bronze.read()
    is_committed = col("id") <= positions.silver
    is_candidate = is_committed & ~_is_replayable(positions.of_topic(topic))
    candidates = bronze_df.filter(is_candidate)
    candidate_count, min_id, max_id = candidates.agg(
        count("*"), F.min("id"), F.max("id")
    ).first()
    if not candidate_count:
        return
    in_range = col("id").between(min_id, max_id)

    def read_archived_ids() -> DataFrame:
        return archive.read(Wanted(min_id - 1, max_id)).filter(in_range).select("id")

    # Nearly all candidates are in silver, so it is cheaper to materialize the ids that are not.
    parsed_ids = (
        silver.read().select(col("bronze_id").alias("id")).filter(in_range).distinct()
    )
    unparsed_ids, unparsed_count = materialize_with_metric(
        candidates.select("id").join(parsed_ids, "id", "left_anti"), count("*")
    )
    if unparsed_count < candidate_count:
        rows_to_archive = lookup_join(candidates, unparsed_ids, ["id"], how="left_anti")
        archive.append(exclude_existing_rows(rows_to_archive, read_archived_ids()))
        bronze.delete(
            candidates.select("id").join(read_archived_ids(), "id", "left_semi")
        )


def retention_report(bronze: DataFrame, archive: DataFrame) -> DataFrame:
    """Summarize archived and retained rows per generation and partition."""
    group_columns = ["kafka_generation", "kafka_partition"]
    retained = bronze.select(*group_columns, col("id").alias("kept_id"))
    archived = archive.select(*group_columns, octet_length("json_data").alias("bytes"))
    is_archived = col("kept_id").isNull()
    return (
        retained.unionByName(archived, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            count_if(is_archived).alias("archived_rows"),
            count("kept_id").alias("kept_rows"),
            sum_where(is_archived, "bytes").alias("archived_bytes"),
            F.min("kept_id").alias("first_kept_id"),
        )
    )
