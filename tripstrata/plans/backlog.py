"""Backlog measurement for each stage and serial id assignment for new rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, when

from tripstrata.functions.numbers import or_zero, sum_where
from tripstrata.functions.times import with_trip_date
from tripstrata.operators.joins import row_bytes
from tripstrata.operators.ordering import with_row_numbers
from tripstrata.plans.checkpoints import GOLD_JOB, SILVER_JOB, JobPositions


class Backlog(NamedTuple):
    """Count and id range of the rows after a checkpoint. Both ids are None if there are none."""

    rows: int
    first_id: int | None
    last_id: int | None


class LoadCounts(NamedTuple):
    """Row counts for a load, plus the number of offsets that expired before being read."""

    received_rows: int = 0
    skipped_rows: int = 0
    written_rows: int = 0
    expired_offsets: int = 0


def filter_after_position(df: DataFrame, position: int) -> DataFrame:
    """Return rows with `id` > `position`. Predicate pushdown skips older files and index ranges."""
    return df.filter(col("id") > position)


def measure_backlog(df: DataFrame, position: int) -> Backlog:
    """Compute the count and id range of the rows after `position` in one pass."""
    return Backlog(
        *filter_after_position(df, position)
        .agg(count("*"), F.min("id"), F.max("id"))
        .first()
    )


def backlog_by_date(silver: DataFrame, position: int) -> DataFrame:
    """Return the count and id range of rows after `position` per pickup date, including null."""
    return (
        with_trip_date(filter_after_position(silver, position))
        .groupBy("trip_date")
        .agg(
            count("*").alias("new_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def get_max_id(df: DataFrame, lower_bound: int = 0, id_col: str = "id") -> int:
    """Return the maximum id, or `lower_bound` if none exceeds it. A tight bound prunes old rows."""
    max_id = df.filter(col(id_col) > lower_bound).agg(F.max(id_col)).first()[0]
    return lower_bound if max_id is None else max_id


def prepare_append(
    existing_df: DataFrame,
    key_cols: Sequence[str],
    overlap_filter: Column,
    lower_bound: int,
) -> tuple[int, int]:
    """Return the id that new ids must exceed and the keys' byte size for `exclude_existing_rows`.

    `overlap_filter` selects the existing rows that a previous attempt could have written. Both
    values are computed in one pass, and predicate pushdown skips data that contains neither
    overlapping rows nor an id above `lower_bound`.
    """
    max_id = greatest(F.max("id"), lit(lower_bound))
    size_bytes = sum_where(overlap_filter, row_bytes(existing_df.select(*key_cols)))
    return tuple(
        existing_df.filter(overlap_filter | (col("id") > lower_bound))
        .agg(max_id, size_bytes)
        .first()
    )


def with_serial_ids(df: DataFrame, order: Sequence[str], after_id: int) -> DataFrame:
    """Add consecutive ids from `after_id` + 1, ordered by `order`, like a database sequence."""
    return with_row_numbers(df, [], order, "id", start=after_id + 1)


def stage_backlogs(
    history: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Report the latest commit, source row count and backlog of the silver and gold jobs."""
    positions = JobPositions(history)

    def summarize_backlog(job: str, position: int, source_df: DataFrame) -> DataFrame:
        pending_id = when(col("id") > position, col("id"))
        return source_df.agg(
            lit(job).alias("job_name"),
            lit(position).cast("long").alias("last_processed_id"),
            count("*").alias("source_rows"),
            or_zero(F.max("id")).alias("max_id"),
            count(pending_id).alias("pending_rows"),
            F.min(pending_id).alias("first_pending_id"),
        )

    backlogs = summarize_backlog(SILVER_JOB, positions.silver, bronze).unionByName(
        summarize_backlog(GOLD_JOB, positions.gold, silver)
    )
    last_runs = history.groupBy("job_name").agg(
        *(max_by(name, "commit_id").alias(name) for name in ("last_run", "status"))
    )
    job_col, position_col, *metric_cols = backlogs.columns
    return backlogs.join(last_runs, job_col, "left").select(
        job_col, position_col, "last_run", "status", *metric_cols
    )
