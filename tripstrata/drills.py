"""Fault injection for verifying that a restarted job neither loses nor duplicates data.

Jobs contain no fault injection logic. A drill either passes them a table wrapper that fails at a
critical point, or splits a stream's input across several runs.
"""

import logging
import math
import uuid
from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata.scratch import create_scratch_folder
from tripstrata.snapshot import TABLES, Snapshot
from tripstrata.sources.arrivals import read_parquet_stream
from tripstrata.sources.database import Database
from tripstrata.sources.log import Log, ParquetLog
from tripstrata.sources.tables import Table, Wanted

logger = logging.getLogger(__name__)

_MICRO_BATCHES = 3
_MIN_ROWS_PER_FILE = 20_000

Source = TypeVar("Source")


class PlannedStop(RuntimeError):
    """A failure injected by a drill."""


class FailBeforeCommitTable:
    """Checkpoint table wrapper that fails each job's first commit, after its data is written."""

    def __init__(self, checkpoints: Table):
        self._checkpoints = checkpoints
        self._stopped_jobs: set[str] = set()

    def read(self) -> DataFrame:
        return self._checkpoints.read()

    def append(self, commits: DataFrame) -> None:
        job_name = commits.first().job_name
        if job_name not in self._stopped_jobs:
            self._stopped_jobs.add(job_name)
            raise PlannedStop(f"{job_name} stopped between its write and its commit")
        self._checkpoints.append(commits)


class FailAfterWriteTable:
    """Table wrapper that fails once, after a write but before the stream can checkpoint."""

    def __init__(self, table: Table, after_writes: int = 1):
        self._table = table
        self._writes_left = after_writes

    def read(self, read_filter: Wanted | None = None) -> DataFrame:
        return self._table.read(read_filter)

    def append(self, rows: DataFrame) -> None:
        self._table.append(rows)
        self._count_write()

    def upsert(self, rows: DataFrame) -> None:
        self._table.upsert(rows)
        self._count_write()

    def replace(self, rows: DataFrame) -> None:
        self._table.replace(rows)
        self._count_write()

    def delete(self, rows: DataFrame) -> None:
        self._table.delete(rows)
        self._count_write()

    def exchange(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        self._table.exchange(old_rows, new_rows)
        self._count_write()

    def _count_write(self) -> None:
        self._writes_left -= 1
        if self._writes_left == 0:
            raise PlannedStop("stopped after a write")


class TruncatedLog(ParquetLog):
    """A log truncated at each partition's midpoint offset to simulate an earlier state."""

    def extents(
        self, topic: str, positions: Mapping[int, int] | None = None
    ) -> dict[int, range]:
        return {
            partition: range(offsets.start, (offsets[0] + offsets[-1]) // 2 + 1)
            for partition, offsets in super().extents(topic).items()
        }


def create_scratch_namespace(spark: SparkSession) -> tuple[Database, str]:
    """Return a database and a unique prefix for scratch table names."""
    database = Database.configured(spark)
    if database is None:
        logger.warning("no database is configured; rehearsing on an embedded one")
        database = Database.embedded(spark)
    return database, f"rehearsal_{uuid.uuid4().hex[:12]}_"


def stream_table_with_restart(
    snapshot: Snapshot, table: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay a full snapshot table in micro-batches, restarting the query partway through.

    `start_query` is called several times and must always use the same checkpoint location.
    """
    folder, run_options = _arrivals(snapshot, table)
    for options in run_options:
        _run_until_caught_up(
            start_query,
            read_parquet_stream(snapshot.spark, folder, TABLES[table], **options),
        )


def stream_log_with_restart(
    snapshot: Snapshot, start_query: Callable[[Log], StreamingQuery]
) -> None:
    """Like `stream_table_with_restart`, for a stream that reads the snapshot's message log."""
    folder, run_options = _arrivals(snapshot, "trip_log")
    for options in run_options:
        _run_until_caught_up(start_query, ParquetLog(snapshot.spark, folder, **options))


def open_micro_batched_log(snapshot: Snapshot) -> Log:
    """Open the snapshot's message log, configured to stream in two micro-batches."""
    folder, files = _prepare_stream_files(snapshot, "trip_log")
    return ParquetLog(
        snapshot.spark, folder, maxFilesPerTrigger=str(math.ceil(len(files) / 2))
    )


def await_injected_failure(query: StreamingQuery) -> bool:
    """Wait for a query and return whether an injected failure stopped it. Re-raise other errors."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        return True
    return False


def _run_until_caught_up(
    start_query: Callable[[Source], StreamingQuery], source: Source
) -> None:
    """Run a streaming query until it catches up, restarting once after an injected failure."""
    if await_injected_failure(start_query(source)):
        start_query(source).awaitTermination()


def _arrivals(snapshot: Snapshot, table: str) -> tuple[str, list[dict[str, str]]]:
    """Return an input folder and file source options for two runs: the first file, then the rest."""
    folder, files = _prepare_stream_files(snapshot, table)
    first_file = min(files).rpartition("/")[2]
    files_per_batch = max(math.ceil((len(files) - 1) / (_MICRO_BATCHES - 1)), 1)
    return folder, [
        {"pathGlobFilter": first_file},
        {"maxFilesPerTrigger": str(files_per_batch)},
    ]


def _prepare_stream_files(snapshot: Snapshot, table: str) -> tuple[str, list[str]]:
    """Return the table's folder and files, using a split scratch copy if it has too few files."""
    spark, df = snapshot.spark, snapshot.read(table)
    files = df.inputFiles()
    if len(files) >= _MICRO_BATCHES:
        return snapshot.path(table), files
    rows_per_batch = math.ceil(df.count() / _MICRO_BATCHES)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    folder = f"{create_scratch_folder(spark)}/{table}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return folder, spark.read.schema(df.schema).parquet(folder).inputFiles()
