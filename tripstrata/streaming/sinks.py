"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripstrata.operators.joins import exclude_existing_rows
from tripstrata.session import default_conf, is_local_mode
from tripstrata.sources.folders import Folder
from tripstrata.sources.tables import Table

BatchWriter = Callable[[DataFrame, int], None]

# Without a watermark, state is never evicted, so state that grows with trip volume must be on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    The query checkpoints to `checkpoint_folder` and resumes from there. With an `interval` such
    as "30 seconds" it runs until stopped; without one it processes the available data and stops.
    """

    checkpoint_folder: str
    interval: str | None = None

    def within(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subfolder, for a source that has been reset."""
        return replace(self, checkpoint_folder=f"{self.checkpoint_folder}/{name}")

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint has any offsets to resume from."""
        return Folder(spark, self.checkpoint_folder).contains("offsets/[0-9]*")

    def into_folder(
        self, rows: DataFrame, path: str, large_state: bool = False
    ) -> StreamingQuery:
        """Append to a Parquet folder. Spark's file sink lists each committed file exactly once."""
        writer = rows.writeStream.format("parquet").option("path", path)
        return self._start(rows, writer, large_state)

    def for_each_batch(
        self, rows: DataFrame, write_batch: BatchWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `write_batch`; it must be idempotent."""
        writer = rows.writeStream.outputMode("update").foreachBatch(write_batch)
        return self._start(rows, writer, large_state)

    def upserting(
        self, rows: DataFrame, table: Table, large_state: bool = False
    ) -> StreamingQuery:
        """Upsert the updated rows of an aggregation.

        A replay starts from the state saved before its micro-batch and writes the same rows again.
        """
        return self.for_each_batch(
            rows, lambda updated_rows, _: table.upsert(updated_rows), large_state
        )

    def _start(
        self, rows: DataFrame, writer: DataStreamWriter, large_state: bool
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint_folder
        )
        spark = rows.sparkSession
        defaults = dict(_ROCKSDB_STATE_STORE_CONF) if large_state else {}
        if is_local_mode(spark):
            # Spark never coalesces state partitions, and the default 200 is too many in local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_conf(spark, defaults):
            return writer.start()


class IdempotentAppendWriter:
    """Idempotently appends micro-batches to a table that has a `batch_id` column.

    Only the first micro-batch after startup can be a replay, so only that batch is deduplicated by
    `key` against the previous attempt's output, which may be complete, partial or empty.
    """

    def __init__(self, table: Table, key: Sequence[str]):
        self._table = table
        self._key = list(key)
        self._may_be_replay = True

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        if self._may_be_replay:
            # Wrap the key columns in a struct for null-safe equality.
            join_key = struct(*self._key).alias("_key")
            existing_keys = (
                self._table.read().filter(col("batch_id") == batch_id).select(join_key)
            )
            rows = exclude_existing_rows(
                rows.select("*", join_key), existing_keys
            ).drop("_key")
        self._table.append(rows.withColumn("batch_id", lit(batch_id)))
        self._may_be_replay = False
