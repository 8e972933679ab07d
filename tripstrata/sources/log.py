"""The message log: records addressed by topic, partition and offset."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripstrata.functions.numbers import lookup_long
from tripstrata.functions.offsets import (
    OffsetRanges,
    at_or_after_start_offsets,
    within_ranges,
)
from tripstrata.schemas import LOG
from tripstrata.sources.arrivals import read_parquet_stream
from tripstrata.sources.folders import Folder, create_append_writer


class Log(Protocol):
    """The message log interface used by jobs. Records follow `schemas.LOG`."""

    def exists(self) -> bool:
        """Return whether the log exists, even if it is empty."""

    def records(self, topic: str) -> DataFrame:
        """Read all records retained in the topic."""

    def extents(
        self, topic: str, positions: Mapping[int, int] | None = None
    ) -> dict[int, range]:
        """Return each partition's offset range, with an exclusive end.

        If a partition starts at or before its offset in `positions`, the reported start may be
        any offset up to that position.
        """

    def read(self, topic: str, ranges: OffsetRanges) -> DataFrame:
        """Read the records in fixed offset ranges. Repeated reads return the same rows."""

    def stream(
        self,
        topic: str,
        start_offsets: Mapping[int, int] | None = None,
        tolerate_loss: bool = False,
    ) -> DataFrame:
        """Stream the topic from its earliest records or from per-partition start offsets.

        With `tolerate_loss`, records that expire before they are read do not fail the stream.
        """

    def append(self, records: DataFrame) -> None:
        """Append records to their partitions."""


def offset_extents(
    rows: DataFrame, partition: str = "log_partition", offset: str = "log_offset"
) -> dict[int, range]:
    """Compute the offset range of each partition from a single topic's records."""
    bounds_df = rows.groupBy(partition).agg(F.min(offset), F.max(offset))
    return {
        partition_id: range(low, high + 1)
        for partition_id, low, high in bounds_df.collect()
    }


def filter_from_offsets(
    records: DataFrame, start_offsets: Mapping[int, int] | None
) -> DataFrame:
    """Keep records at or after their partition's start offset (default 0), or all if given None."""
    if start_offsets is None:
        return records
    return records.filter(
        col("log_offset") >= lookup_long(start_offsets, "log_partition", default=0)
    )


class ParquetLog:
    """A message log stored as Parquet files, such as a broker export or archive."""

    def __init__(self, spark: SparkSession, path: str, **stream_options: str):
        self.spark = spark
        self.path = path
        self._stream_options = stream_options

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def records(self, topic: str) -> DataFrame:
        return (
            self.spark.read.schema(LOG).parquet(self.path).filter(col("topic") == topic)
        )

    def extents(
        self, topic: str, positions: Mapping[int, int] | None = None
    ) -> dict[int, range]:
        """Compute offset ranges by scanning from one offset before each partition's position.

        A partition with no record at or just before its position is rescanned in full.
        """
        records = self.records(topic)
        nonzero_positions = {
            p: offset for p, offset in (positions or {}).items() if offset > 0
        }
        start_offsets = {p: offset - 1 for p, offset in nonzero_positions.items()}
        ranges = offset_extents(
            records.filter(
                at_or_after_start_offsets(start_offsets, "log_partition", "log_offset")
            )
        )
        rescan_partitions = [
            p
            for p, offset in nonzero_positions.items()
            if p not in ranges or ranges[p].start > offset
        ]
        if rescan_partitions:
            ranges |= offset_extents(
                records.filter(col("log_partition").isin(rescan_partitions))
            )
        return ranges

    def read(self, topic: str, ranges: OffsetRanges) -> DataFrame:
        return self.records(topic).filter(
            within_ranges(ranges, "log_partition", "log_offset")
        )

    def stream(
        self,
        topic: str,
        start_offsets: Mapping[int, int] | None = None,
        tolerate_loss: bool = False,
    ) -> DataFrame:
        options = {
            "ignoreMissingFiles": str(tolerate_loss).lower(),
            **self._stream_options,
        }
        records = read_parquet_stream(self.spark, self.path, LOG, **options).filter(
            col("topic") == topic
        )
        return filter_from_offsets(records, start_offsets)

    def append(self, records: DataFrame) -> None:
        create_append_writer(records).parquet(self.path)
