"""Parquet-backed tables and the minimal table interface that all jobs write through.

A table's folder is plain Parquet that any tool can read. Appends add files. All other writes swap
files atomically, so a job that fails midway leaves the previous version readable and a table can
be overwritten with data read from itself. Each table supports a single writer at a time.
"""

import functools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, shiftright
from pyspark.sql.types import StructType

from tripstrata.functions.times import with_trip_date
from tripstrata.operators.joins import lookup_join, exclude_existing_rows
from tripstrata.schemas import DATE, INT, LONG, table_schema
from tripstrata.session import create_local_dataframe
from tripstrata.sources.folders import VISIBLE_FILES_GLOB, Folder, create_append_writer
from tripstrata.sources.swaps import SwapManager

_ID_RUN_BITS = 17
_SLICES_PER_DATE = 16
_ID_BLOCK_BITS, _OFFSET_BLOCK_BITS = 26, 22
_MOST_CHANGES = 16

# Marker recording that a shallow clone has replaced all files of its base table.
_WHOLE_BASE = "*"


class Wanted(NamedTuple):
    """A pruning hint for reads: an id range and, optionally, a log generation's latest offsets."""

    after_id: int
    last_id: int | None = None
    generation: int | None = None
    first_offset: int = 0


class Table(Protocol):
    """The interface that jobs use for both file-backed and database tables."""

    def read(self, read_filter: Wanted | None = None) -> DataFrame:
        """Return all rows, or at least those matching `read_filter`. Empty if never written."""

    def append(self, rows: DataFrame) -> None:
        """Append rows. A failure may leave a partial write."""

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same keys. Input keys must be unique."""

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite all rows."""

    def delete(self, rows: DataFrame) -> None:
        """Atomically delete the stored rows whose keys appear in `rows`."""

    def exchange(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Atomically delete rows matching `old_rows` on all its columns and insert `new_rows`."""


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


class ParquetTable:
    """A table stored as a folder of Parquet files.

    With `base`, the table starts as a shallow clone of the Parquet data at that path. The clone
    references those files instead of copying them and never modifies them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        base: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.swaps = SwapManager(spark, self.path)
        self._base = base
        if base:
            SwapManager(spark, base).finish()

    def was_replaced(self) -> bool:
        """Return whether any files have ever been swapped."""
        return self.swaps.count() > 0

    def read(self, read_filter: Wanted | None = None) -> DataFrame:
        """Return the current rows. The result omits later appends, and a swap invalidates it."""
        return self._located(read_filter).drop("_file")

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files."""
        self.swaps.finish()
        self._write_like_stored(conform_to_schema(rows, self.schema), self.path)

    def upsert(self, rows: DataFrame) -> None:
        """Merge by key in one pass. This is a full rewrite, so it is best for small tables."""
        value_columns = [name for name in self.schema.names if name not in self.key]
        existing_rows = self.read().select(
            *self.schema.names, lit(False).alias("is_new")
        )
        new_rows = conform_to_schema(rows, self.schema).withColumn("is_new", lit(True))
        latest_values = [max_by(name, "is_new").alias(name) for name in value_columns]
        self.replace(
            new_rows.unionByName(existing_rows)
            .groupBy(*self._required_key())
            .agg(*latest_values)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by swapping all files for new ones containing `rows`."""
        with self.new_version() as staging_folder:
            self._write(conform_to_schema(rows, self.schema), staging_folder)

    def delete(self, rows: DataFrame) -> None:
        """Delete rows by key, rewriting the files that contain them."""
        self.exchange(
            rows.select(*self._required_key()),
            create_local_dataframe(self.spark, [], self.schema),
        )

    def exchange(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Rewrite only the files with a match in `old_rows`, found by scanning just its columns."""
        existing_rows = self._located()
        join_keys = old_rows.columns
        old_rows = old_rows.distinct()
        matched_rows = lookup_join(
            existing_rows.select(*join_keys, "_file"),
            old_rows,
            join_keys,
            how="left_semi",
        )
        affected_files = [
            uri for (uri,) in matched_rows.select("_file").distinct().collect()
        ]
        if not affected_files and new_rows.isEmpty():
            return
        retained_rows = lookup_join(
            existing_rows.filter(col("_file").isin(affected_files)),
            old_rows,
            join_keys,
            how="left_anti",
        )
        names_by_uri = {
            uri: Folder(self.spark, self.path).name_of(uri) for uri in affected_files
        }
        base_files = [uri for uri, name in names_by_uri.items() if name is None]
        with self.swaps.replacing(
            list(filter(None, names_by_uri.values())), base_files
        ) as staging_folder:
            self._write_like_stored(
                conform_to_schema(retained_rows, self.schema).union(
                    conform_to_schema(new_rows, self.schema)
                ),
                staging_folder,
            )

    def compact(self) -> None:
        """Compact the small files produced by repeated appends."""
        self.replace(self.read().hint("rebalance"))

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a staging folder whose files replace all existing ones unless the block raises."""
        self.swaps.finish()
        existing_names = Folder(self.spark, self.path).names(VISIBLE_FILES_GLOB)
        with self.swaps.replacing(existing_names, [_WHOLE_BASE]) as staging_folder:
            yield staging_folder

    def _located(self, read_filter: Wanted | None = None) -> DataFrame:
        """Return the current rows with their source file URI in `_file`."""
        self.swaps.finish()
        scans = (
            [self._scan(self.path, read_filter)]
            if Folder(self.spark, self.path).exists()
            else []
        )
        if self._base and _WHOLE_BASE not in (replaced_files := self.swaps.notes()):
            base_rows = self._scan(self._base, read_filter)
            scans.append(
                base_rows.filter(~col("_file").isin(replaced_files))
                if replaced_files
                else base_rows
            )
        if not scans:
            return create_local_dataframe(self.spark, [], self.schema).withColumn(
                "_file", lit("")
            )
        return functools.reduce(DataFrame.unionByName, scans)

    def _required_key(self) -> list[str]:
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to match rows by.")
        return self.key

    def _scan(self, folder: str, read_filter: Wanted | None) -> DataFrame:
        return self._scan_files(folder, self.schema)

    def _scan_files(self, folder: str, schema: StructType) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(folder)
        return rows.selectExpr("*", "_metadata.file_path AS _file")

    def _write(self, rows: DataFrame, folder: str) -> None:
        create_append_writer(rows).parquet(folder)

    def _write_like_stored(self, rows: DataFrame, folder: str) -> None:
        self._write(rows, folder)


class _PartitionedTable(ParquetTable):
    """A table partitioned by the derived columns in `_LEVELS`.

    A folder that already contains unpartitioned files stays unpartitioned until the table is
    replaced, because Spark cannot read a mix of both layouts.
    """

    _LEVELS: StructType

    def _is_divided(self, folder: str) -> bool:
        return Folder(self.spark, folder).contains(f"{self._LEVELS.names[0]}=*")

    def _scan_divided(self, folder: str) -> DataFrame:
        return self._scan_files(folder, table_schema(self.schema, self._LEVELS))

    def _write_like_stored(self, rows: DataFrame, folder: str) -> None:
        if Folder(self.spark, self.path).contains(
            VISIBLE_FILES_GLOB
        ) and not self._is_divided(self.path):
            super()._write(rows, folder)
        else:
            self._write(rows, folder)


class DatePartitionedTable(_PartitionedTable):
    """Trips partitioned by pickup date, so date filters benefit from partition pruning."""

    _LEVELS = table_schema(trip_date=DATE)

    def read(self, read_filter: Wanted | None = None) -> DataFrame:
        """Return all rows with their `trip_date`."""
        return with_trip_date(super().read())

    def _scan(self, folder: str, read_filter: Wanted | None) -> DataFrame:
        if self._is_divided(folder):
            return self._scan_divided(folder)
        return with_trip_date(super()._scan(folder, read_filter))

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Consecutive rows share a salt, so a small append writes one file per date. A high-volume
        # date is spread across several tasks, and rebalancing splits it further as needed.
        sequence_column = "id" if "id" in self.schema.names else "file_row"
        salt = pmod(shiftright(sequence_column, _ID_RUN_BITS), lit(_SLICES_PER_DATE))
        salted_rows = with_trip_date(rows).withColumn("_slice", salt)
        rebalanced_rows = salted_rows.hint("rebalance", "trip_date", "_slice").drop(
            "_slice"
        )
        create_append_writer(rebalanced_rows).partitionBy("trip_date").parquet(folder)


class RawTable(_PartitionedTable):
    """Raw records partitioned by generation, offset block and id block.

    An incremental load needs only the latest ids and offsets, so older partitions are pruned.
    """

    _LEVELS = table_schema(generation=INT, offset_block=LONG, id_block=LONG)

    def compact(self) -> None:
        """Compact each partition into fewer files."""
        self.replace(
            self._with_levels(self.read()).hint("rebalance", *self._LEVELS.names)
        )

    def _scan(self, folder: str, read_filter: Wanted | None) -> DataFrame:
        if not self._is_divided(folder):
            return super()._scan(folder, read_filter)
        rows = self._scan_divided(folder)
        if read_filter:
            partition_filter = col("id_block") >= read_filter.after_id >> _ID_BLOCK_BITS
            if read_filter.last_id is not None:
                partition_filter &= (
                    col("id_block") <= read_filter.last_id >> _ID_BLOCK_BITS
                )
            if read_filter.generation is not None:
                in_offset_range = (
                    col("offset_block")
                    >= read_filter.first_offset >> _OFFSET_BLOCK_BITS
                )
                partition_filter |= (
                    col("generation") == read_filter.generation
                ) & in_offset_range
            rows = rows.filter(partition_filter)
        return rows.drop(*self._LEVELS.names)

    def _write(self, rows: DataFrame, folder: str) -> None:
        create_append_writer(self._with_levels(rows)).partitionBy(
            *self._LEVELS.names
        ).parquet(folder)

    def _with_levels(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*",
            "kafka_generation AS generation",
            f"kafka_offset >> {_OFFSET_BLOCK_BITS} AS offset_block",
            f"id >> {_ID_BLOCK_BITS} AS id_block",
        )


class ChangeLogTable(ParquetTable):
    """A large merge-on-read table whose upsert cost scales with the change, not the table size.

    Each write creates a numbered change partition, and reads return the latest row for each key.
    When there are too many partitions, the newer ones are compacted into one. A partition is
    skipped until at least as much data has been written after it, which limits write amplification.
    """

    def append(self, rows: DataFrame) -> None:
        """Write the rows as a new change partition, compacting if there are too many."""
        super().append(rows)
        partition_names = Folder(self.spark, self.path).names("change=*")
        if len(partition_names) > _MOST_CHANGES:
            sizes = [
                Folder(self.spark, f"{self.path}/{name}").size()
                for name in partition_names
            ]
            candidate_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self._fold(
                partition_names[next(candidate_indices, len(partition_names) - 2) :]
            )

    def upsert(self, rows: DataFrame) -> None:
        """Write only the changed rows."""
        self.append(rows)

    def exchange(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Rewrite the whole table, since a key may appear in any number of change partitions."""
        self.replace(
            exclude_existing_rows(self.read(), old_rows).union(
                conform_to_schema(new_rows, self.schema)
            )
        )

    def _fold(self, partition_names: list[str]) -> None:
        with self.swaps.replacing(partition_names) as staging_folder:
            self._write(
                self._newest(
                    self.path, int(partition_names[0].removeprefix("change="))
                ),
                staging_folder,
            )

    def _newest(self, folder: str, first_change: int) -> DataFrame:
        changes = self.spark.read.schema(
            table_schema(self.schema, change=LONG)
        ).parquet(folder)
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest_values = [max_by(name, "change").alias(name) for name in value_columns]
        recent_changes = changes.filter(col("change") >= first_change)
        return (
            recent_changes.groupBy(*self._required_key())
            .agg(*latest_values)
            .select(*self.schema.names)
        )

    def _scan(self, folder: str, read_filter: Wanted | None) -> DataFrame:
        return self._newest(folder, 0)

    def _write(self, rows: DataFrame, folder: str) -> None:
        latest_partition = (
            Folder(self.spark, self.path).last_name("change=*") or "change=0"
        )
        rows.write.parquet(
            f"{folder}/change={int(latest_partition.removeprefix('change=')) + 1:010d}"
        )
