"""Read monthly trip files with source metadata and ingest them into a bronze folder."""

import functools
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    shiftright,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, NullType, StructField, StructType

from tripstrata.schemas import FILE_POSITION, STRING, TRIP_COLUMNS, TRIP_FILE
from tripstrata.sources.folders import VISIBLE_FILES_GLOB, Folder, create_append_writer
from tripstrata.sources.tables import conform_to_schema

_HEAD_SLICE_BITS = 20

# Partition directory name that Spark uses for empty or null values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_source_files(
    spark: SparkSession,
    source: str | Sequence[str],
    target_schema: StructType = StructType(),
) -> DataFrame:
    """Read Parquet files using their own schemas and add source metadata to each row.

    `source` is a file, a folder, a glob pattern, or a list of file URIs. Input too large for one
    file may be split across a `file_name=<name>` partition directory, whose part files should
    include `file_row`. Otherwise `file_name` is the name of the file and `file_row` is the row's
    index within it.

    Column types may differ between files. Columns are cast to their type in `target_schema`, with
    trip columns falling back to their declared type. A lossy cast raises `ValueError`.
    """
    target_types = {
        field.name.lower(): field.dataType for field in (*TRIP_FILE, *target_schema)
    }
    dfs = [
        _cast_losslessly(_with_source_metadata(df), target_types)
        for df in _read_schema_groups(spark, source)
    ]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def conform_to_trip_schema(source_df: DataFrame) -> DataFrame:
    """Apply the declared column names and types. Columns missing from older files are null."""
    existing_columns = {name.lower() for name in source_df.columns}
    missing_columns = [
        lit(None).alias(name) for name in TRIP_COLUMNS if name not in existing_columns
    ]
    return conform_to_schema(source_df.select("*", *missing_columns), TRIP_FILE)


def ingest_files(spark: SparkSession, source: str, target: str) -> None:
    """Append source rows to a Parquet folder, preserving values and adding source metadata."""
    target_schema = StructType()
    if Folder(spark, target).contains(VISIBLE_FILES_GLOB):
        target_schema = spark.read.option("mergeSchema", "true").parquet(target).schema
    create_append_writer(read_source_files(spark, source, target_schema)).parquet(
        target
    )


def first_rows(source_df: DataFrame, limit: int = 1_000) -> DataFrame:
    """Return the first `limit` rows per file, numbered by `send_order`, as a sample for test runs.

    The limit is first applied to chunks of each file, so no single task sorts an entire large file.
    """

    def limit_per_group(df: DataFrame, *group_columns) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_columns).orderBy("file_row")
        )
        return df.withColumn("send_order", row_number).filter(
            col("send_order") <= limit
        )

    candidates = limit_per_group(
        source_df, "file_name", shiftright("file_row", _HEAD_SLICE_BITS)
    )
    data_columns = [
        column for column in source_df.columns if column not in FILE_POSITION.names
    ]
    return limit_per_group(candidates, "file_name").select(
        *FILE_POSITION.names, "send_order", *data_columns
    )


def _read_schema_groups(
    spark: SparkSession, source: str | Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame if all file schemas can be merged, otherwise one per schema group."""

    def create_reader() -> DataFrameReader:
        return spark.read.options(mergeSchema="true", **options)

    options, uris = {}, source
    if isinstance(source, str):
        if schema := _try_merge_schemas(create_reader(), [source]):
            return [create_reader().schema(schema).parquet(source)]
        uris = spark.read.schema(FILE_POSITION).parquet(source).inputFiles()
        options = {"basePath": source} if Folder(spark, source).exists() else {}

    def bisect_by_schema(paths: list[str]) -> Iterator[tuple[StructType, list[str]]]:
        if schema := _try_merge_schemas(create_reader(), paths):
            yield schema, paths
        else:
            yield from bisect_by_schema(paths[: len(paths) // 2])
            yield from bisect_by_schema(paths[len(paths) // 2 :])

    paths_by_schema: dict[StructType, list[str]] = {}
    for schema, paths in bisect_by_schema(sorted(map(_to_glob_escaped_path, uris))):
        paths_by_schema.setdefault(schema, []).extend(paths)
    return [
        create_reader().schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]


def _to_glob_escaped_path(uri: str) -> str:
    return "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in unquote(uri))


def _try_merge_schemas(reader: DataFrameReader, paths: list[str]) -> StructType | None:
    """Return the files' merged schema, or None if their schemas are incompatible."""
    try:
        schema = reader.parquet(*paths).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None
    # Keep file_name a string even if partition type inference detects numbers or dates.
    return StructType(
        [StructField(f.name, STRING) if f.name == "file_name" else f for f in schema]
    )


def _with_source_metadata(df: DataFrame) -> DataFrame:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    def column_or_default(name: str, default: Column) -> Column:
        return (coalesce(name, default) if name in df.columns else default).alias(name)

    partition_value = regexp_extract(
        "_metadata.file_path", "/file_name=([^/]*)/[^/]*$", 1
    )
    in_partition_dir = col("_metadata.file_path").contains("/file_name=") & (
        partition_value != ""
    )
    file_name = (
        when(~in_partition_dir, percent_decode(col("_metadata.file_name")))
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(percent_decode(percent_decode(partition_value)))
    )
    data_columns = [
        f"`{column}`" for column in df.columns if column not in FILE_POSITION.names
    ]
    return df.select(
        column_or_default("file_name", file_name),
        column_or_default("file_row", col("_metadata.row_index")),
        *data_columns,
    )


def _cast_losslessly(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to `target_types`, keyed by lowercase name. Raise if any cast is lossy."""
    casts, loss_checks = {}, []
    for field in df.schema:
        if (
            target_type := target_types.get(field.name.lower(), field.dataType)
        ) != field.dataType:
            value = col(f"`{field.name}`")
            casts[field.name] = value.try_cast(target_type)
            if field.dataType != NullType():
                is_lossless = (
                    casts[field.name].try_cast(field.dataType).eqNullSafe(value)
                )
                loss_checks.append(when(~is_lossless, field.name))
    if loss_checks:
        violations_df = df.select(
            "file_name", coalesce(*loss_checks).alias("column")
        ).dropna()
        for file_name, column in violations_df.take(1):
            raise ValueError(
                f"{file_name} has a value in {column} that the stored type cannot hold."
            )
    return df.withColumns(casts)
