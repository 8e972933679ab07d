"""Structured Streaming file source for Parquet folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripstrata.sources.folders import Folder

# By default Spark silently skips files over a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream existing and new Parquet files in a folder, processing each file once.

    Options are passed to Spark's file source; `maxFilesPerTrigger` limits the micro-batch size.
    """
    if Folder(spark, path).is_file():
        # Spark can stream a single file only if its path is a glob pattern.
        parent, _, name = Folder(spark, path).uri.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**{**_MAX_FILE_AGE_OPTIONS, **options})
        .parquet(path)
    )
