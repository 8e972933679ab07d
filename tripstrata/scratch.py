"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripstrata.session import is_local_mode
from tripstrata.sources.folders import Folder


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tripstrata-"))
    return context.getCheckpointDir()


def _new_scratch_folder(spark: SparkSession) -> Folder:
    return Folder(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/tripstrata-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = _new_scratch_folder(spark)
    folder.create_temporary()
    return folder.uri


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty shared folder and deletes it on exit."""
    return _new_scratch_folder(spark).temporary()


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, tolerates executor loss, and gives Spark's planner accurate size
    statistics. If `parent_dir` is a temporary folder, the table is deleted along with it.
    """
    spark = df.sparkSession
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else f"{create_scratch_folder(spark)}/rows"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
