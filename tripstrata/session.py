"""Spark session creation and configuration helpers."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS_PREFIX = "spark.tripstrata"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Pages and micro-batches repeat the same plans; these two settings enable codegen cache reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tripstrata",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on its time zone or ANSI mode."""
    builder = SparkSession.builder.appName(name).config(map=_SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(conf or {})).getOrCreate()


def get_settings(spark: SparkSession, group: str) -> dict[str, str]:
    """Return the session's `spark.tripstrata.<group>.*` settings with the prefix removed."""
    prefix = f"{SETTINGS_PREFIX}.{group}."
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or 0 if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return max(int(number), 0) * 1024 ** "bkmgtp".index(unit or "b")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side control rows. Missing columns are null.

    Converting through Arrow embeds the rows in the plan, so Spark knows their size and needs no
    Python worker to read them.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
