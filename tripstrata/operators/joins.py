"""Joins that measure their inputs before choosing a join strategy.

Spark detects that a computed input is small only after it has also shuffled the large one.
Measuring first avoids that shuffle. The size limit for broadcasting is the session's
`spark.sql.autoBroadcastJoinThreshold`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tripstrata.functions.numbers import lookup_long
from tripstrata.scratch import materialize_with_metric
from tripstrata.session import get_broadcast_threshold

_BUCKETS_PER_TASK = 32
_SLICES_PER_TASK = 4


def _bytes_sql(schema: StructType, prefix: str = "") -> str:
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(
                f"IF({name} IS NULL, 0, {_bytes_sql(field.dataType, name + '.')})"
            )
        elif isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType)):
            raise TypeError(f"Cannot bound the size of the collection column {name}.")
    return " + ".join(terms)


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed in-memory size in bytes."""
    return expr(_bytes_sql(df.schema))


def exclude_existing_rows(
    df: DataFrame, existing_keys: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Anti-join `df` against `existing_keys` on all of the latter's columns. Nulls never match.

    This makes an append idempotent. Callers filter the keys to the range that a previous attempt
    could have written. Usually either few rows exist or few are missing, in which case the wide
    rows are not shuffled. `size_bytes` is an optional precomputed upper bound on the keys' total
    `row_bytes`.
    """
    key_cols = existing_keys.columns
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    if size_bytes is None or size_bytes > broadcast_threshold:
        size_bytes = existing_keys.agg(F.sum(row_bytes(existing_keys))).first()[0]
    if not size_bytes:
        return df
    if size_bytes <= broadcast_threshold:
        return df.join(broadcast(existing_keys), key_cols, "left_anti")
    # Struct fields are compared null-safely, so the semi join retains rows with null keys.
    keyed_df = df.withColumn("_missing", struct(*key_cols))
    missing_keys = (
        keyed_df.join(existing_keys.distinct(), key_cols, "left_anti")
        .select("_missing")
        .distinct()
    )
    return lookup_join(keyed_df, missing_keys, ["_missing"], how="left_semi").drop(
        "_missing"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    The lookup is materialized once and broadcast if it is small enough. Otherwise, hot keys are
    salted using `spread_by`, a high-cardinality column that can be omitted if `df` has unique
    keys. `how` must be inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    lookup_df, size_bytes = materialize_with_metric(
        lookup_df, F.sum(row_bytes(lookup_df))
    )
    if (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), keys, how)
    if spread_by is None:
        return df.join(lookup_df, keys, how)
    num_salts = _salts_per_key(df, keys)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt count that limits each salted key to a fraction of an average partition.

    Rows are counted by hash bucket, so the number of collected counts scales with the partition
    count rather than the data size. Nearly all buckets, and thus nearly all keys, need one salt.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).cast(dtypes[name]) for name in keys))
    bucket = pmod(key_hash, lit(num_partitions * _BUCKETS_PER_TASK))
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = sum(counts.values()) / (num_partitions * _SLICES_PER_TASK)
    hot_bucket_salts = {
        bucket_id: math.ceil(n / rows_per_salt)
        for bucket_id, n in counts.items()
        if n > rows_per_salt
    }
    return lookup_long(hot_bucket_salts, bucket, default=1)
