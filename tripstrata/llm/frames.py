"""DataFrame helpers and conventions shared by the corpus operators.

An operator returns its input columns plus its output columns, which replace any of the same name.
During processing, the input columns are packed into a struct named `row` to avoid name collisions.

Results are joined back to documents on a composite key: `doc_id` and a hash of `text`. Rows with
the same key count as one document and get the same result. Different texts with the same id are
separate documents, ordered by that hash. Null ids sort last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tripstrata.scratch import materialize
from tripstrata.session import default_conf

KEY = ["id", "variant"]
NULL_ID = 2**63 - 1

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# Maximum number of 64-bit slots in `bloom_prefilter`, regardless of the number of ids.
_FILTER_SLOTS = 1 << 17


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into the `row` struct and add the operator's working columns."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in working_cols.items())
    )


def unpack_rows(rows: DataFrame, *names: str, **exprs: Column) -> DataFrame:
    """Expand the `row` struct in field order, adding or replacing the named and computed columns."""
    fields = rows.schema["row"].dataType.names
    input_cols = {name.lower(): col("row")[name].alias(name) for name in fields}
    new_cols = {name: col(name) for name in names} | {
        n: c.alias(n) for n, c in exprs.items()
    }
    return rows.select(*(input_cols | new_cols).values())


def pack_with_keys(docs: DataFrame) -> DataFrame:
    """Pack documents and add the non-null key columns `id` and `variant`."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID))
    return pack_rows(docs, id=doc_id, variant=xxhash64("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and `text` as UTF-8 bytes, treating null text as empty."""
    return pack_with_keys(docs).select(
        *KEY, to_utf8_bytes(col("row.text")).alias("text")
    )


def to_utf8_bytes(text: Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def staged(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize rows in the shared scratch directory and clean up upstream shuffle files.

    The table survives executor loss, so local disks only need to hold one step's shuffle at a time.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_conf(rows.sparkSession, cleanup_conf):
        return materialize(rows, parent_dir)


def bloom_prefilter(rows: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Return the rows whose `id` is in the single column of `ids`, plus some false positives.

    Apply this Bloom filter before a join to avoid shuffling most unmatched rows.
    With `how="anti"`, return the complement.
    """
    slot = pmod(xxhash64("id"), lit(_FILTER_SLOTS))
    bit = expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(id), 58)))")
    bloom_filter = (
        ids.toDF("id").groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    )
    might_contain = (slot == col("slot")) & (bit.bitwiseAND(col("bits")) != 0)
    return rows.join(broadcast(bloom_filter), might_contain, how)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB, unless the session already configures a size.

    Tasks expand each text to many times its size, so this bounds their memory use. The setting must
    stay in place, because Spark only reads it when the caller triggers an action.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a training sample of at most `limit` documents.

    `labels` has `doc_id` and a `label` of 0 or 1. Null ids and labels are ignored, and multiple
    labels for an id are averaged. Documents are sampled by id hash, keeping one text per id.
    """
    valid_labels = labels.dropna(subset=["doc_id", "label"])
    avg_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = avg_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled_texts = texts.join(broadcast(sampled_labels), "doc_id")
    return labelled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
