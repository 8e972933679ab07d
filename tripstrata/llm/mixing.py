"""Mix sources to target weights using Poisson resampling of documents."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.frames import pack_rows, get_shuffle_partitions, staged, unpack_rows
from tripstrata.operators.joins import lookup_join

# Maximum number of copies of one document that a task generates at a time.
_COPIES_PER_BLOCK = 256


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    exponent: float = 0.5,
) -> DataFrame:
    """Return the `size` in characters, target `share` and mean repetition `rate` per `source`.

    The expected output size is `epochs` times the corpus size, split in proportion to `weights`.
    Sources missing from `weights` get a zero share; the key None refers to the null source. If
    `weights` is omitted, each source is weighted by its size raised to `exponent`, which upsamples
    small sources. Sources with no text get a zero share, and the other shares are renormalized.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative.")
    size = coalesce(F.sum(length("text")), lit(0)).alias("size")
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    stats_df = docs.groupBy("source").agg(size)
    stats_df = staged(stats_df.withColumn("weight", when(col("size") > 0, weight)))
    total_size, total_weight = stats_df.agg(F.sum("size"), F.sum("weight")).first()
    share = coalesce(col("weight") / (total_weight or 1.0), lit(0.0))
    rate = share * (epochs * (total_size or 0)) / greatest("size", lit(1))
    return stats_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the rates from `compute_repetition_rates` and shuffle them globally.

    Each document's copy count, which may be zero, is the Poisson quantile of a hash of `seed`,
    `doc_id` and `text`. The output is therefore deterministic across reruns and task retries,
    raising a rate only adds copies, and duplicate rows get the same count. Null ids and texts are
    treated as ordinary values. Adds a zero-based `copy` index and `shuffle_key`, by which the rows
    are sorted across partitions.
    """
    rates_df = compute_repetition_rates(docs, weights, epochs, exponent)
    max_rate = rates_df.agg(F.max("rate")).first()[0] or 0
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct(col("source").alias("name"))
    packed_df = pack_rows(
        docs, group=join_key, draw=xxhash64(lit(seed), "doc_id", "text")
    )
    joined_df = lookup_join(
        packed_df, rates_df.select(join_key.alias("group"), "rate"), ["group"], "draw"
    )

    @arrow_udf("long")
    def sample_copy_counts(uniform: pa.Array, rate: pa.Array) -> pa.Array:
        return pa.array(poisson_quantiles(uniform.to_numpy(), rate.to_numpy()))

    counts_df = joined_df.select(
        "row",
        "draw",
        sample_copy_counts(_hash_to_unit_interval(col("draw")), "rate").alias("copies"),
    )
    copies_df = _explode_copies(counts_df, spread=max_rate > _COPIES_PER_BLOCK)
    keyed_df = copies_df.select(
        "row",
        "copy",
        _hash_to_unit_interval(xxhash64("draw", "copy")).alias("shuffle_key"),
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned_df = keyed_df.repartitionById(
        num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
    )
    return unpack_rows(
        partitioned_df.sortWithinPartitions("shuffle_key"), "copy", "shuffle_key"
    )


def poisson_quantiles(uniform: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Return, element-wise, the smallest count whose Poisson CDF exceeds `uniform`.

    Probabilities are computed in log space over twelve standard deviations on either side of the
    mean. Outside that range, the CDF is indistinguishable from 0 or 1 in double precision.
    """
    counts = np.zeros(len(rates), np.int64)
    for rate in np.unique(rates[rates > 0]):
        half_width = 12 * math.sqrt(rate) + 20
        min_count = max(int(rate - half_width), 0)
        max_count = int(rate + half_width)
        log_masses = np.append(
            0, np.cumsum(np.log(rate / np.arange(min_count + 1, max_count + 1)))
        )
        cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
        rate_mask = rates == rate
        counts[rate_mask] = min_count + np.searchsorted(
            cumulative / cumulative[-1], uniform[rate_mask], "right"
        )
    return counts


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = when(isnull("source"), float(weights.get(None, 0)))
    for name, value in weights.items():
        weight = weight.when(col("source") == lit(name), float(value))
    return weight


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_col, 12) / float(1 << 52)


def _explode_copies(counts_df: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per `copy`. If `spread` is set, repartition blocks first to limit skew."""
    last_copy = col("copies") - 1
    block_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_BLOCK))
    )
    blocks_df = counts_df.withColumn("first", explode(block_starts))
    if spread:
        blocks_df = blocks_df.repartition(
            get_shuffle_partitions(counts_df.sparkSession), "draw", "first"
        )
    copy_indices = sequence(
        "first", least(last_copy, col("first") + _COPIES_PER_BLOCK - 1)
    )
    return blocks_df.withColumn("copy", explode(copy_indices))
