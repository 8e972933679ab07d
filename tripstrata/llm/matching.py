"""Match the later occurrences of each seed to its first occurrence.

Seeds are numerous and small, so each batch packs them into one row per hash *bucket*, and tasks
process one bucket at a time. To limit skew, a batch sends only its earliest few occurrences of a
seed to that seed's bucket. The rest (`surplus`) are salted evenly across buckets and then matched
in a join, where Spark can split the rows of a hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripstrata.llm import arrays
from tripstrata.llm.frames import KEY, get_shuffle_partitions, staged

_ENTRY_DTYPE = np.dtype(
    [(name, "i8") for name in ("seed", "context", *KEY)]
    + [(name, "i4") for name in ("word", "words", "byte_start", "byte_end")]
    + [("surplus", "?")]
)
_PLACE = [*KEY, "word"]
_SPAN = ["byte_start", "byte_end"]
_FIRST_OCCURRENCE_COLUMNS = [*(f"source_{name}" for name in _PLACE), *_SPAN]
_MATCH_SCHEMA = (
    "id long, variant long, word int, words int, source_id long, source_variant long,"
    " source_word int, byte_start int, byte_end int, differs boolean, surplus boolean, seed long,"
    " context long"
)

# Target seeds per bucket, and the maximum occurrences of a seed that a batch sends to its bucket.
_BUCKET_SEEDS, _EARLIEST = 1 << 17, 8


def match_first_occurrences(
    texts: DataFrame, seed_fn: Callable, num_seeds: int, parent_dir: str
) -> DataFrame:
    """Join each later occurrence of a seed to its first, flagging whether the context `differs`.

    `seed_fn` maps batches of texts to batches of seeds; `num_seeds` is their estimated total.
    """
    buckets = max(
        ceil(num_seeds / _BUCKET_SEEDS), get_shuffle_partitions(texts.sparkSession)
    )
    bucketed = texts.mapInArrow(
        lambda batches: _bucket_seeds(seed_fn(batches), buckets),
        "bucket long, entries binary",
    )
    rows = staged(
        bucketed.groupBy("bucket").applyInArrow(_match_bucket, _MATCH_SCHEMA),
        parent_dir,
    )
    first_occurrences = rows.filter("seed IS NOT NULL AND NOT surplus")
    surplus_matches = (
        rows.filter("surplus")
        .drop(*_FIRST_OCCURRENCE_COLUMNS)
        .join(
            first_occurrences.select(
                "seed",
                *_FIRST_OCCURRENCE_COLUMNS,
                col("context").alias("source_context"),
            ),
            "seed",
        )
        .withColumn("differs", col("context") != col("source_context"))
    )
    columns = [*_PLACE, "words", *_FIRST_OCCURRENCE_COLUMNS, "differs"]
    bucket_matches = rows.filter("seed IS NULL").select(columns)
    return bucket_matches.union(staged(surplus_matches.select(columns), parent_dir))


def _bucket_seeds(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.zeros(len(batch), _ENTRY_DTYPE)
        for name in batch.schema.names:
            entries[name] = batch[name].to_numpy()
        frequent, rank = _rank_occurrences(entries, _EARLIEST + 1)
        surplus = frequent[rank >= _EARLIEST]
        hashes = entries["seed"].astype(np.uint64)
        entries["surplus"][surplus] = True
        hashes[surplus] += surplus.astype(np.uint64)
        bucket = (arrays.mix64(hashes) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order].astype(np.int64)
        packed = entries.take(order).view(np.uint8)
        starts = np.flatnonzero(arrays.mark_run_starts(bucket))
        rows = arrays.to_binary_array(
            packed, np.append(starts, len(order)) * _ENTRY_DTYPE.itemsize
        )
        yield pa.record_batch({"bucket": bucket[starts], "entries": rows})


def _match_bucket(bucket: pa.Table) -> pa.Table:
    """Match seeds within a bucket.

    Surplus rows, and the first occurrences they may need, keep `seed` as the join key.
    """
    entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), _ENTRY_DTYPE)
    unsalted = entries.compress(~entries["surplus"])
    surplus = entries.compress(entries["surplus"])
    repeated, rank = _rank_occurrences(unsalted, 2)
    first_idx = np.arange(len(rank)) - rank
    mask = rank > 0
    mask[first_idx[rank == _EARLIEST - 1]] = True
    later, earliest = (
        np.append(unsalted.take(repeated[idx]), surplus)
        for idx in (mask, first_idx[mask])
    )
    is_matched = np.append(rank[mask] > 0, np.zeros(len(surplus), bool))
    return pa.table(
        {name: later[name].copy() for name in (*_PLACE, "words")}
        | {
            column: earliest[name].copy()
            for column, name in zip(_FIRST_OCCURRENCE_COLUMNS, _PLACE + _SPAN)
        }
        | {
            "differs": later["context"] != earliest["context"],
            "surplus": later["surplus"].copy(),
        }
        | {
            name: pa.array(later[name].copy(), mask=is_matched)
            for name in ("seed", "context")
        }
    )


def _rank_occurrences(
    entries: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rank the occurrences of each seed that appears at least `min_count` times.

    Return their indices, sorted by seed and corpus position, and their zero-based ranks per seed.
    """
    order = np.argsort(entries["seed"])
    group_ids = np.cumsum(arrays.mark_run_starts(entries["seed"][order]))
    mask = np.bincount(group_ids)[group_ids] >= min_count
    order, group_ids, idx = (
        order[mask],
        group_ids[mask],
        np.arange(np.count_nonzero(mask)),
    )
    by_position = np.lexsort(
        [*(entries[name][order] for name in reversed(_PLACE)), group_ids]
    )
    return order[by_position], idx - np.maximum.accumulate(
        idx * arrays.mark_run_starts(group_ids)
    )
