"""Exact substring deduplication using a fixed-depth suffix sort.

Only the first `min_bytes` bytes of each suffix (its *window*) are compared. A window is repeated
exactly when it ties with another in a radix sort to that depth. Three optimizations limit the cost:

- Windows are bucketed by *anchor* (minimizer), the minimum hash of their short substrings. Equal
  windows share an anchor, as do runs of adjacent windows, which are shuffled as one text chunk.
- Anchors are counted first. A bucket with a single run needs no sorting, so its text is not
  shuffled.
- Runs are presorted within each batch before the shuffle, so a very common passage is shuffled only
  once per batch. Windows in skewed buckets are redistributed individually.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    length,
    struct,
    when,
)

from tripstrata.llm import arrays
from tripstrata.llm.frames import (
    KEY,
    pack_with_keys,
    select_keyed_texts,
    get_shuffle_partitions,
    staged,
    unpack_rows,
    use_small_batches,
    to_utf8_bytes,
)
from tripstrata.llm.radix import DIGIT_BYTES, flag_repeated_prefixes

_RUN_SCHEMA = "bucket long, id long, variant long, start long, windows long"
_RUN_ORDER = ["bucket", *KEY, "start"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

_ANCHOR_BYTES = 32
# Number of windows per hashing batch (sized to fit the CPU cache) and per sorting batch.
_HASH_BATCH_WINDOWS = 1 << 15
_SORT_BATCH_WINDOWS = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_windows: int = 500_000
) -> DataFrame:
    """Add `kept` (the UTF-8 bytes of `text` with repeated substrings removed) and `removed_spans`.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs earlier, either
    in a document with a smaller `doc_id` or at a lower offset in the same document. Spans are
    maximal `[start, end)` byte ranges and may split a multibyte character. Nothing is removed from
    null or short texts; null becomes empty. Rows with the same id and text count as one document.
    Buckets with more than `bucket_windows` windows are split, which bounds task memory and does not
    affect the result.
    """
    if min_bytes < DIGIT_BYTES:
        raise ValueError(f"min_bytes must be at least {DIGIT_BYTES}.")
    use_small_batches(docs.sparkSession)
    texts = select_keyed_texts(docs).filter(length("text") >= min_bytes)
    # Sort deterministically so a retried task forms the same batches and emits the same chunks.
    chunks = (
        texts.dropDuplicates(KEY)
        .join(_find_candidate_runs(texts, min_bytes, bucket_windows), KEY)
        .sortWithinPartitions(*KEY)
        .mapInArrow(partial(_presort, depth=min_bytes), f"{_RUN_SCHEMA}, text binary")
    )
    repeats = staged(
        chunks.repartition("bucket")
        .sortWithinPartitions(*_RUN_ORDER)
        .mapInArrow(partial(_sort_buckets, depth=min_bytes), _RUN_SCHEMA)
        .groupBy(*KEY)
        .agg(collect_list(struct("start", "windows")).alias("repeats"))
    )

    @arrow_udf(f"kept binary, spans {_SPANS_TYPE}")
    def remove_spans_udf(texts: pa.Array, repeated_runs: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), repeated_runs)
        return pa.array(
            [
                text and _remove_repeated_spans(text, runs.values, min_bytes)
                for text, runs in pairs
            ],
            _REMOVAL_RESULT_TYPE,
        )

    text = to_utf8_bytes(col("row.text"))
    joined = pack_with_keys(docs).join(repeats, KEY, "left")
    return unpack_rows(
        joined.withColumn(
            "cut", remove_spans_udf(when(isnotnull("repeats"), text), "repeats")
        ),
        kept=coalesce("cut.kept", text),
        removed_spans=coalesce("cut.spans", array().cast(_SPANS_TYPE)),
    )


def _find_candidate_runs(
    texts: DataFrame, depth: int, bucket_windows: int
) -> DataFrame:
    """Return each document's `runs` of windows whose anchor occurs more than once."""
    runs = texts.mapInArrow(
        partial(_split_into_anchor_runs, depth=depth), f"{_RUN_SCHEMA}, anchors long"
    )
    candidate_buckets = staged(
        runs.groupBy("bucket")
        .agg(F.sum("anchors").alias("anchors"), F.sum("windows").alias("size"))
        .filter("anchors > 1")
        .drop("anchors")
    )
    avg_partition_size = (
        candidate_buckets.agg(F.sum("size")).first()[0] or 0
    ) // get_shuffle_partitions(texts.sparkSession)
    is_skewed = (col("size") > min(bucket_windows, avg_partition_size)).alias("crowded")
    return staged(
        runs.join(candidate_buckets, "bucket")
        .groupBy(*KEY)
        .agg(collect_set(struct("bucket", "start", "windows", is_skewed)).alias("runs"))
    )


def _split_into_anchor_runs(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into runs of windows sharing an anchor; `anchors` is its count within the run."""
    for batch in batches:
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        digits = arrays.sliding_uint64(data)[: 1 - DIGIT_BYTES]
        tile_starts = range(0, len(data) - depth + 1, _HASH_BATCH_WINDOWS)
        tiles = [
            _find_runs_in_tile(digits, offsets, tile_start, depth)
            for tile_start in tile_starts
        ]
        bucket, doc_idx, start, window_counts, anchor_counts = map(
            np.concatenate, zip(*tiles)
        )
        keys = {name: batch[name].take(doc_idx) for name in KEY}
        run_columns = {
            "start": start,
            "windows": window_counts,
            "anchors": anchor_counts,
        }
        yield pa.record_batch({"bucket": bucket.view(np.int64), **keys, **run_columns})


def _find_runs_in_tile(
    digits: np.ndarray, offsets: np.ndarray, tile_start: int, depth: int
) -> tuple:
    """Find the anchor runs in the `_HASH_BATCH_WINDOWS` windows beginning at `tile_start`."""
    width = min(max(depth // 3, DIGIT_BYTES), _ANCHOR_BYTES)
    tile = digits[
        tile_start : tile_start + _HASH_BATCH_WINDOWS + depth - DIGIT_BYTES
    ].copy()
    hashes = arrays.window_hashes(tile, width, covered=DIGIT_BYTES)
    min_hashes = arrays.window_minima(hashes, depth - width + 1)
    is_run_start = arrays.mark_run_starts(min_hashes)
    # An anchor can slide out of the window and be replaced by another occurrence of the same hash.
    is_run_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    starts = np.flatnonzero(is_run_start)
    anchors, ends = (
        min_hashes[starts],
        np.append(starts[1:], len(min_hashes)) + tile_start,
    )
    # More windows cross a document boundary than fit in any run, so each run maps to one document.
    doc_idx = np.searchsorted(offsets, ends) - 1
    starts = np.maximum(starts + tile_start, offsets[doc_idx])
    window_counts = np.minimum(ends, offsets[doc_idx + 1] - depth + 1) - starts
    anchors, doc_idx, starts, window_counts = (
        values[window_counts > 0]
        for values in (anchors, doc_idx, starts, window_counts)
    )
    group_starts = np.flatnonzero(arrays.mark_run_starts(anchors, doc_idx))
    return (
        anchors[group_starts],
        doc_idx[group_starts],
        (starts - offsets[doc_idx])[group_starts],
        np.add.reduceat(window_counts, group_starts),
        np.diff(group_starts, append=len(anchors)),
    )


def _presort(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Sort each batch locally, yielding repeats with null `text` and unresolved runs with text."""
    for batch in batches:
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        digits = arrays.sliding_uint64(data)
        doc_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
        all_runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        for name in KEY:
            all_runs = all_runs.append_column(name, batch[name].take(doc_idx))
        all_runs = all_runs.append_column("origin", pa.array(offsets[doc_idx]))
        all_runs = all_runs.sort_by([(name, "ascending") for name in _RUN_ORDER])
        for row_slice in arrays.slices_by_size(
            all_runs["windows"].to_numpy(), _SORT_BATCH_WINDOWS
        ):
            runs = all_runs[row_slice]
            is_repeated = _flag_repeated_windows(
                runs, digits, _absolute_positions(runs), depth
            )
            repeats = _select_subruns(runs, is_repeated)
            arbitrary_buckets = pc.bit_wise_xor(repeats["variant"], repeats["id"])
            yield _build_chunk_batch(
                repeats, arbitrary_buckets, pa.nulls(len(repeats), pa.binary())
            )
            yield from _extract_unresolved_chunks(runs, ~is_repeated, data, depth)


def _extract_unresolved_chunks(
    runs: pa.RecordBatch, is_unresolved: np.ndarray, data: np.ndarray, depth: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text of unresolved windows, rebucketing those in skewed buckets by their hash."""
    is_skewed = np.repeat(np.asarray(runs["crowded"]), runs["windows"].to_numpy())
    subruns = _select_subruns(runs, is_unresolved, singly=is_skewed)
    sizes = subruns["windows"].to_numpy() + depth - 1
    for row_slice in arrays.slices_by_size(sizes, 4 * _SORT_BATCH_WINDOWS):
        runs = subruns[row_slice]
        lengths = sizes[row_slice]
        starts = _absolute_positions(runs)
        needs_rehash = np.asarray(runs["crowded"])
        buckets = runs["bucket"].to_numpy().copy()
        buckets[needs_rehash] = arrays.hash_words(
            data, starts[needs_rehash], starts[needs_rehash] + depth
        ).view("i8")
        text = arrays.to_binary_array(
            data[arrays.ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
        )
        yield _build_chunk_batch(runs, pa.array(buckets), text)


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows from chunks ordered by bucket and then by position.

    A bucket may span slices. Only its chunks that contain a first occurrence are carried over.
    """
    columns, carryover = [*_RUN_ORDER, "windows"], []
    for batch in batches:
        yield batch.select(columns).filter(batch["text"].is_null())
        batch = batch.filter(batch["text"].is_valid())
        for row_slice in arrays.slices_by_size(
            batch["windows"].to_numpy(), _SORT_BATCH_WINDOWS
        ):
            runs = pa.concat_batches([*carryover, batch[row_slice]])
            data, offsets = arrays.flatten_to_bytes(runs["text"])
            is_repeated = _flag_repeated_windows(
                runs, arrays.sliding_uint64(data), offsets[:-1], depth
            )
            yield _select_subruns(runs.select(columns), is_repeated)
            buckets = runs["bucket"].to_numpy()
            run_offsets = arrays.lengths_to_offsets(runs["windows"])[:-1]
            all_repeated = np.logical_and.reduceat(is_repeated, run_offsets)
            carryover = [runs.filter((buckets == buckets[-1]) & ~all_repeated)]


def _absolute_positions(runs: pa.RecordBatch) -> np.ndarray:
    return runs["origin"].to_numpy() + runs["start"].to_numpy()


def _build_chunk_batch(
    runs: pa.RecordBatch, buckets: pa.Array, text: pa.Array
) -> pa.RecordBatch:
    run_columns = {name: runs[name] for name in (*KEY, "start", "windows")}
    return pa.record_batch({"bucket": buckets, **run_columns, "text": text})


def _flag_repeated_windows(
    runs: pa.RecordBatch, digits: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask, in run order, marking each window that duplicates an earlier one."""
    window_counts = runs["windows"].to_numpy()
    buckets = np.repeat(runs["bucket"].to_numpy(), window_counts)
    return flag_repeated_prefixes(
        digits, arrays.ranges(positions, window_counts), buckets, depth
    )


def _select_subruns(
    runs: pa.RecordBatch, mask: np.ndarray, singly: np.ndarray | bool = False
) -> pa.RecordBatch:
    """Return the contiguous subruns selected by `mask`, with one per window where `singly` is set."""
    run_offsets = arrays.lengths_to_offsets(runs["windows"])[:-1]
    is_run_start = arrays.mark_run_starts(mask) | singly
    is_run_start[run_offsets] = True
    start_idx = np.flatnonzero(is_run_start)
    window_counts = np.diff(start_idx, append=len(mask))[mask[start_idx]]
    start_idx = start_idx[mask[start_idx]]
    run_idx = np.searchsorted(run_offsets, start_idx, "right") - 1
    columns = {name: runs[name].take(run_idx) for name in runs.schema.names}
    starts = columns["start"].to_numpy() + start_idx - run_offsets[run_idx]
    return pa.record_batch(columns | {"start": starts, "windows": window_counts})


def _remove_repeated_spans(text: bytes, repeats: pa.StructArray, depth: int) -> dict:
    """Merge a document's repeated windows into maximal spans and remove them from its text."""
    starts, window_counts = (field.to_numpy() for field in repeats.flatten())
    starts, ends = np.sort(starts), np.sort(starts + window_counts + depth - 1)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    deduplicated = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return {"kept": deduplicated, "spans": list(zip(starts, ends))}
