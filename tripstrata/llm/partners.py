"""Find an earlier document that aligns around each seed not yet covered by a removed passage.

Every k-mer is a seed here, and every earlier occurrence is a candidate. Words are shuffled as
16-bit fingerprints (`marks`). Equal words have equal fingerprints, so hashing causes no false
negatives; the caller verifies candidates to rule out collisions.

Two texts that share a run of words only need to be compared once, at the start of the run. Contexts
are therefore fetched only for *branch points*: seeds whose occurrences have different preceding
words. A seed that starts a text, or is the first to extend past a removed passage, is treated as
having a unique predecessor. Seeds that branch only within one document are skipped.

The occurrences of a frequent seed are partitioned into a grid, with targets in *rows* and sources
in *columns*. Each row-column pair forms one *block*, whose size is independent of the corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    exists,
    lit,
    min_by,
    struct,
    when,
)

from tripstrata.llm import arrays
from tripstrata.llm.contexts import (
    FIRST_MARK,
    NO_WORD,
    UNMATCHED,
    Limits,
    ContextSearch,
)
from tripstrata.llm.frames import KEY, bloom_prefilter, get_shuffle_partitions, staged
from tripstrata.llm.shortlist import CandidateIndex, prefilter_contexts
from tripstrata.scratch import temporary_folder

_ENTRY_DTYPE = np.dtype(
    [("seed", "u4"), ("before", "u2"), ("uncut", "?"), ("id", "i8"), ("word", "i4")]
)
_POSITION_SCHEMA = "id long, word int, rows int, columns int, uncut boolean"
_BRANCH_POINT_SCHEMA = f"{_POSITION_SCHEMA}, lone boolean"
_CONTEXT_SCHEMA = (
    "seed long, block int, id long, variant long, word int, before int, offered boolean,"
    " context binary"
)
_CANDIDATE_SCHEMA = "seed long, id long, variant long, source_id long, source_variant long, matches array<int>"

# Work per task at a time: entry bytes per bucket, and occurrences per grid row or column.
_BUCKET_BYTES, _BLOCK_SIDE = 8 << 20, 1 << 14
# Chunk size, in words, for generating and emitting seeds.
_WORDS = 1 << 16
# Context copies that a task generates per chunk, and the minimum batch size for comparing them.
_COPIES, _COMPARED = 1 << 15, 1 << 14
# Maximum sources per target to compare pairwise, and pairs per context at which indexing pays off.
_FEW_SOURCES, _INDEXED_PAIRS = 64, 512
# Seeds are shuffled in passes. Each pass has a byte budget per corpus word, with a minimum total.
_TURN_BYTES_PER_WORD = 5
_MIN_TURN_BYTES = 128 << 20


class CandidateSearch:
    """Search the branch points of a corpus for alignment candidates.

    `passages` holds the passages already marked for removal and must include all exact duplicates.
    Search state and results are staged under `temp_dir` and are valid only while it exists.
    """

    def __init__(
        self, texts: DataFrame, passages: DataFrame, limits: Limits, temp_dir: str
    ):
        self._limits = limits
        self._within = temp_dir
        spark = texts.sparkSession
        fingerprints_df = texts.mapInArrow(
            _marks, "id long, variant long, words long, marks binary"
        )
        with temporary_folder(spark) as staging_dir:
            deduped_df = staged(
                _drop_redundant_copies(fingerprints_df, passages, staging_dir),
                staging_dir,
            )
            total_words = deduped_df.agg(F.sum("words")).first()[0] or 0
            self._turn_bytes = max(total_words * _TURN_BYTES_PER_WORD, _MIN_TURN_BYTES)
            total_bytes = total_words * _ENTRY_DTYPE.itemsize
            block_side = _BLOCK_SIDE

            def find_branch_points(turn: int, turns: int) -> DataFrame:
                num_buckets = max(
                    ceil(total_bytes / turns / _BUCKET_BYTES),
                    get_shuffle_partitions(spark),
                )
                bucket_seeds = partial(
                    _routed, limits=limits, buckets=num_buckets, turn=turn, turns=turns
                )
                by_bucket = deduped_df.mapInArrow(
                    bucket_seeds, "bucket long, entries binary"
                ).groupBy("bucket")
                return by_bucket.applyInArrow(
                    lambda bucket: _find_branch_points(bucket, block_side),
                    _BRANCH_POINT_SCHEMA,
                )

            # Entries compress to less than half their raw size.
            branch_points_df = self._in_turns(
                find_branch_points, total_bytes // 2, staging_dir
            )
            variants_df = deduped_df.groupBy("id").agg(
                F.min("variant") != F.max("variant")
            )
            reused_ids_df = staged(
                variants_df.toDF("id", "differ").filter("differ"), staging_dir
            )
            positions_df = branch_points_df.filter("NOT lone").union(
                branch_points_df.filter("lone").join(reused_ids_df, "id", "semi")
            )
            self._forked, self._context_bytes = self._with_places(
                deduped_df, positions_df
            )

    def best(self) -> DataFrame:
        """Return the best aligning candidate for each uncovered branch point.

        Candidates are ranked by longest shared run, with ties broken by earliest source.
        """
        word, source_word, run_length = (col("matches")[field] for field in range(3))
        candidate = struct("source_id", "source_variant", "matches")
        rank = struct(-run_length, "source_id", "source_variant", source_word)
        candidates_df = self._partners(self._forked, self._context_bytes)
        best_df = candidates_df.groupBy("seed", *KEY, word).agg(
            min_by(candidate, rank).alias("partner")
        )
        return staged(best_df.select("seed", *KEY, "partner.*"), self._within)

    def every(self, branch_points_df: DataFrame) -> DataFrame:
        """Return all aligning candidates for branch points keyed by `seed`, document and `word`."""
        explode_positions = partial(
            _explode_seed_positions, seed_words=self._limits.seed_words
        )
        positions_df = self._forked.mapInArrow(
            explode_positions, f"seed long, {_POSITION_SCHEMA}"
        )
        seeds_df = staged(branch_points_df.select("seed").distinct(), self._within)
        positions_df = staged(positions_df.join(seeds_df, "seed", "semi"), self._within)
        fingerprints_df = bloom_prefilter(
            self._forked.drop("places"), positions_df.select("id")
        )
        return self._partners(
            *self._with_places(fingerprints_df, positions_df), branch_points_df
        )

    def _with_places(
        self, marked: DataFrame, positions_df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the texts joined to their seed positions, and the bytes of all context copies."""
        num_copies = col("rows") + when(col("uncut"), col("columns") - 1).otherwise(0)
        total_copies = positions_df.agg(F.sum(num_copies)).first()[0] or 0
        position = struct("word", "rows", "columns")
        doc_positions_df = (
            positions_df.repartition("id")
            .groupBy("id")
            .agg(collect_set(position).alias("places"))
        )
        joined_df = staged(marked.join(doc_positions_df, "id"), self._within)
        return joined_df, total_copies * (
            2 * self._limits.width + _ENTRY_DTYPE.itemsize
        )

    def _partners(
        self, texts: DataFrame, size: int, targets_df: DataFrame | None = None
    ) -> DataFrame:
        """Find the best candidate per branch point and block, or all of them for `targets_df`."""
        compare_blocks = partial(
            _compare_blocks, limits=self._limits, every=targets_df is not None
        )

        def find_candidates(turn: int, turns: int) -> DataFrame:
            extract_contexts = partial(
                _extract_contexts, limits=self._limits, turn=turn, turns=turns
            )
            contexts_df = texts.mapInArrow(extract_contexts, _CONTEXT_SCHEMA)
            join_keys = ["seed", *KEY, "word"]
            if targets_df is not None:
                contexts_df = contexts_df.join(
                    targets_df.select(*join_keys, lit(True).alias("wanted")),
                    join_keys,
                    "left",
                )
                contexts_df = contexts_df.withColumn(
                    "before", when(col("wanted"), col("before"))
                )
            blocks_df = contexts_df.repartition("seed", "block").sortWithinPartitions(
                "seed", "block"
            )
            return blocks_df.mapInArrow(compare_blocks, _CANDIDATE_SCHEMA)

        return self._in_turns(find_candidates, size, self._within)

    def _in_turns(
        self, run_pass: Callable[[int, int], DataFrame], size: int, temp_dir: str
    ) -> DataFrame:
        """Process seeds in sequential passes, so only one pass has shuffle data on disk at once."""
        num_passes = max(ceil(size / self._turn_bytes), 1)
        pass_dfs = [
            staged(run_pass(pass_idx, num_passes), temp_dir)
            for pass_idx in range(num_passes)
        ]
        return reduce(lambda rows, pass_df: rows.union(pass_df), pass_dfs)


class _SeedBatch:
    """Seeds of a batch of fingerprinted texts, indexed by the batch offset of their first word."""

    def __init__(self, batch: pa.RecordBatch, seed_words: int):
        data, offsets = arrays.flatten_to_bytes(batch["marks"])
        self.marks = data.view(np.uint16)
        self.firsts = offsets // 2
        self.doc = np.repeat(np.arange(len(batch)), np.diff(self.firsts))
        self._words = seed_words
        is_covered = np.zeros(len(self.marks), bool)
        passages = batch["passages"].flatten()
        doc_offsets = self.firsts[pc.list_parent_indices(batch["passages"]).to_numpy()]
        starts, ends = (
            doc_offsets + passages.field(name).to_numpy() for name in ("start", "end")
        )
        is_covered[arrays.ranges(starts, ends - starts)] = True
        self.uncut = ~arrays.window_minima(is_covered, seed_words)

    def whole(self, at: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Return whether the seed at each position fits entirely within its document."""
        return at + self._words <= self.firsts[doc_idx + 1]

    def hashes(self, at: np.ndarray | None = None) -> np.ndarray:
        """Return the seed hashes at the given positions, or at all positions by default."""
        fingerprints = (
            self.marks
            if at is None
            else self.marks[at + np.arange(self._words)[:, None]]
        )
        return arrays.window_hashes(fingerprints.astype(np.uint64), self._words).ravel()

    def before(self, at: np.ndarray) -> np.ndarray:
        """Return each seed's preceding fingerprint, or `UNMATCHED` if it always starts a run."""
        has_predecessor = np.append(np.roll(self.uncut, 1) | ~self.uncut, False)
        has_predecessor[np.minimum(self.firsts, len(self.uncut))] = False
        return np.where(has_predecessor[at], self.marks[at - 1], UNMATCHED)


def _drop_redundant_copies(
    marks: DataFrame, passages: DataFrame, temp_dir: str
) -> DataFrame:
    """Join fingerprinted texts to their `passages` and drop redundant duplicates.

    A duplicate is redundant if it is removed entirely and follows another duplicate. It has nothing
    left to remove, and the earlier one provides all of its contexts.
    """
    id_ranges_df = passages.groupBy("variant").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    first_ids_df = staged(id_ranges_df.filter("first < last").drop("last"), temp_dir)
    joined_df = marks.join(passages.join(first_ids_df, "variant", "left"), KEY, "left")
    is_fully_covered = exists(
        "passages", lambda passage: passage["end"] - passage["start"] == col("words")
    )
    is_redundant = (col("id") > col("first")) & is_fully_covered
    return joined_df.filter(~coalesce(is_redundant, lit(False))).drop("first")


def _marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        starts, ends = arrays.find_word_bounds(data, offsets)
        fingerprints = np.maximum(
            arrays.hash_words(data, starts, ends).astype(np.uint16), FIRST_MARK
        )
        doc_offsets = np.searchsorted(starts, offsets)
        packed = arrays.to_binary_array(fingerprints.view(np.uint8), 2 * doc_offsets)
        keys = {name: batch[name] for name in KEY}
        yield pa.record_batch(keys | {"words": np.diff(doc_offsets), "marks": packed})


def _routed(
    batches: Iterable[pa.RecordBatch],
    limits: Limits,
    buckets: int,
    turn: int,
    turns: int,
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's seeds into one row per bucket, as byte planes for better compression."""
    build_entries = partial(
        _build_seed_entries, limits=limits, buckets=buckets, turn=turn, turns=turns
    )
    for batch in filter(len, batches):
        chunks = arrays.slices_by_size(batch["words"].to_numpy(), _WORDS)
        bucket_ids, entries = map(
            np.concatenate, zip(*(build_entries(batch[chunk]) for chunk in chunks))
        )
        order, counts = np.argsort(bucket_ids, kind="stable"), np.bincount(bucket_ids)
        nonempty_buckets = np.flatnonzero(counts)
        offsets = arrays.lengths_to_offsets(counts[nonempty_buckets])
        for chunk in arrays.slices_by_size(counts[nonempty_buckets], _WORDS):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            rows = [
                entries.take(order[slice(*span)], axis=0).T.ravel()
                for span in pairwise(chunk_offsets)
            ]
            packed = arrays.to_binary_array(
                np.concatenate(rows),
                (chunk_offsets - chunk_offsets[0]) * _ENTRY_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {"bucket": nonempty_buckets[chunk], "entries": packed}
            )


def _build_seed_entries(
    batch: pa.RecordBatch, limits: Limits, buckets: int, turn: int, turns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket id and serialized entry of each seed in pass `turn`."""
    seeds = _SeedBatch(batch, limits.seed_words)
    hashes = seeds.hashes()
    partition_hash = (hashes >> 32).astype(np.uint32)
    bucket_hash = partition_hash // turns
    positions = np.flatnonzero(partition_hash - bucket_hash * turns == turn)
    positions = positions[seeds.whole(positions, seeds.doc[positions])]
    entries = np.empty(len(positions), _ENTRY_DTYPE)
    doc_idx = seeds.doc[positions]
    entries["seed"], entries["before"] = hashes[positions], seeds.before(positions)
    entries["uncut"], entries["id"] = (
        seeds.uncut[positions],
        batch["id"].to_numpy()[doc_idx],
    )
    entries["word"] = positions - seeds.firsts[doc_idx]
    bucket_ids = (bucket_hash[positions] % buckets).astype(np.min_scalar_type(buckets))
    return bucket_ids, entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)


def _find_branch_points(bucket: pa.Table, side: int) -> pa.Table:
    """Return a bucket's branch point positions with their grid dimensions, `rows` and `columns`.

    Seeds are identified by a truncated hash and documents by id alone, which can only add false
    positives. A branch point is flagged `lone` if all its positions share one id, in which case it
    is relevant only if different texts have that id.
    """
    buffers = (np.frombuffer(row.as_buffer(), np.uint8) for row in bucket["entries"])
    byte_planes = np.hstack(
        [buffer.reshape(_ENTRY_DTYPE.itemsize, -1) for buffer in buffers]
    )
    entries = (
        byte_planes.take(_filter_branching_entries(byte_planes), axis=1)
        .T.ravel()
        .view(_ENTRY_DTYPE)
    )
    entries = entries.take(
        np.argsort(entries["seed"].astype(np.int64) << 16 | entries["before"])
    )
    is_seed_start = arrays.mark_run_starts(entries["seed"])
    ids = entries["id"]
    starts, seed_idx = np.flatnonzero(is_seed_start), np.cumsum(is_seed_start) - 1
    branch_idx = np.cumsum(is_seed_start | arrays.mark_run_starts(entries["before"]))
    branch_sizes = np.where(
        entries["before"] == UNMATCHED, 1, np.bincount(branch_idx)[branch_idx]
    )
    is_first_doc = ids == np.minimum.reduceat(ids, starts)[seed_idx]
    has_earlier = ~is_first_doc | (np.bincount(seed_idx[is_first_doc])[seed_idx] > 1)
    num_candidates = (np.bincount(seed_idx)[seed_idx] - branch_sizes) * (
        entries["uncut"] & has_earlier
    )
    last_target_id = np.maximum.reduceat(
        np.where(num_candidates > 0, ids, ids.min(initial=0)), starts
    )[seed_idx]
    keep_mask = (np.add.reduceat(num_candidates, starts) > 0)[seed_idx] & (
        ids <= last_target_id
    )
    entries, seed_idx, has_single_id = (
        entries[keep_mask],
        seed_idx[keep_mask],
        (is_first_doc & (ids == last_target_id))[keep_mask],
    )

    def count_partitions(seed_indices: np.ndarray) -> np.ndarray:
        counts = np.bincount(seed_indices, minlength=len(starts))[seed_idx]
        return np.maximum(np.ceil(counts / side), 1).astype(np.int32)

    grid_fields = {
        "rows": count_partitions(seed_idx[entries["uncut"]]),
        "columns": count_partitions(seed_idx),
        "lone": has_single_id,
    }
    return pa.table(
        {name: entries[name].copy() for name in ("id", "word", "uncut")} | grid_fields
    )


def _filter_branching_entries(byte_planes: np.ndarray) -> np.ndarray:
    """Return the indices of entries whose seed has more than one distinct predecessor.

    Most seeds are filtered out, since they occur only once or only in duplicated text.
    """

    def read_field(name: str) -> np.ndarray:
        dtype, offset = _ENTRY_DTYPE.fields[name]
        return (
            np.stack(byte_planes[offset : offset + dtype.itemsize], axis=1)
            .view(dtype)
            .ravel()
        )

    keys = read_field("seed").astype(np.int64) << 32
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    order = keys.astype(np.uint32)
    is_seed_start = arrays.mark_run_starts(keys >> 32)
    predecessors = read_field("before").take(order)
    seed_idx = np.cumsum(is_seed_start, out=keys)
    is_branching = np.zeros(len(keys) + 1, bool)
    is_branching[
        seed_idx[
            ~is_seed_start
            & (arrays.mark_run_starts(predecessors) | (predecessors == UNMATCHED))
        ]
    ] = True
    return order[is_branching.take(seed_idx)]


def _get_seed_positions(batch: pa.RecordBatch, seeds: _SeedBatch) -> list[np.ndarray]:
    """Return the document index, word index and grid dimensions of `places` with a full seed."""
    positions = batch["places"].flatten()
    doc_idx = pc.list_parent_indices(batch["places"]).to_numpy()
    word_idx, rows, columns = (
        positions.field(name).to_numpy() for name in ("word", "rows", "columns")
    )
    in_bounds = seeds.whole(seeds.firsts[doc_idx] + word_idx, doc_idx)
    return [values[in_bounds] for values in (doc_idx, word_idx, rows, columns)]


def _explode_seed_positions(
    batches: Iterable[pa.RecordBatch], seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Explode the `places` column to one row per position, with its `seed` hash."""
    for batch in batches:
        seeds = _SeedBatch(batch, seed_words)
        doc_idx, word_idx, rows, columns = _get_seed_positions(batch, seeds)
        positions = seeds.firsts[doc_idx] + word_idx
        yield pa.record_batch(
            {
                "seed": seeds.hashes(positions).view(np.int64),
                "id": batch["id"].take(doc_idx),
                "word": word_idx,
            }
            | {"rows": rows, "columns": columns, "uncut": seeds.uncut[positions]}
        )


def _assign_to_blocks(
    salt: np.ndarray, rows: np.ndarray, columns: np.ndarray, uncut: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Replicate positions across blocks, yielding (position index, block, is_target, is_source).

    A position is a source in every block of its column. If uncovered, it is also a target in every
    block of its row.
    """
    assigned_row = salt % rows
    assigned_column = salt // rows % columns
    num_copies = rows + uncut * (columns - 1)
    for chunk in arrays.slices_by_size(num_copies, _COPIES):
        position_idx = np.repeat(np.arange(chunk.start, chunk.stop), num_copies[chunk])
        copy_idx = arrays.ranges(np.zeros_like(num_copies[chunk]), num_copies[chunk])
        is_source = copy_idx < rows[position_idx]
        row = np.where(is_source, copy_idx, assigned_row[position_idx])
        column = (
            assigned_column[position_idx]
            + np.maximum(copy_idx - rows[position_idx] + 1, 0)
        ) % columns[position_idx]
        yield position_idx, row * columns[position_idx] + column, uncut[
            position_idx
        ] & (row == assigned_row[position_idx]), is_source


def _extract_contexts(
    batches: Iterable[pa.RecordBatch], limits: Limits, turn: int, turns: int
) -> Iterator[pa.RecordBatch]:
    """Emit each branch point's context to its blocks in this pass. Only targets have `before`."""
    for batch in batches:
        seeds = _SeedBatch(batch, limits.seed_words)
        doc_idx, word_idx, rows, columns = _get_seed_positions(batch, seeds)
        positions = seeds.firsts[doc_idx] + word_idx
        hashes = seeds.hashes(positions)
        predecessors = seeds.before(positions).astype(np.int32)
        ids, variants = (batch[name].to_numpy()[doc_idx] for name in KEY)
        salt = arrays.mix64(
            (ids ^ variants).view(np.uint64) * arrays.GOLDEN_GAMMA
            + word_idx.astype("u8")
        )
        padded = np.insert(seeds.marks, np.repeat(seeds.firsts, limits.reach), NO_WORD)
        for assignments in _assign_to_blocks(
            (salt >> 1).view(np.int64), rows, columns, seeds.uncut[positions]
        ):
            position_idx, block, *_ = assignments
            selected = np.flatnonzero(
                ((hashes[position_idx] >> 32).view(np.int64) + block) % turns == turn
            )
            if not len(selected):
                continue
            position_idx, block, is_target, is_source = (
                values[selected] for values in assignments
            )
            starts = positions[position_idx] + doc_idx[position_idx] * limits.reach
            contexts = sliding_window_view(padded, limits.width)[starts]
            offsets = np.arange(len(position_idx) + 1) * 2 * limits.width
            yield pa.record_batch(
                {
                    "seed": hashes[position_idx].view(np.int64),
                    "block": block.astype(np.int32),
                }
                | {
                    "id": ids[position_idx],
                    "variant": variants[position_idx],
                    "word": word_idx[position_idx],
                }
                | {
                    "before": pa.array(predecessors[position_idx], mask=~is_target),
                    "offered": is_source,
                }
                | {
                    "context": arrays.to_binary_array(
                        contexts.ravel().view(np.uint8), offsets
                    )
                }
            )


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], limits: Limits, every: bool
) -> Iterator[pa.RecordBatch]:
    """Compare contexts sorted by block, buffering at most a few batches plus one block."""
    buffer, last_key = [], None
    for batch in batches:
        seed = batch["seed"].to_numpy()
        block = batch["block"].to_numpy()
        last_start = np.flatnonzero(arrays.mark_run_starts(seed, block))[-1]
        ends_block = last_start or (buffer and (seed[0], block[0]) != last_key)
        if ends_block and sum(map(len, buffer)) + last_start >= _COMPARED:
            complete_blocks = pa.Table.from_batches([*buffer, batch[:last_start]])
            yield from _compare_contexts(complete_blocks, limits, every).to_batches()
            buffer, batch = [], batch[last_start:]
        buffer.append(batch)
        last_key = seed[-1], block[-1]
    if buffer:
        yield from _compare_contexts(
            pa.Table.from_batches(buffer), limits, every
        ).to_batches()
    # Workers are reused across tasks and would otherwise retain the memory of their largest block.
    pa.default_memory_pool().release_unused()


def _compare_contexts(rows: pa.Table, limits: Limits, every: bool) -> pa.Table:
    """Compare each target (non-null `before`) with every distinct earlier source in its block.

    Targets are deduplicated by document, context and `before`. Only the first is searched, and its
    results are copied to the duplicates.
    """
    rows = rows.sort_by(
        [(name, "ascending") for name in ("seed", "block", *KEY, "word")]
    )
    seed, ids, variants, word_idx = (
        rows[name].to_numpy() for name in ("seed", *KEY, "word")
    )
    packed = rows["context"].combine_chunks()
    contexts = (
        arrays.flatten_to_bytes(packed)[0].view(np.uint16).reshape(-1, limits.width)
    )
    predecessors = rows["before"].fill_null(-1).to_numpy()
    sources = np.flatnonzero(rows["offered"])
    group = np.cumsum(arrays.mark_run_starts(seed, rows["block"].to_numpy()))
    doc_idx = np.cumsum(arrays.mark_run_starts(ids, variants))
    context_keys = group << 32 | packed.dictionary_encode().indices.to_numpy()
    is_target, is_source = np.zeros((2, len(rows)), bool)
    is_source[sources[np.unique(context_keys[sources], return_index=True)[1]]] = True
    targets = np.lexsort((predecessors, doc_idx, context_keys))
    targets = targets[predecessors[targets] >= 0]
    is_first = arrays.mark_run_starts(
        context_keys[targets], doc_idx[targets], predecessors[targets]
    )
    is_target[targets[is_first]] = True
    alignments = _search_alignments(
        contexts,
        group,
        doc_idx,
        np.where(is_target, predecessors, -1),
        is_source,
        limits,
        every,
    )
    starts, counts = np.zeros((2, len(rows)), np.intp)
    starts[targets[is_first]] = np.flatnonzero(is_first)
    counts[targets[is_first]] = np.diff(np.flatnonzero(is_first), append=len(targets))
    target_idx = targets[arrays.ranges(starts[alignments[0]], counts[alignments[0]])]
    _, source_idx, run_lengths = np.repeat(alignments, counts[alignments[0]], axis=1)
    matches = np.column_stack(
        [word_idx[target_idx], word_idx[source_idx], run_lengths]
    ).tolist()
    return pa.table(
        {
            "seed": seed[target_idx],
            "id": ids[target_idx],
            "variant": variants[target_idx],
        }
        | {"source_id": ids[source_idx], "source_variant": variants[source_idx]}
        | {"matches": pa.array(matches, pa.list_(pa.int32()))}
    )


def _search_alignments(
    contexts: np.ndarray,
    group: np.ndarray,
    doc_idx: np.ndarray,
    before: np.ndarray,
    is_source: np.ndarray,
    limits: Limits,
    every: bool,
) -> np.ndarray:
    """Return the target row index, source row index and shared run length of each alignment."""
    is_target = before >= 0
    active_rows = np.flatnonzero(is_target | is_source)
    is_target, is_source = prefilter_contexts(
        *(
            values[active_rows]
            for values in (contexts, group, doc_idx, is_target, is_source)
        ),
        limits,
    )
    active_rows, is_target, is_source = (
        values[is_target | is_source] for values in (active_rows, is_target, is_source)
    )
    contexts, group, before = (
        contexts[active_rows],
        group[active_rows],
        np.where(is_target, before[active_rows], -1),
    )
    search = ContextSearch(contexts, before, doc_idx[active_rows], limits, every)
    sources = np.flatnonzero(is_source)
    source_ends = np.cumsum(is_source) - is_source
    source_starts = np.maximum.accumulate(source_ends * arrays.mark_run_starts(group))
    num_earlier = (source_ends - source_starts) * is_target
    pairwise_targets = np.flatnonzero(is_target & (num_earlier <= _FEW_SOURCES))
    for chunk in arrays.slices_by_size(num_earlier[pairwise_targets], _COPIES):
        chunk_targets = pairwise_targets[chunk]
        counts = num_earlier[pairwise_targets[chunk]]
        search.compare_pairs(
            np.repeat(chunk_targets, counts),
            sources[arrays.ranges(source_starts[chunk_targets], counts)],
        )
    is_target[pairwise_targets] = False
    num_candidates = (
        num_earlier
        - _count_earlier_same_predecessor(
            contexts[:, limits.reach - 1], group, before, is_source
        )
    ) * is_target
    indexed_rows = np.flatnonzero(
        np.bincount(group, num_candidates - _INDEXED_PAIRS)[group] > 0
    )
    candidate_index = CandidateIndex(
        *(values[indexed_rows] for values in (contexts, group, is_target, is_source)),
        limits,
    )
    for candidate_targets, candidate_sources in candidate_index.candidates():
        search.compare_pairs(
            indexed_rows[candidate_targets], indexed_rows[candidate_sources]
        )
    is_target[indexed_rows], is_target[indexed_rows[candidate_index.unlisted]] = (
        False,
        True,
    )
    remaining_targets = np.flatnonzero(is_target)
    for start, end in pairwise(
        [
            *np.flatnonzero(arrays.mark_run_starts(group[remaining_targets])),
            len(remaining_targets),
        ]
    ):
        group_start = np.searchsorted(group, group[remaining_targets[start]])
        last_target = remaining_targets[end - 1]
        if is_source[group_start:last_target].any():
            search.compare(
                remaining_targets[start:end],
                group_start + np.flatnonzero(is_source[group_start:last_target]),
            )
    target_idx, source_idx, run_lengths = (
        np.array(search.found(), np.intp).reshape(-1, 3).T
    )
    return np.stack([active_rows[target_idx], active_rows[source_idx], run_lengths])


def _count_earlier_same_predecessor(
    predecessors: np.ndarray,
    group: np.ndarray,
    before: np.ndarray,
    is_source: np.ndarray,
) -> np.ndarray:
    """For each target, count the earlier sources in its group whose predecessor equals `before`."""
    row_idx = np.arange(len(group))
    num_rows = len(group)
    source_keys = np.sort(
        (((group << 16) + predecessors) * num_rows + row_idx)[is_source]
    )
    base_keys = ((group << 16) + before) * num_rows
    return np.searchsorted(source_keys, base_keys + row_idx) - np.searchsorted(
        source_keys, base_keys
    )
