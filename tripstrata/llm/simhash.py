"""Near-duplicate detection with SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. The index
keys fingerprints by byte position and value. Within each posting list, candidate pairs are filtered
by their number of matching bytes and then verified by exact Hamming distance.

Posting lists grow with the corpus, so large corpora use composite keys of two to four bytes. Lists
that are still too long are split into blocks, and each pair of blocks (a tile) is a unit of work.
Neither step changes which pairs are found. Fingerprints are deduplicated before indexing, and each
task emits only the edges needed to connect the components it finds.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.frames import (
    KEY,
    NULL_ID,
    pack_with_keys,
    staged,
    unpack_rows,
    use_small_batches,
    to_utf8_bytes,
)
from tripstrata.operators.graphs import connected_components

_BYTES = 8
_HASH_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 64


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    ASCII letters are lowercased, and a bit is set if it is set in more than half of the XXH64
    hashes of the word shingles. A text with fewer than `shingle_words` words forms a single
    shingle. Nulls and texts without words return zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(to_utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    list_size: int = 2048,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest `doc_id` in the connected component. Rows with a null id are
    matched like any other; a component containing only such rows has a null `component_id`. Texts
    without words all have fingerprint zero. `list_size` is the threshold for splitting posting
    lists and does not affect the result.
    """
    return _with_group_representatives(
        docs, shingle_words, max_distance, list_size
    ).select(
        "doc_id", "fingerprint", nullif("leader.id", lit(NULL_ID)).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    list_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing one with the smallest id."""
    members = _with_group_representatives(docs, shingle_words, max_distance, list_size)
    representatives = staged(
        members.filter(struct(*KEY) == col("leader")).select(*KEY).distinct()
    )
    tiebreaker = col("row").withField("text", lit("")).cast("string")
    deduplicated = (
        pack_with_keys(docs).groupBy(*KEY).agg(min_by("row", tiebreaker).alias("row"))
    )
    return unpack_rows(deduplicated.join(representatives, KEY, "left_semi"))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, list_size: int
) -> DataFrame:
    """Build edges connecting near-duplicate `fingerprint` values. The input must be distinct."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            "Close fingerprints share a byte only up to a distance of 7 bits."
        )
    postings = _build_postings(fingerprints, max_distance, list_size)
    oversized_lists = staged(
        postings.groupBy("list")
        .agg(ceil(F.count("*") / list_size).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    replicated = postings.join(oversized_lists, "list", "left").select(
        "list",
        "fingerprint",
        pmod(xxhash64("fingerprint"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    block = col("block")
    other_block = col("partner")
    value = col("fingerprint")
    tiles = replicated.groupBy(
        "list", least(block, other_block), greatest(block, other_block)
    ).agg(
        collect_list(when(block <= other_block, value)).alias("left"),
        collect_list(when(block >= other_block, value)).alias("right"),
        F.count("*").alias("size"),
    )
    build_edges = partial(_build_tile_edges, max_distance=max_distance)
    block_pairs = tiles.filter("size > 1").select("left", "right")
    # A retried task may emit different edges, so materialize each task's output before any shuffle.
    return staged(block_pairs.mapInArrow(build_edges, "source long, target long"))


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, list_size: int
) -> DataFrame:
    """Return each row's key, `doc_id`, `fingerprint` and its group's minimum key as `leader`."""
    use_small_batches(docs.sparkSession)
    fingerprint_col = fingerprint(col("row.text"), shingle_words).alias("fingerprint")
    hashed_docs = staged(
        pack_with_keys(docs).select(*KEY, "row.doc_id", fingerprint_col)
    )
    fingerprints = staged(hashed_docs.select("fingerprint").distinct())
    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, list_size)
    )
    members = hashed_docs.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = staged(members.withColumn("root", coalesce("root", "fingerprint")))
    # Materialize both sides of the join so Spark can split a very large group's skewed partition.
    representatives = staged(
        members.groupBy("root").agg(F.min(struct(*KEY)).alias("leader"))
    )
    return members.join(representatives, "root")


def _build_postings(
    fingerprints: DataFrame, max_distance: int, list_size: int
) -> DataFrame:
    """Build the inverted index, with one row per `fingerprint` and posting list key (`list`).

    A near-duplicate pair differs in at most `max_distance` bytes, so its first `key_bytes` matching
    bytes are among the first `max_distance + key_bytes`. Only those positions need indexing.
    """
    count, key_bytes = fingerprints.count(), 1
    while count > list_size * 256**key_bytes and key_bytes < _BYTES - max_distance:
        key_bytes += 1
    byte_cols = [
        shiftright("fingerprint", 8 * pos).bitwiseAND(255) for pos in range(_BYTES)
    ]
    list_keys = [
        xxhash64(lit(i), *(byte_cols[pos] for pos in positions))
        for i, positions in enumerate(
            combinations(range(max_distance + key_bytes), key_bytes)
        )
    ]
    return fingerprints.select("fingerprint", explode(array(*list_keys)).alias("list"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _build_tile_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of tiles, yield edges from matched fingerprints to their component minimum."""
    for batch in batches:
        nodes = np.unique(
            np.concatenate([side.flatten().to_numpy() for side in batch.columns])
        )
        parents = np.arange(len(nodes))
        for tile in zip(*batch.columns):
            left, right = (side.values.to_numpy() for side in tile)
            left_nodes = np.searchsorted(nodes, left)
            right_nodes = np.searchsorted(nodes, right)
            for left_idx, right_idx in _find_close_pairs(left, right, max_distance):
                _union_sets(parents, left_nodes[left_idx], right_nodes[right_idx])
        roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
        yield pa.record_batch({"source": nodes, "target": roots}).filter(nodes != roots)


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield batches of index pairs within `max_distance`, prefiltering by matching byte count."""
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        diff_bits = (
            (left[start : start + _ROW_BATCH_SIZE, None] ^ right)
            .view(np.uint64)
            .ravel()
        )
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        pairs = np.flatnonzero(
            (matching_bytes >= _BYTES - max_distance) & (matching_bytes < _BYTES)
        )
        pairs = pairs[np.bitwise_count(diff_bits[pairs]) <= max_distance]
        if len(pairs):
            yield start + pairs // len(right), pairs % len(right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
