"""Tests that the byte index finds the same clusters as an all-pairs fingerprint comparison."""

import random

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples
from tripstrata.llm import queries
from tripstrata.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
)
from tripstrata.schemas import LONG


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - i
        for i, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(bits)
    )


def groups(nodes, edges):
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]


def test_fingerprint_matches_reference_on_short_and_edge_case_texts(spark):
    docs_df = make_documents_df(
        spark, ["A b", "a B c d e", "É x y z", "x x x x x y", *EDGE_CASE_ROWS[:5]]
    )
    for text, value in docs_df.select("text", fingerprint(docs_df.text)).collect():
        assert value % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("list_size", [2, 16, 2048])
def test_components_are_preserved_when_posting_lists_are_intersected_or_split(
    without_broadcasts, list_size
):
    rng, values = random.Random(3), set()
    for _ in range(70):
        value = rng.getrandbits(64) | 0xFF
        for _ in range(9):
            value ^= sum(
                1 << 8 * byte_index + rng.randrange(8)
                for byte_index in rng.sample(range(8), rng.randint(3, 5))
            )
            values.add(value)
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = make_df(
        without_broadcasts, [(signed,) for signed in fingerprints], fingerprint=LONG
    )
    edges = collect_sorted_tuples(
        build_fingerprint_edges(fingerprints_df, 4, list_size), "source", "target"
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    duplicates = [
        (5, prose("very long", 60_000) + " more"),
        (None, prose("repeated row")),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    rows = collect_dicts(drop_near_duplicates(docs_df))
    assert preserves_conflicting_columns(rows)
    assert [doc_id for (doc_id,) in collect_sorted_tuples(rows, "doc_id")] == [
        None,
        5,
        900,
        903,
        904,
        905,
        906,
        906,
    ]
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_folder):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_sample_table(sample_folder, "documents")
    }
    expected = groups(fingerprints, find_near_duplicate_pairs(fingerprints))
    result_df = queries.simhash_dedup(spark, sample_folder)
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (doc_id, f"{value:016x}", min(expected[doc_id]))
        for doc_id, value in sorted(fingerprints.items())
    ]
