"""Tests that radix-sort substring deduplication matches a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tripstrata.llm import queries
from tripstrata.llm.arrays import sliding_uint64
from tripstrata.llm.radix import flag_repeated_prefixes
from tripstrata.llm.suffix_dedup import remove_repeated_bytes


def brute_force_dedup(texts, width):
    """Deduplicate the texts in order, yielding the retained bytes and removed spans of each."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                duplicate_mask[i : i + width] = b"x" * width
            seen.add(data[i : i + width])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield retained_bytes, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]


def get_dedup_result(row):
    return row["kept"], [(span["start"], span["end"]) for span in row["removed_spans"]]


@given(
    st.lists(st.sampled_from([b"a" * 7, b"ab", b"\x00", b"\xff"]), max_size=60),
    st.integers(8, 21),
)
def test_flags_repeated_windows_after_first_occurrence(chunks, depth):
    data = b"".join(chunks)
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    digits = sliding_uint64(np.frombuffer(data, np.uint8))
    offsets = np.arange(len(windows))
    is_repeated = flag_repeated_prefixes(digits, offsets, np.zeros(len(windows)), depth)
    assert list(is_repeated) == [
        window in windows[:i] for i, window in enumerate(windows)
    ]


@pytest.mark.parametrize(
    ("width", "bucket_windows"), [(8, 10**6), (13, 3), (100, 10**6), (100, 1)]
)
def test_matches_brute_force_on_random_and_periodic_texts(
    without_broadcasts, width, bucket_windows
):
    rng = random.Random(width)
    base_text = "".join(rng.choices("abé", k=1500))
    substrings = [
        base_text[i : i + rng.randint(1, 150)] for i in rng.choices(range(1400), k=240)
    ]
    texts = ["".join(substrings[i : i + 3]) for i in range(0, 240, 3)]
    texts += [
        "z" * 99,
        "z" * 100,
        "z" * 70_000,
        "tick tock " * 900,
        base_text[:60],
        base_text[60:120],
    ]
    docs_df = make_documents_df(without_broadcasts, texts).repartition(3)
    rows = collect_dicts(remove_repeated_bytes(docs_df, width, bucket_windows))
    actual = [
        get_dedup_result(row) for row in sorted(rows, key=lambda row: row["doc_id"])
    ]
    assert actual == list(brute_force_dedup(texts, width))


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicates = [(None, prose("repeated row")), (999, prose("very long", 60_000))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    rows = collect_dicts(remove_repeated_bytes(docs_df))
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and preserves_conflicting_columns(rows)
    for row in rows:
        data = (row["text"] or "").encode()
        is_duplicate = (row["doc_id"], row["text"]) in duplicates
        assert get_dedup_result(row) == (
            (b"", [(0, len(data))]) if is_duplicate else (data, [])
        )
    assert remove_repeated_bytes(docs_df.limit(0)).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_folder):
    docs = sorted(
        read_sample_table(sample_folder, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = []
    for doc, (retained_bytes, spans) in zip(
        docs, brute_force_dedup((doc["text"] for doc in docs), 100)
    ):
        size = len((doc["text"] or "").encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(retained_bytes), len(spans), digest)
        )
    result_df = queries.suffix_dedup(spark, sample_folder)
    assert collect_sorted_tuples(result_df, *result_df.columns) == expected
