"""Tests that quality metrics match a Python reference and the divergence filter drops only junk."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    read_sample_table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tripstrata.llm import queries
from tripstrata.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    keep_good_documents,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    data = (text or "").encode()
    words = [word.decode() for word in data.split()]
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols, n_dup_lines = sum(map(data.count, b"#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\n \nx\n \nx \n<#>",
        "a b",
        "a\x85b\x1cc",
    ]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, [*texts, *EDGE_CASE_ROWS]))
    )
    rows = collect_dicts(evaluated_df)
    assert len(rows) == len(texts) + len(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(rows)
    for row in rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row["text"]
        )
        assert row["kept"] == (not row["base_failed"])
    assert "Python" not in evaluated_df._jdf.queryExecution().executedPlan().toString()


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions(
    spark,
):
    cases = [([2, 1], [0.5, 0.25]), ([4, 0], [0.0, 0.5]), ([4, 0], [0.5, 0.5])]
    distances = [
        jensen_shannon_distance(lit(counts), lit(4), lit(probs))
        for counts, probs in cases
    ]
    overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(
        [0, 1, overlap_distance]
    )


def test_drops_junk_regardless_of_frequency_unless_too_short_to_score(
    without_broadcasts,
):
    keywords = [word for word in generate_words("list", 600) if len(word) > 4]
    junk = [
        prose("loud").upper(),
        " | ".join(generate_words("menu", 200)),
        " ".join(keywords),
    ]
    repeated_junk = [junk[0], junk[1], "buy now " * 200] * 30
    texts = [*map(prose, range(20)), " ".join(keywords[:60]), *junk, *repeated_junk]
    docs_df = make_documents_df(without_broadcasts, texts)
    filtered_df = keep_good_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(21)
    ]
    assert keep_good_documents(docs_df.limit(0)).isEmpty()


def test_quality_filter_agrees_with_sample_labels(spark, sample_folder):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_rules(spark, sample_folder))
    }
    for doc in read_sample_table(sample_folder, "documents"):
        assert tuple(
            rows_by_id[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ) == compute_expected_metrics(doc["text"])
    labelled_rows = [
        (rows_by_id[r["doc_id"]], r["quality"])
        for r in read_sample_table(sample_folder, "labels")
    ]
    matches = [
        row["kept"] == quality for row, quality in labelled_rows if row["n_words"] >= 50
    ]
    assert sum(matches) >= 0.98 * len(matches)
