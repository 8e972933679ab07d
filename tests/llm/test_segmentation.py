"""Tests that sampled segmentations are distinct, follow the lattice distribution and round-trip."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tripstrata.llm import queries
from tripstrata.llm.lattice import Vocabulary
from tripstrata.llm.segmentation import (
    decode_pieces,
    load_vocabulary,
    sample_segmentations,
)

# Synthetic vocabulary mapping each piece to its probability.
PIECES = {" ": 0.2, "a": 0.3, "b": 0.2, " a": 0.1, "ab": 0.15, " ab": 0.02, "ba": 0.03}
TOY_VOCABULARY = Vocabulary(
    [*(bytes([byte]) for byte in range(256)), *map(str.encode, PIECES)],
    np.log([*[1e-9] * 256, *PIECES.values()]),
    np.arange(256, dtype=np.int32),
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def enumerate_segmentations(text):
    """Map every segmentation of the text into PIECES to its unnormalized probability."""
    if not text:
        return {(): 1.0}
    return {
        (256 + index, *suffix_ids): prob * weight
        for index, (piece, prob) in enumerate(PIECES.items())
        if text.startswith(piece)
        for suffix_ids, weight in enumerate_segmentations(text[len(piece) :]).items()
    }


def compute_segmentation_probabilities(text):
    weights = enumerate_segmentations(f" {text}")
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_sample_size_returns_every_segmentation_once(spark):
    expected = compute_segmentation_probabilities("abab ba")
    rows = collect_dicts(
        sample_segmentations(
            make_documents_df(spark, ["abab ba"]), TOY_VOCABULARY, samples=99, alpha=1
        )
    )
    assert len(rows) == len(expected) and {row["log_inclusion"] for row in rows} == {0}
    assert {
        tuple(r["piece_ids"]): math.exp(r["log_prob"]) for r in rows
    } == pytest.approx(expected)


def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(spark):
    expected = compute_segmentation_probabilities("ab a")
    n_docs = 8000
    rows = collect_dicts(
        sample_segmentations(
            make_documents_df(spark, ["ab a"] * n_docs),
            TOY_VOCABULARY,
            samples=3,
            alpha=1,
        )
    )
    sample_counts = Counter((row["sample"], tuple(row["piece_ids"])) for row in rows)
    estimated_probs = defaultdict(float)
    for row in rows:
        weight = math.exp(row["log_prob"] - row["log_inclusion"])
        estimated_probs[tuple(row["piece_ids"])] += weight / n_docs
    for ids, p in expected.items():
        second_draw_prob = sum(
            q * p / (1 - q) for other_ids, q in expected.items() if other_ids != ids
        )
        frequencies = [sample_counts[sample, ids] / n_docs for sample in (0, 1)]
        assert frequencies == pytest.approx([p, second_draw_prob], abs=0.02)
    assert estimated_probs == pytest.approx(expected, abs=0.02)


def test_edge_cases_round_trip_and_sampling_is_partition_independent(spark, model_path):
    vocabulary = load_vocabulary(spark, model_path)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [" lead", "a" * 3000, "<s> <0x41>", *EDGE_CASE_ROWS])
    )
    samples_df = sample_segmentations(docs_df, vocabulary)
    rows = collect_dicts(
        samples_df.withColumn("back", decode_pieces(col("piece_ids"), vocabulary))
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert len(rows) == 2 * docs_df.count() - 2 and preserves_conflicting_columns(rows)
    for row in rows:
        assert (
            row["back"]
            == reference_tokenizer.decode(row["piece_ids"])
            == (row["text"] or "")
        )
    columns = ("doc_id", "sample", "piece_ids", "log_inclusion")
    resampled_df = sample_segmentations(docs_df.repartition(1), vocabulary)
    assert collect_sorted_tuples(resampled_df, *columns) == collect_sorted_tuples(
        rows, *columns
    )
    assert sample_segmentations(docs_df.limit(0), vocabulary).isEmpty()


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    piece_ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(259, NULL, -1, 9999, 258)), (array(255))"
    )
    decoded_df = piece_ids_df.select(
        decode_pieces(col("col1"), TOY_VOCABULARY).alias("text")
    )
    assert collect_sorted_tuples(decoded_df, "text") == [
        (None,),
        ("",),
        ("ab",),
        ("\ufffd",),
    ]


def test_sample_data_segmentations_are_distinct_and_round_trip(spark, sample_folder):
    rows = collect_sorted_tuples(
        queries.sentencepiece_samples(spark, sample_folder),
        "doc_id",
        "piece_ids",
        "round_trip",
    )
    assert all(round_trip for _, _, round_trip in rows)
    assert len({(doc_id, *ids) for doc_id, ids, _ in rows}) == len(rows)
