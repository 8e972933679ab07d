"""Tests for vector search recall, exact scoring and candidate pruning thresholds."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.corpus import read_sample_table, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples
from tripstrata.llm import queries
from tripstrata.llm.dimension_scan import estimate_distance_ratio_thresholds
from tripstrata.llm.vector_search import nearest_neighbours, compute_recall
from tripstrata.schemas import DOUBLE, LONG
from tripstrata.scratch import materialize

COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=LONG, embedding=ArrayType(DOUBLE))


def check_scores_and_compute_recall(neighbours_df, embeddings):
    """Assert exact scores and return recall@20 against brute force for queries 0, 20, 40, etc."""
    dot_products = embeddings @ embeddings.T
    np.fill_diagonal(dot_products, -np.inf)
    rows = collect_sorted_tuples(neighbours_df, *COLUMNS)
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, len(embeddings), 20) for r in range(1, 21)
    ]
    assert [score for *_, score in rows] == pytest.approx(
        [dot_products[q, v] for q, _, v, _ in rows]
    )
    return np.mean(
        [
            v in np.argsort(-dot_products[q].round(9), kind="stable")[:20]
            for q, _, v, _ in rows
        ]
    )


def test_recall_on_sample_data(spark, sample_folder):
    rows = sorted(
        read_sample_table(sample_folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    embeddings = np.array([row["embedding"] for row in rows])
    assert (
        check_scores_and_compute_recall(
            queries.vector_search(spark, sample_folder), embeddings
        )
        >= 0.9
    )


def test_recall_with_clusters_varying_norms_and_heavily_duplicated_vector(
    without_broadcasts,
):
    rng = np.random.default_rng(5)
    embeddings = rng.normal(size=(12, 40))[rng.integers(12, size=1500)]
    embeddings += rng.normal(size=(1500, 40))
    embeddings *= rng.lognormal(sigma=0.3, size=(1500, 1))
    embeddings[::3] = embeddings[0]
    vectors_df = make_vectors_df(without_broadcasts, enumerate(embeddings.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = materialize(
        nearest_neighbours(vectors_df, queries_df, block_rows=20)
    )
    recall = check_scores_and_compute_recall(neighbours_df, embeddings)
    assert recall >= 0.9 and compute_recall(
        neighbours_df, vectors_df, queries_df
    ) == pytest.approx(recall)


def test_handles_ties_invalid_vectors_and_empty_input(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
        )
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (3, 4, 5)"), recall=0, lists=3
    )
    assert collect_sorted_tuples(neighbours_df, *COLUMNS) == [
        (1, 1, 3, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).columns == list(COLUMNS)


def test_partial_distance_ratios_exceed_thresholds_at_target_rate():
    squares = np.random.default_rng(0).normal(size=(50_000, 64)) ** 2
    partial_ratios = squares.cumsum(axis=1)[:, 15:48:16] / squares.sum(
        axis=1, keepdims=True
    )
    assert (partial_ratios > estimate_distance_ratio_thresholds(64, 0.01)[:3]).mean(
        axis=0
    ) == pytest.approx(0.01, abs=0.003)
