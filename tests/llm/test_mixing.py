"""Tests for source mixing by Poisson resampling: target weights, determinism and global shuffle."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_dicts
from tripstrata.llm.mixing import mix_sources, poisson_quantiles


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 900.0])
def test_poisson_quantiles_match_inverse_cdf(rate):
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(2000)
    ]
    uniform = np.random.default_rng(1).random(2000)
    expected = np.searchsorted(np.cumsum(pmf), uniform, "right")
    assert list(poisson_quantiles(uniform, np.full(2000, rate))) == list(expected)


def test_mix_matches_target_weights_regardless_of_partitioning(
    spark, without_broadcasts
):
    sources = ["hot"] * 3000 + [None] * 500 + ["unnamed"] * 499 + ["tiny"]
    rows = [(n, "ten chars.", "en", source) for n, source in enumerate(sources)]
    weights = {"hot": 1, None: 2, "tiny": 1, "absent": 5}
    mixed = collect_dicts(
        mix_sources(make_documents_df(spark, rows), weights, epochs=2)
    )
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == pytest.approx(
        {"hot": 2000, None: 4000, "tiny": 2000}, rel=0.08
    )
    shuffle_keys = [row["shuffle_key"] for row in mixed]
    assert shuffle_keys == sorted(shuffle_keys)
    assert len({(row["doc_id"], row["copy"]) for row in mixed}) == len(shuffle_keys)
    distinct_doc_count = len({row["doc_id"] for row in mixed if row["source"] == "hot"})
    assert distinct_doc_count == pytest.approx(3000 * (1 - math.exp(-2 / 3)), rel=0.08)
    rerun_df = mix_sources(
        make_documents_df(without_broadcasts, rows).repartition(3), weights, epochs=2
    )
    assert collect_dicts(rerun_df) == mixed


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    mixed = collect_dicts(mix_sources(docs, epochs=12))
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert preserves_conflicting_columns(mixed) and copy_counts[905] % 2 == 0
    assert copy_counts.keys() == {902, 903, 904, 905, 906, 907, None}
    assert mix_sources(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})
