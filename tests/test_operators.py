"""Tests that compare the skew-safe operators with brute-force reference implementations."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import ceil, col, floor, lit

from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tripstrata.functions.offsets import within_ranges
from tripstrata.operators.graphs import (
    all_pairs_shortest_paths,
    connected_components,
    page_rank,
)
from tripstrata.operators.joins import lookup_join, exclude_existing_rows
from tripstrata.operators.ordering import (
    sum_by_upper_bound,
    with_lag_values,
    with_row_numbers,
    with_prefix_sums,
)
from tripstrata.operators.quantiles import values_at_ranks
from tripstrata.schemas import DOUBLE, INT, LONG, STRING

# IDs on both sides of zero and of several block boundaries.
IDS = [-70_000, -1, 0, 1, 65_534, 65_535, 65_536, 65_537, 131_072]
IDS += [2**24 - 1, 2**24, 2**40, 2**40 + 1, 2**40 + 9_000]


def test_scans_continue_across_blocks_and_reset_per_group(spark):
    groups = {"hot": IDS, "lone": [65_536], "sparse": IDS[::3]}
    df = make_df(
        spark,
        [(key, row_id) for key in groups for row_id in groups[key]],
        key=STRING,
        id=LONG,
    )
    window_args = (["key"], ["id"])
    indexed_rows = [
        (key, row_id, index)
        for key in groups
        for index, row_id in enumerate(groups[key])
    ]

    def collect_output(result_df):
        return collect_sorted_tuples(result_df, "key", "id", "out")

    assert (
        collect_output(with_row_numbers(df, *window_args, "out", start=0))
        == indexed_rows
    )
    assert collect_output(with_prefix_sums(df, *window_args, out=col("id"))) == [
        (key, row_id, sum(groups[key][:index])) for key, row_id, index in indexed_rows
    ]
    assert collect_output(with_lag_values(df, *window_args, out=col("id"))) == [
        (key, row_id, groups[key][index - 1] if index else None)
        for key, row_id, index in indexed_rows
    ]


def test_sum_assigns_each_row_to_lowest_inclusive_upper_bound(spark):
    bounds = [-80_000, 0, 0, 65_535, 65_536, 500_000, 600_000, 2**40]
    df = make_df(spark, zip(IDS), id=LONG)
    bounds_df = make_df(spark, zip(bounds), mark=LONG)
    row_bounds = [
        min(bound for bound in bounds if bound >= n) for n in IDS if n <= max(bounds)
    ]
    totals_df = sum_by_upper_bound(df, bounds_df, [], rows=lit(1))
    assert collect_sorted_tuples(totals_df, "mark", "rows") == sorted(
        {(b, row_bounds.count(b)) for b in row_bounds}
    )


def test_values_at_ranks_are_exact_despite_ties(spark):
    rng = random.Random(1)
    groups = {
        n: sorted(rng.randrange(-30, 30) / 4 for _ in range(n)) for n in (1, 2, 301)
    }
    df = make_df(
        spark, [(key, x) for key in groups for x in groups[key]], key=INT, x=DOUBLE
    )
    ranks = {"low": lit(1), "middle": ceil(col("n") / 2), "high": col("n")}
    result_df = values_at_ranks(df, ["key"], "x", floor("x"), **ranks)
    assert collect_sorted_tuples(result_df, "n", *ranks) == [
        (n, values[0], values[math.ceil(n / 2) - 1], values[-1])
        for n, values in groups.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_with_skewed_key(session, how):
    df = make_df(
        session, enumerate(["hot"] * 90 + ["cold", "other", None]), id=LONG, key=STRING
    )
    lookup_df = make_df(
        session, [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)], key=STRING, x=INT
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "id", how), df.join(lookup_df, "key", how)
    )


def test_exclude_existing_rows_keeps_null_keys(session):
    df = make_df(session, [(1, 1), (1, 2), (1, 2), (None, 1)], a=INT, b=INT)
    existing_df = make_df(session, [(1, 1), (1, 1), (None, 1), (2, 2)], a=INT, b=INT)
    assert collect_sorted_tuples(exclude_existing_rows(df, existing_df), "a", "b") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert exclude_existing_rows(df, existing_df.limit(0)) is df


@pytest.mark.parametrize("partitions", [0, 3, 200])
def test_offset_range_filter_handles_any_partition_count(spark, partitions):
    ranges = {2 * p: range(p % 3, p % 3 + 2) for p in range(partitions)}
    positions = list(itertools.product(range(-1, 402), range(5)))
    filtered_df = make_df(spark, positions, p=INT, o=LONG).filter(
        within_ranges(ranges, "p", "o")
    )
    assert collect_sorted_tuples(filtered_df, "p", "o") == [
        (p, o) for p, o in positions if o in ranges.get(p, ())
    ]


def test_connected_components_handles_long_shuffled_chains(spark):
    nodes = random.Random(2).sample(range(1000), 260)
    chain, star = nodes[:200], nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (2000, 2000),
    ]
    components_df = connected_components(
        make_df(spark, edges, source=LONG, target=LONG)
    )
    assert collect_sorted_tuples(components_df, "node", "root") == sorted(
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    )


def test_shortest_paths_match_floyd_warshall(spark):
    costs = {(n, n + 1): 1 for n in range(11)} | {
        (0, 11): 50,
        (9, 2): 3,
        (4, 7): 2,
        (20, 0): 1,
    }
    edges = [(*pair, cost) for pair, cost in costs.items()]
    edges_df = make_df(spark, edges, source=INT, target=INT, cost=LONG)
    for via, start, end in itertools.permutations([*range(12), 20], 3):
        if (start, via) in costs and (via, end) in costs:
            candidate_cost = costs[start, via] + costs[via, end]
            costs[start, end] = min(
                costs.get((start, end), candidate_cost), candidate_cost
            )
    actual = collect_sorted_tuples(
        all_pairs_shortest_paths(edges_df), "source", "target", "cost"
    )
    assert actual == sorted((*pair, cost) for pair, cost in costs.items())


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 2, 1), (2, 4, 4), (5, 1, 2)]
    nodes = range(1, 6)
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / 5
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / 5 + 0.85 * contributions[node] for node in nodes}
    ranks_df = page_rank(
        make_df(spark, edges, source=INT, target=INT, weight=LONG), 7, 0.85
    )
    assert {
        row["node"]: row["score"] for row in collect_dicts(ranks_df)
    } == pytest.approx(scores)
