"""Graph algorithms on edge tables with the columns `source` and `target`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tripstrata.functions.numbers import or_zero, sum_where
from tripstrata.scratch import materialize, materialize_with_metric

# Sentinel id outside the 32-bit range, so it cannot collide with a real node.
_DANGLING_POOL_NODE = 1 << 32

# Beyond this many iterations, query planning costs more than materializing the result.
_STEPS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the lowest node in its connected component.

    Each node takes its lowest smaller neighbour as its parent, and the resulting trees are
    contracted. The numbers of contractions and path compression steps are both logarithmic in the
    length of the longest path. All join inputs are materialized, so Spark can broadcast a small
    side or split a partition skewed by a hot root.
    """
    roots = edges.selectExpr("source AS node", "target AS root").limit(0)
    while True:
        oriented_edges = edges.filter("source != target").selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        edges, edge_count = materialize_with_metric(
            oriented_edges.distinct(), count("*")
        )
        if not edge_count:
            return roots
        parents = edges.groupBy("source").agg(F.min("target")).toDF("node", "root")
        roots = _compress_paths(roots.unionByName(parents))
        for endpoint in ("source", "target"):
            edges_with_roots = edges.join(
                roots.withColumnRenamed("node", endpoint), endpoint, "left"
            )
            edges = edges_with_roots.withColumn(
                endpoint, coalesce("root", endpoint)
            ).drop("root")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at its root using pointer jumping, which halves depths each iteration."""
    while True:
        compressed = forest.join(
            forest.toDF("root", "above"), "root", "left"
        ).selectExpr("node", "coalesce(above, root) AS root", "above")
        compressed, updated_count = materialize_with_metric(compressed, count("above"))
        forest = compressed.drop("above")
        if not updated_count:
            return forest


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each `node`'s PageRank `score` over edges with a `weight` column.

    Runs a fixed number of iterations from a uniform distribution. Node ids must be 32-bit
    integers. Dangling nodes (no outgoing edges) distribute their score over all nodes, so the
    scores sum to 1. The result also includes each node's `weight_out` and `weight_in`.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "weight", "stack(2, source, true, target, false) AS (node, is_source)"
    )
    nodes, node_count = materialize_with_metric(
        endpoints.groupBy("node").agg(
            sum_where(col("is_source"), "weight").alias("weight_out"),
            sum_where(~col("is_source"), "weight").alias("weight_in"),
        ),
        count("*"),
    )
    transitions = materialize(_build_transition_edges(edges, nodes, node_count))
    uniform_score = sum_where(col("source") == _DANGLING_POOL_NODE, "share")
    incoming_score = or_zero(F.sum(col("score") * col("share")))
    scores = transitions.groupBy("target").agg(uniform_score.alias("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores.toDF("source", "score"), "source", "left")
            .groupBy("target")
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if iteration % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
    return nodes.join(scores.toDF("node", "score"), "node")


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return edges with their transition probability as `share`.

    A virtual pool node represents all dangling nodes: it receives their incoming score and
    redistributes it uniformly. This avoids a separate global aggregation in each iteration.
    """
    transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .selectExpr("source", "target", "weight / weight_out AS share")
        .union(
            nodes.select(lit(_DANGLING_POOL_NODE), "node", lit(1 / max(node_count, 1)))
        )
    )
    dangling_nodes = nodes.filter("weight_out = 0").selectExpr("node AS target")
    pool_transitions = transitions.join(dangling_nodes, "target").withColumn(
        "target", lit(_DANGLING_POOL_NODE)
    )
    return transitions.unionByName(pool_transitions)


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum path `cost` for each connected pair of distinct nodes.

    Costs must be positive. Each iteration doubles the maximum number of edges in a path. Only
    pairs improved by the previous iteration are extended, since the first half of any newly found
    path is one of them.
    """
    paths = edges.withColumn("is_improved", lit(True))
    improved = True
    while improved:
        prefixes = paths.filter("is_improved").selectExpr(
            "source", "target AS via", "cost AS head"
        )
        suffixes = paths.selectExpr("source AS via", "target", "cost AS tail")
        # The join fans out, so it needs more partitions than its input size suggests.
        num_partitions = edges.sparkSession.sparkContext.defaultParallelism
        candidate_paths = (
            prefixes.repartition(num_partitions, "source")
            .join(suffixes, "via")
            .filter("source != target")
            .selectExpr("source", "target", "head + tail AS cost", "NULL AS known")
        )
        shortest_paths = (
            candidate_paths.union(
                paths.selectExpr("source", "target", "cost", "cost AS known")
            )
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("is_improved"),
            )
        )
        paths, improved = materialize_with_metric(
            shortest_paths, count_if("is_improved")
        )
    return paths.drop("is_improved")
