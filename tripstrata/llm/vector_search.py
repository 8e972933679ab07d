"""Approximate nearest neighbour search by inner product, using an IVF index with adaptive scans.

Each vector is assigned to the inverted list of its nearest centroid. A query first probes its few
nearest lists and takes its k-th best score as a lower bound (`floor`). It then probes its remaining
lists, where partial distances prune most candidates early because they cannot reach that bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripstrata.llm import arrays
from tripstrata.llm.dimension_scan import (
    InvertedListScanner,
    estimate_distance_ratio_thresholds,
    fit_index,
    find_nearest_lists,
    rotate_and_normalize,
)
from tripstrata.llm.frames import get_shuffle_partitions, staged, use_small_batches

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CELL_KEY = ["list", "member_block", "query_block"]
_QUERY_BATCH_SIZE = 64
_SAMPLE_ROWS_PER_LIST = 16
# The first pass scans 1/N of a query's lists to establish its score lower bound.
_FIRST_SHARE = 10


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    significance: float = 0.002,
    lists: int | None = None,
    sample_size: int = 32_768,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and `embedding` columns. The score is the exact inner product in
    double precision, ties are broken by the smaller id, and a query never matches its own id. Rows
    are ignored if their id is null or their vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded.

    Centroids are fitted on at most `sample_size` vectors, and queries probe enough lists to reach
    `recall` against brute force on that sample. Each pruning test discards a true neighbour with
    probability `significance`; with 0 and a single list the search is exact. Tasks process a list's
    vectors and queries in blocks of about `block_rows`, regardless of skew on either side.
    """
    spark = vectors.sparkSession
    use_small_batches(spark)
    vectors = staged(_select_valid_vectors(vectors))
    queries = staged(_select_valid_vectors(queries))
    num_vectors, dimensions = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    if not num_vectors:
        return _select_top_k(spark.createDataFrame(_RESULT_SCHEMA.empty_table()), k)
    sample = (
        vectors.orderBy(xxhash64(lit(seed), "id"), "id").limit(sample_size).toArrow()
    )
    lists = lists or max(
        min(math.isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST), 1
    )
    index = fit_index(_to_matrix(sample["vector"], dimensions), lists, k, recall, seed)
    broadcast_index = spark.sparkContext.broadcast(
        (
            index.rotation,
            index.centroids,
            estimate_distance_ratio_thresholds(dimensions, significance),
        )
    )
    members = staged(
        _assign_nearest_lists(vectors, broadcast_index, 1).withColumn(
            "list", col("lists")[0]
        )
    )
    sizes = _list_sizes(members, len(index.centroids))
    # Any `min_probes` lists hold k vectors besides the query's own, so every query gets k results.
    min_probes = int(np.searchsorted(np.cumsum(sorted(sizes)), k + 1)) + 1
    initial_probes = max(math.ceil(index.probes / _FIRST_SHARE), min_probes)
    assigned_queries = staged(
        _assign_nearest_lists(
            queries, broadcast_index, max(index.probes, initial_probes)
        )
    )
    member_blocks = _blocks_per_list(sizes, block_rows)

    def scan_lists(query_df: DataFrame, start: int, length: int) -> DataFrame:
        probes = query_df.withColumn(
            "list", explode(F.slice("lists", start + 1, length))
        )
        query_blocks = _blocks_per_list(_list_sizes(probes, len(sizes)), block_rows)
        left = _group_by_cell(
            members, "member_block", member_blocks, "query_block", query_blocks
        )
        right = _group_by_cell(
            probes, "query_block", query_blocks, "member_block", member_blocks
        )
        return left.cogroup(right).applyInArrow(
            lambda cell_members, cell_queries: _scan_cell(
                cell_members, cell_queries, broadcast_index, k
            ),
            from_arrow_schema(_RESULT_SCHEMA),
        )

    initial_results = staged(
        _select_top_k(
            scan_lists(
                assigned_queries.withColumn("floor", lit(-math.inf)), 0, initial_probes
            ),
            k,
        )
    )
    lower_bounds = initial_results.where(col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded_queries = assigned_queries.join(lower_bounds, "id", "left").fillna(
        {"floor": -math.inf}
    )
    return _select_top_k(
        initial_results.drop("rank").unionByName(
            scan_lists(bounded_queries, initial_probes, index.probes)
        ),
        k,
    )


def compute_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 20
) -> float:
    """Compute recall@k of `results` against exact search, or 1 if there are no true neighbours."""
    ground_truth = nearest_neighbours(vectors, queries, k, significance=0, lists=1)
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    recall = coalesce(avg(coalesce("hit", lit(0))), lit(1.0))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(recall).first()[0]
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: isnotnull(x) & (F.abs(x) < math.inf))
    valid_df = df.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to `dimensions`."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().to_numpy()
    width = max(dimensions, lengths.max())
    matrix = np.zeros(len(lists) * width)
    matrix[arrays.ranges(np.arange(len(lists)) * width, lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix.reshape(-1, width)[:, :dimensions]


def _assign_nearest_lists(
    df: DataFrame, broadcast_index: Broadcast, num_lists: int
) -> DataFrame:
    @arrow_udf("array<int>")
    def nearest_lists_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rotation, centroids, _ = broadcast_index.value
        for vectors in batches:
            unit_vectors, _ = rotate_and_normalize(
                _to_matrix(vectors, len(rotation)), rotation
            )
            yield pa.array(
                list(find_nearest_lists(unit_vectors, centroids, num_lists)),
                pa.list_(pa.int32()),
            )

    return df.withColumn("lists", nearest_lists_udf("vector"))


def _list_sizes(df: DataFrame, lists: int) -> list[int]:
    sizes = dict(df.groupBy("list").count().collect())
    return [sizes.get(list_id, 0) for list_id in range(lists)]


def _blocks_per_list(sizes: list[int], block_rows: int) -> Column:
    block_counts = (str(max(math.ceil(size / block_rows), 1)) for size in sizes)
    return expr(f"array({', '.join(block_counts)})[list]")


def _group_by_cell(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> GroupedData:
    """Hash each row to a block of its list, replicate it per opposite block, and group by cell."""
    salted = df.drop("lists").withColumn(
        block_col, pmod(xxhash64("id"), num_blocks).cast("int")
    )
    replicated = salted.withColumn(
        other_block_col, explode(sequence(lit(0), num_other_blocks - 1))
    )
    # A cell costs far more to scan than its size suggests, so partitions must not be coalesced.
    return replicated.repartition(
        get_shuffle_partitions(df.sparkSession), *_CELL_KEY
    ).groupBy(*_CELL_KEY)


def _scan_cell(
    members: pa.Table, queries: pa.Table, broadcast_index: Broadcast, k: int
) -> pa.Table:
    rotation, _, ratio_thresholds = broadcast_index.value
    results = []
    if len(members) and len(queries):
        vectors = _to_matrix(members["vector"], len(rotation))
        scanner = InvertedListScanner(
            members["id"].to_numpy(), vectors, rotation, ratio_thresholds
        )
        for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            ids = batch["id"].to_numpy()
            lower_bounds = batch["floor"].to_numpy()
            nearest = scanner.nearest(
                ids, _to_matrix(batch["vector"], len(rotation)), lower_bounds, k
            )
            results.append(pa.record_batch(nearest))
    return pa.Table.from_batches(results, _RESULT_SCHEMA)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
