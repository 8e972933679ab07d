"""Exact order statistics per group, without processing a whole group in one task."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    band: Column,
    /,
    **ranks: Column,
) -> DataFrame:
    """Return each group's row count `n` and its value at each 1-based ascending rank.

    Ranks are expressions in `n`. `band` maps the value to a coarse histogram bin and must be
    monotonically non-decreasing. The histogram identifies the bands containing a requested rank,
    and only the distinct values in those bands are sorted. Keys and values must not be null.
    """
    value_counts = (
        rows.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    group_window = Window.partitionBy(*keys)

    def contains_rank(rank: Column) -> Column:
        return (rank > col("_through") - col("_rows")) & (rank <= col("_through"))

    target_bands = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(group_window.orderBy("_band")))
        .withColumn("n", F.sum("_rows").over(group_window))
        .filter(functools.reduce(operator.or_, map(contains_rank, ranks.values())))
        .select(*keys, "_band", "n", (col("_through") - col("_rows")).alias("_below"))
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    rank_aggs = [
        F.max(when(contains_rank(rank), col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        value_counts.join(target_bands, [*keys, "_band"])
        .withColumn("_through", col("_below") + F.sum("_rows").over(band_window))
        .groupBy(*keys, "n")
        .agg(*rank_aggs)
    )
