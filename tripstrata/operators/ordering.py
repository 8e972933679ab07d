"""Prefix sums, row numbers and lag values without sorting a whole group in one task.

A plain window sends each group to a single task. Here the last ordering column, an integer such
as an id or an offset, is split into blocks of 4,096 values. Rows are sorted within their block,
and one summary row per block propagates the result across blocks. The summaries are scanned
recursively, so the only window that spans a whole group processes one row per 16 million values.

The `keys` and `order` columns must be non-null and together uniquely identify a row. The input
is read twice, so materialize it first if it is expensive to compute.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    least,
    lit,
    max_by,
    shiftright,
    sort_array,
)

from tripstrata.functions.numbers import or_zero
from tripstrata.scratch import materialize

_BLOCK_BITS = 12
_BLOCK_LEVELS = 2
_MARK_BLOCK_BITS = 16


class _PrefixScan(NamedTuple):
    """The operations that define an exclusive prefix scan.

    `summarize` aggregates a block, `before` scans the preceding rows within a block, and `combine`
    merges that result with the carry from earlier blocks.
    """

    summarize: Callable[[Column, str], Column]
    before: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return or_zero(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)))


def _min_before(value: Column, window: WindowSpec) -> Column:
    return F.min(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


_MIN_SCAN = _PrefixScan(lambda value, _position_col: F.min(value), _min_before, least)
_SUM_SCAN = _PrefixScan(
    lambda value, _position_col: F.sum(value), _sum_before, operator.add
)
_LAG_SCAN = _PrefixScan(max_by, lambda value, window: lag(value).over(window), coalesce)


def _scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    scan: _PrefixScan,
    levels: int = _BLOCK_LEVELS,
) -> DataFrame:
    def apply_scan(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: scan.before(x, window) for name, x in values.items()}
        )

    if levels == 0:
        return apply_scan(rows, Window.partitionBy(*keys).orderBy(*order))
    *leading_cols, position_col = order
    block_col = f"_block_{levels}"
    carry_cols = {name: f"_carried_{name}" for name in values}
    block_keys = [*keys, *leading_cols, block_col]
    # Filter nulls up front so that all plan branches are identical and reuse one aggregation.
    for name in (*keys, *leading_cols):
        rows = rows.filter(col(name).isNotNull())
    rows = rows.withColumn(block_col, or_zero(shiftright(position_col, _BLOCK_BITS)))
    summaries = rows.groupBy(*block_keys).agg(
        *(
            scan.summarize(value, position_col).alias(carry_cols[name])
            for name, value in values.items()
        )
    )
    summary_values = {name: col(name) for name in carry_cols.values()}
    carry_df = _scan_in_blocks(
        summaries, keys, [*leading_cols, block_col], summary_values, scan, levels - 1
    )
    # The window already shuffles and sorts by block, so a sort-merge join can reuse that work.
    return (
        apply_scan(rows, Window.partitionBy(*block_keys).orderBy(position_col))
        .join(carry_df.hint("merge"), block_keys)
        .withColumns(
            {name: scan.combine(col(name), col(carry_cols[name])) for name in values}
        )
        .drop(block_col, *carry_cols.values())
    )


def with_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **weights: Column
) -> DataFrame:
    """Add a column for each named weight with its sum over the group's preceding rows."""
    return _scan_in_blocks(rows, keys, order, weights, _SUM_SCAN)


def with_lag_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **values: Column
) -> DataFrame:
    """Add each named value from the group's previous row as a column. Values must be non-null."""
    return _scan_in_blocks(rows, keys, order, values, _LAG_SCAN)


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Number each group's rows consecutively from `start`. Empty `keys` means a single group."""
    numbered_df = with_prefix_sums(rows, keys, order, **{name: lit(1)})
    return numbered_df.withColumn(name, col(name) + start)


def sum_by_upper_bound(
    rows: DataFrame, upper_bounds: DataFrame, keys: Sequence[str], /, **values: Column
) -> DataFrame:
    """Assign each row to the smallest upper bound `mark` >= `id`, and sum by `mark` and `keys`.

    Rows above all bounds are dropped, as are bounds without rows. Rows are pre-aggregated before
    the shuffle, grouped by the next bound in their id block, or by the block end if there is none.
    """
    upper_bounds = upper_bounds.select("mark").distinct()
    bounds_by_block = upper_bounds.groupBy(
        shiftright("mark", _MARK_BLOCK_BITS).alias("_block")
    ).agg(sort_array(collect_list("mark")).alias("_marks"))
    next_bound = get(F.filter("_marks", lambda bound: bound >= col("id")), 0)
    block_end = col("id").bitwiseOR((1 << _MARK_BLOCK_BITS) - 1)
    subtotals = materialize(
        rows.withColumn("_block", shiftright("id", _MARK_BLOCK_BITS))
        .join(bounds_by_block, "_block", "left")
        .groupBy(coalesce(next_bound, block_end).alias("_stop"), *keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
    )
    range_ends = subtotals.select("_stop").unionByName(
        upper_bounds.withColumn("_stop", col("mark")), allowMissingColumns=True
    )
    range_ends_desc = range_ends.groupBy("_stop").agg(
        F.min("mark").alias("mark"), bitwise_not("_stop").alias("_place")
    )
    bound_lookup = _scan_in_blocks(
        range_ends_desc, [], ["_place"], {"_above": col("mark")}, _MIN_SCAN
    )
    bound_lookup = bound_lookup.select("_stop", least("mark", "_above").alias("mark"))
    return (
        subtotals.join(bound_lookup.filter(col("mark").isNotNull()), "_stop")
        .groupBy("mark", *keys)
        .agg(*(F.sum(name).alias(name) for name in values))
    )
