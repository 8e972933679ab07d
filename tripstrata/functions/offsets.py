"""Predicates on log partitions and offsets.

Predicates are built from one entry per partition, so their size depends on the topic's partition
count rather than its data volume.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from tripstrata.functions.numbers import lookup_long
from tripstrata.schemas import LOG_KEY

OffsetRanges = Mapping[int, range]

_MAX_PUSHED_CLAUSES = 64
_MAX_OFFSET = 2**63 - 1


def has_log_key() -> Column:
    """Check that a stored row's partition, offset and generation are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in LOG_KEY.names))


def within_ranges(ranges: OffsetRanges, partition_col: str, offset_col: str) -> Column:
    """Check whether a row's offset is within the range for its partition.

    Uses simple comparisons to allow predicate pushdown to Parquet and databases. For topics with
    many partitions, adjacent partitions share a clause and a lookup applies the exact bounds.
    """
    if not ranges:
        return lit(False)
    partitions = sorted(ranges)
    group_size = math.ceil(len(partitions) / _MAX_PUSHED_CLAUSES)
    groups = [
        partitions[i : i + group_size] for i in range(0, len(partitions), group_size)
    ]
    clauses = [
        f"({partition_col} >= {group[0]} AND {partition_col} <= {group[-1]}"
        f" AND {offset_col} >= {min(ranges[p].start for p in group)}L"
        f" AND {offset_col} < {max(ranges[p].stop for p in group)}L)"
        for group in groups
    ]
    pushdown_filter = expr(" OR ".join(clauses))
    if group_size == 1:
        return pushdown_filter
    start_offset = lookup_long(
        {p: offsets.start for p, offsets in ranges.items()}, partition_col
    )
    end_offset = lookup_long(
        {p: offsets.stop for p, offsets in ranges.items()}, partition_col
    )
    return (
        pushdown_filter
        & (col(offset_col) >= start_offset)
        & (col(offset_col) < end_offset)
    )


def at_or_after_start_offsets(
    start_offsets: Mapping[int, int], partition_col: str, offset_col: str
) -> Column:
    """Match rows at or after their partition's start offset, and all rows in unlisted partitions."""
    if not start_offsets:
        return lit(True)
    # Express unlisted partitions as ranges: Parquet can skip data on ranges, but not on NOT IN.
    partitions = sorted(start_offsets)
    gaps = [
        f"({partition_col} > {a} AND {partition_col} < {b})"
        for a, b in pairwise(partitions)
        if b > a + 1
    ]
    is_unlisted = " OR ".join(
        [
            f"{partition_col} < {partitions[0]}",
            *gaps,
            f"{partition_col} > {partitions[-1]}",
        ]
    )
    open_ranges = {p: range(start, _MAX_OFFSET) for p, start in start_offsets.items()}
    return within_ranges(open_ranges, partition_col, offset_col) | expr(is_unlisted)
