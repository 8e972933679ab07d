"""Parallel computation of the id ranges that the gold job pages through.

A page covers the ids in (after_id, after_id + page_size]. The next page starts after the highest
id found, or just before the next id if its range would be empty. Each page therefore depends on
the previous one, and a sequential loop would need one Spark job per page.

Instead, the ids are split into segments of a few dozen pages. Pagination can enter a segment only
at one of the ids just before it, so each segment independently computes the exit for every
candidate entry. Pointer jumping over those links resolves the actual entries in a logarithmic
number of jobs, and then each segment lists its own pages. Page bounds depend only on which ids
exist, so they are computed from id bitmaps rather than full rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, pmod, when

from tripstrata.functions.times import with_trip_date
from tripstrata.operators.ordering import sum_by_upper_bound, with_row_numbers
from tripstrata.plans.backlog import filter_after_position, get_max_id
from tripstrata.scratch import materialize

_PAGES_PER_SEGMENT = 32
_BOUNDS_SCHEMA = "after_id long, last_id long"
_LINKS_SCHEMA = "start long, entry long, exit long, taken boolean"

_SegmentFunction = Callable[[pa.Table], pa.Table]


def range_pages(silver: DataFrame, position: int, page_size: int) -> DataFrame:
    """Return the bounds, row count and distinct date count per non-empty page after `position`."""
    bounds = materialize(_page_bounds(silver, position, page_size))
    pending_df = with_trip_date(filter_after_position(silver, position))
    upper_bounds = bounds.selectExpr("last_id AS mark")
    page_stats = (
        sum_by_upper_bound(pending_df, upper_bounds, ["trip_date"], rows=lit(1))
        .groupBy(col("mark").alias("last_id"))
        .agg(
            F.sum("rows").alias("page_rows"), count("trip_date").alias("affected_dates")
        )
    )
    pages = with_row_numbers(bounds, [], ["after_id"], "page_no").join(
        page_stats, "last_id"
    )
    return pages.select("page_no", "after_id", "last_id", "page_rows", "affected_dates")


def _page_bounds(silver: DataFrame, position: int, page_size: int) -> DataFrame:
    segment_size = page_size * _PAGES_PER_SEGMENT
    link_entries, list_pages = _make_segment_functions(page_size, segment_size)
    # Make ids relative to the position, so the first segment starts at 0.
    ids = filter_after_position(silver, position).select(
        (col("id") - position).alias("id")
    )
    segments = _build_segment_bitmaps(ids, page_size, segment_size)
    if get_max_id(silver, position) - position <= segment_size - page_size:
        segments_with_entry = segments.withColumn("entry", lit(0))
    else:
        segments = materialize(segments)
        links = segments.groupBy("start").applyInArrow(link_entries, _LINKS_SCHEMA)
        segments_with_entry = segments.join(
            _resolve_segment_entries(links, segment_size), "start"
        )
    pages = segments_with_entry.groupBy("start").applyInArrow(
        list_pages, _BOUNDS_SCHEMA
    )
    return pages.withColumns({name: col(name) + position for name in pages.columns})


def _build_segment_bitmaps(
    ids: DataFrame, page_size: int, segment_size: int
) -> DataFrame:
    """Encode each segment's ids as 64-bit words, overlapping the previous segment by one page."""
    segment_start = col("id") - 1 - pmod(col("id") - 1, lit(segment_size))
    is_in_overlap = col("id") > segment_start + (segment_size - page_size)
    starts = when(
        is_in_overlap, array(segment_start, segment_start + segment_size)
    ).otherwise(array(segment_start))
    return (
        ids.withColumn("start", explode(starts))
        .groupBy("start", expr("id div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(id % 64)))").alias("bits"))
    )


def _resolve_segment_entries(links: DataFrame, stride: int) -> DataFrame:
    """Resolve each segment's actual entry by pointer jumping from the known entries.

    A link's `exit` is an entry of the segment `stride` ids ahead. It is null before a long id gap,
    since the segment after such a gap has only one possible entry.
    """
    entry_keys = ["start", "entry"]
    while True:
        links = materialize(links)
        reached_entries = links.filter("taken AND exit IS NOT NULL").selectExpr(
            f"start + {stride} AS start", "exit AS entry", "true AS reached"
        )
        if reached_entries.isEmpty():
            return links.filter("taken").select(*entry_keys)
        next_links = links.selectExpr(
            f"start - {stride} AS start", "entry AS exit", "exit AS onward"
        )
        links = (
            links.join(reached_entries, entry_keys, "left")
            .join(next_links, ["start", "exit"], "left")
            .selectExpr(
                *entry_keys, "onward AS exit", "taken OR reached IS TRUE AS taken"
            )
        )
        stride *= 2


def _make_segment_functions(
    page_size: int, segment_size: int
) -> tuple[_SegmentFunction, _SegmentFunction]:
    """Build the two per-segment UDFs as closures, so executors do not need this package."""

    def decode_ids(segment: pa.Table) -> np.ndarray:
        bits = np.unpackbits(
            segment["bits"].to_numpy().view(np.uint8), bitorder="little"
        )
        word_indices, bit_offsets = np.nonzero(bits.reshape(-1, 64))
        return np.sort(segment["word"].to_numpy()[word_indices] * 64 + bit_offsets)

    def advance_cursors(
        ids: np.ndarray, cursors: np.ndarray, end: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Advance all `cursors` in place while their page ranges end within the segment.

        Each step yields the ranges' lower bounds and the slices of `ids` that they cover.
        """
        next_ids = np.append(ids, end + 1)
        while (active := np.flatnonzero(cursors + page_size <= end)).size:
            lower_bounds = cursors[active]
            low = np.searchsorted(ids, lower_bounds, side="right")
            high = np.searchsorted(ids, lower_bounds + page_size, side="right")
            yield lower_bounds, low, high
            cursors[active] = np.where(high > low, ids[high - 1], next_ids[low] - 1)

    def link_entries(segment: pa.Table) -> pa.Table:
        start = segment["start"][0].as_py()
        ids = decode_ids(segment)
        overlap_ids = ids[ids <= start]
        if overlap_ids.size:
            entries = np.union1d(overlap_ids, overlap_ids - 1)
            entries = entries[entries > start - page_size]
        else:
            entries = np.array([ids[0] - 1 if start else 0])
        exits = entries.copy()
        for _ in advance_cursors(ids, exits, start + segment_size):
            pass
        ends_in_gap = ids[-1] <= start + segment_size - page_size
        return pa.table(
            {
                "start": np.full(entries.size, start),
                "entry": entries,
                "exit": pa.array(exits, mask=np.full(entries.size, ends_in_gap)),
                "taken": np.full(entries.size, overlap_ids.size == 0),
            }
        )

    def list_pages(segment: pa.Table) -> pa.Table:
        start = segment["start"][0].as_py()
        ids = decode_ids(segment)
        steps = advance_cursors(
            ids, np.array([segment["entry"][0].as_py()]), start + segment_size
        )
        pages = [
            (after_id, ids[high - 1])
            for (after_id,), (low,), (high,) in steps
            if high > low
        ]
        after_ids, last_ids = np.array(pages, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"after_id": after_ids, "last_id": last_ids})

    return link_entries, list_pages
