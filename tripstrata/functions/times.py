"""Arithmetic on timezone-naive timestamps.

All timestamps are `timestamp_ntz`. Functions such as `timestampdiff`, `unix_micros` and
`date_format` first convert them to the session time zone and give incorrect results around
daylight saving transitions, so this module uses direct subtraction instead.
"""

import heapq
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, expr, lit

from tripstrata.schemas import DROPOFF, PICKUP, TIME

# Count buckets from the minimum datetime so bucket indexes are never negative.
_ORIGIN = datetime.min

_MAX_DATE_RANGES = 32

# JDBC may shift timestamps by the system time zone (more for pre-Gregorian dates) and does not
# support year 10000. Date ranges are therefore padded by a day and unbounded outside these dates.
_MARGIN = timedelta(days=1)
_FIRST_SAFE_DATE = date(1583, 1, 1)
_LAST_SAFE_DATE = date(9998, 12, 31)


def time_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal without any time zone conversion."""
    return lit(timestamp.isoformat(sep=" ")).cast(TIME)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def to_microseconds(interval: Column) -> Column:
    """Convert an interval to whole microseconds."""
    return (interval.cast("decimal(18,6)") * 1_000_000).cast("long")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing the timestamp."""
    return call_function("div", timestamp - time_literal(_ORIGIN), lit(bucket_size))


def offset_in_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the timestamp's offset from the start of its bucket, in microseconds."""
    return to_microseconds(timestamp - time_literal(_ORIGIN)) % (
        bucket_size // timedelta.resolution
    )


def trip_duration() -> Column:
    """Return the interval between pickup and dropoff."""
    return col(DROPOFF) - col(PICKUP)


def trip_duration_minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return to_seconds(trip_duration()) / 60


def has_valid_duration() -> Column:
    """Check that the trip duration is positive and at most 24 hours."""
    return (trip_duration() > timedelta(0)) & (trip_duration() <= timedelta(hours=24))


def has_typical_duration() -> Column:
    """Check that a trip lasts 1 to 180 minutes, the range suitable for modeling travel times."""
    return trip_duration().between(timedelta(minutes=1), timedelta(minutes=180))


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add the pickup date as `trip_date` unless it already exists, e.g. as a partition column."""
    if "trip_date" in trips.columns:
        return trips
    return trips.withColumn("trip_date", col(PICKUP).cast("date"))


def filter_dated_trips(trips: DataFrame) -> DataFrame:
    """Add `trip_date` and drop trips with no pickup time."""
    return with_trip_date(trips).filter(col("trip_date").isNotNull())


def collect_pickup_dates(trips: DataFrame) -> list[date]:
    """Collect sorted distinct pickup dates. Result size is bounded by date range, not row count."""
    return sorted(
        row.trip_date
        for row in filter_dated_trips(trips).select("trip_date").distinct().collect()
    )


def filter_by_pickup_dates(trips: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter trips to the given pickup dates.

    Date-partitioned tables benefit from partition pruning. The dates are also expressed as a few
    ranges, which Spark pushes down to databases and Parquet as predicates on the pickup time.
    """
    sorted_dates = sorted(dates)
    trips = with_trip_date(trips)
    if not sorted_dates:
        return trips.limit(0)
    return trips.filter(_build_date_range_predicate(sorted_dates)).filter(
        trip_date_in(sorted_dates)
    )


def trip_date_in(dates: Iterable[date]) -> Column:
    """Check whether `trip_date` is in `dates`, which must not be empty."""
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return expr(f"trip_date IN ({literals})")


def _build_date_range_predicate(dates: list[date]) -> str:
    """Build a SQL predicate covering the sorted dates, split into ranges at the largest gaps."""
    gaps = [
        (b - a, i) for i, (a, b) in enumerate(pairwise(dates), 1) if b - a > 3 * _MARGIN
    ]
    split_indexes = sorted(i for _, i in heapq.nlargest(_MAX_DATE_RANGES - 1, gaps))
    clauses = []
    for start, stop in pairwise([0, *split_indexes, len(dates)]):
        first = dates[start]
        last = max(dates[stop - 1], _FIRST_SAFE_DATE)
        lower = (
            f"trip_date >= DATE'{first - _MARGIN}'"
            if first >= _FIRST_SAFE_DATE
            else "true"
        )
        upper = (
            f"trip_date <= DATE'{last + _MARGIN}'"
            if last <= _LAST_SAFE_DATE
            else "true"
        )
        clauses.append(f"({lower} AND {upper})")
    return " OR ".join(clauses)
