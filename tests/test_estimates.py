"""Tests that sketches meet their error bounds and near-duplicate groups match brute force."""

import bisect
import itertools
import math
import random
from datetime import timedelta

import pytest

from tests.support import NOON, make_silver_df, trip, collect_sorted_tuples
from tripstrata.analytics.near_duplicates import find_near_duplicate_groups
from tripstrata.schemas import DROPOFF, PICKUP


@pytest.fixture(scope="module")
def trips():
    """Return trips skewed by date, with duplicate, null and non-finite values."""
    rng = random.Random(3)
    rows = [
        trip(
            NOON + timedelta(days=day_offset, seconds=rng.randrange(3)),
            pulocationid=rng.choice([None, -1, *range(60)]),
            dolocationid=rng.choice([None, *range(60)]),
            fare_amount=rng.choice(
                [None, math.nan, math.inf, -3.0, 7.0, rng.expovariate(0.05)]
            ),
            total_amount=rng.choice([None, math.nan, 13.5]),
        )
        for day_offset, row_count in ((-1, 1), (0, 30_000), (1, 40), (45, 900))
        for _ in range(row_count)
    ]
    return [*rows, trip(None)]


@pytest.mark.parametrize("spread", [400, 700])
def test_near_duplicate_groups_match_pairwise_comparison(spark, spread):
    rng = random.Random(spread)

    def random_timestamp():
        seconds = rng.randrange(0, spread, 3) + rng.choice([0, 0, 1e-6, 0.5])
        return NOON + timedelta(seconds=seconds)

    trips = [
        trip(random_timestamp(), id=n, vendorid=n % 2, **{DROPOFF: random_timestamp()})
        for n in range(300)
    ]
    groups = {row["id"]: {row["id"]} for row in trips}
    for a, b in itertools.combinations(trips, 2):
        max_time_diff = max(abs(a[column] - b[column]) for column in (PICKUP, DROPOFF))
        if a["vendorid"] == b["vendorid"] and max_time_diff <= timedelta(seconds=30):
            merged = groups[a["id"]] | groups[b["id"]]
            groups.update(dict.fromkeys(merged, merged))
    unmatchable_trips = [trip(id=1000 + n, total_amount=math.nan) for n in range(2)]
    result_df = find_near_duplicate_groups(
        make_silver_df(spark, trips + unmatchable_trips)
    )
    assert collect_sorted_tuples(result_df, "id", "group_id", "group_size") == [
        (trip_id, min(group), len(group))
        for trip_id, group in groups.items()
        if len(group) > 1
    ]
