"""Tests for checkpoint positions, offset ranges and pagination."""

import random
from datetime import datetime

import pytest

from tests.support import make_df, collect_sorted_tuples
from tripstrata.plans.checkpoints import (
    GOLD_JOB,
    JobPositions,
    ProgressTracker,
    TopicPosition,
)
from tripstrata.plans.range_pages import range_pages
from tripstrata.schemas import CHECKPOINTS, LONG, PICKUP, TIME
from tripstrata.session import create_local_dataframe


def test_positions_use_latest_commit_regardless_of_its_values(spark):
    bronze_fields = {"job_name": "bronze", "topic": "t"}
    commits = [
        {"job_name": "silver", "last_processed_id": 90},
        {"job_name": "silver", "last_processed_id": 40, "status": "MANUAL"},
        {"job_name": "Silver", "last_processed_id": 99},
        {"job_name": "gold", "last_processed_id": 7},
        {"job_name": "gold"},
        {
            **bronze_fields,
            "kafka_partition": 0,
            "last_processed_offset": 8,
            "kafka_generation": 5,
        },
        {
            **bronze_fields,
            "kafka_partition": 0,
            "last_processed_offset": 3,
            "kafka_generation": 2,
        },
        {**bronze_fields, "kafka_partition": 1},
        {**bronze_fields, "last_processed_offset": 77, "kafka_generation": 9},
    ]
    history = [
        {"commit_id": commit_id, **commit} for commit_id, commit in enumerate(commits)
    ]
    positions = JobPositions(
        create_local_dataframe(spark, reversed(history), CHECKPOINTS)
    )
    assert (positions.silver, positions.gold) == (40, 0)
    assert positions.of_topic("t") == TopicPosition({0: 3, 1: 0}, 2)
    assert positions.of_topic("T") == TopicPosition({}, 1)


def test_commits_require_no_seed_row_and_write_one_file_each(layers):
    tracker = ProgressTracker(layers.checkpoints)
    tracker.commit_topic("t", TopicPosition({1: 5, 0: 9}, 2))
    tracker.commit_job(GOLD_JOB, 12)
    history_df = layers.checkpoints.read()
    assert collect_sorted_tuples(history_df, "commit_id", "status") == [
        (n, "SUCCESS") for n in (1, 2, 3)
    ]
    assert history_df.filter("last_run IS NULL").isEmpty()
    assert len(history_df.inputFiles()) == 2
    assert JobPositions(history_df).of_topic("t") == TopicPosition({0: 9, 1: 5}, 2)


def simulate_pagination(dates_by_id, cursor, page_width):
    while pending_ids := [n for n in dates_by_id if n > cursor]:
        cursor = cursor if pending_ids[0] <= cursor + page_width else pending_ids[0] - 1
        page_ids = [n for n in pending_ids if n <= cursor + page_width]
        yield cursor, page_ids[-1], len(page_ids), len(
            {dates_by_id[n] for n in page_ids} - {None}
        )
        cursor = page_ids[-1]


@pytest.mark.parametrize(
    ("width", "steps"),
    [
        (5, [1, 1, 2, 3, 4]),
        (4, [1] * 20 + [3, 4, 5, 9, 500]),
        (1, [1, 2]),
        (3000, [1, 9]),
    ],
)
def test_range_pages_match_sequential_pagination(spark, width, steps):
    choice, row_id = random.Random(width).choice, -40
    days = [None, *(datetime(2024, 1, day) for day in range(1, 5))]
    dates_by_id = {(row_id := row_id + choice(steps)): choice(days) for _ in range(900)}
    silver_df = make_df(spark, dates_by_id.items(), id=LONG, **{PICKUP: TIME})
    pages_df = range_pages(silver_df, -7, width)
    expected = [
        (page_number, *page)
        for page_number, page in enumerate(
            simulate_pagination(dates_by_id, -7, width), 1
        )
    ]
    assert collect_sorted_tuples(pages_df, *pages_df.columns) == expected
