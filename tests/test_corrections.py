"""Tests that cross-layer corrections and legacy table migrations recover from interruptions."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    list_files,
    log_key,
    trip,
    collect_sorted_tuples,
)
from tripstrata.drills import PlannedStop, FailAfterWriteTable
from tripstrata.jobs.restatement import restate_from_files, open_restatement_tables
from tripstrata.maintenance.corrections import repair_altered_records, roll_back_silver
from tripstrata.schemas import TRIP_FILE
from tripstrata.session import create_local_dataframe

NEXT_NOON = NOON + timedelta(days=1)
DAY, NEXT_DAY = NOON.date(), NEXT_NOON.date()


def run_with_failure_after_each_write(layers, layer_names, job):
    for name in layer_names:
        with pytest.raises(PlannedStop):
            job(replace(layers, **{name: FailAfterWriteTable(getattr(layers, name))}))
    job(layers)


def read_daily_trip_counts(gold):
    return collect_sorted_tuples(gold.read(), "trip_date", "total_trips")


def test_restatement_uses_only_latest_file_version(spark, tmp_path):
    silver, gold = open_restatement_tables(
        spark, str(tmp_path / "silver"), str(tmp_path / "gold")
    )

    def make_files_df(**pickups):
        rows = [
            trip(
                pickup_time,
                file_name=f"2024010{file_key[1]}_000000_{file_key[0]}",
                file_row=0,
            )
            for file_key, pickup_time in pickups.items()
        ]
        return create_local_dataframe(spark, rows, TRIP_FILE)

    restate_from_files(make_files_df(a2=NEXT_NOON, b1=NOON), silver, gold)
    with pytest.raises(PlannedStop):
        restate_from_files(make_files_df(a3=NOON), silver, FailAfterWriteTable(gold))
    restate_from_files(make_files_df(a3=NOON), silver, gold)
    files_before = list_files(tmp_path)
    restate_from_files(make_files_df(a1=NEXT_NOON, b1=NOON), silver, gold)
    assert list_files(tmp_path) == files_before
    assert collect_sorted_tuples(gold.read(), "total_trips", "newest_file") == [
        (2, "20240103_000000_a")
    ]
