"""Tests that bronze, silver and gold loads are exactly-once regardless of failures or batching."""

import dataclasses
import math
from datetime import date, timedelta

import pytest

from tests.support import (
    NOON,
    add_records,
    make_bronze_df,
    log_key,
    make_payload,
    make_record,
    make_trip_record,
    make_silver_df,
    trip,
    collect_sorted_tuples,
)
from tripstrata.audits.log import was_silently_reset
from tripstrata.drills import PlannedStop, FailBeforeCommitTable
from tripstrata.jobs.bronze import load_bronze
from tripstrata.jobs.gold_totals import DAILY_TOTALS_SCHEMA, apply_increment
from tripstrata.jobs.quarantine import QUARANTINE_SCHEMA, split_bronze
from tripstrata.plans.checkpoints import (
    SILVER_JOB,
    JobPositions,
    ProgressTracker,
    TopicPosition,
)
from tripstrata.schemas import LOG_KEY, RIDES_TOPIC
from tripstrata.sources.log import ParquetLog
from tripstrata.sources.tables import ParquetTable

NEXT_NOON = NOON + timedelta(days=1)
DAY, NEXT_DAY = NOON.date(), NEXT_NOON.date()

# The malformed payload is synthetic.
RECORDS = [
    make_trip_record(0, 3),
    make_trip_record(0, 5),
    make_record(0, 6, "{broken"),
    make_trip_record(1, 0, NEXT_NOON),
    make_trip_record(1, 1),
]
EXPECTED_LOG_KEYS = [(0, 3, 1), (0, 5, 1), (0, 6, 1), (1, 0, 1), (1, 1, 1)]
EXPECTED_METRICS = [(DAY, 3, 40.5), (NEXT_DAY, 1, 13.5)]


@pytest.fixture
def log(spark, tmp_path):
    return add_records(
        spark, tmp_path / "log", [*RECORDS, make_record(0, 4, "{}", topic="other")]
    )


def read_log_keys(table):
    return collect_sorted_tuples(table.read(), *LOG_KEY.names)


def read_gold_metrics(layers):
    """Read the daily gold metrics the way an external consumer would."""
    gold_table = layers.gold
    gold_df = (
        gold_table.spark.read.parquet(gold_table.path)
        if isinstance(gold_table, ParquetTable)
        else gold_table.read()
    )
    return collect_sorted_tuples(gold_df, "trip_date", "total_trips", "total_revenue")


def read_committed_ids(layers, job_name):
    commits_df = layers.checkpoints.read().filter(f"job_name = '{job_name}'")
    return [
        last_id
        for _, last_id in collect_sorted_tuples(
            commits_df, "commit_id", "last_processed_id"
        )
    ]


class PartialWriteTable:
    """Table wrapper whose first append writes a subset of the rows and then fails."""

    def __init__(self, table):
        self.read = table.read
        self._table = table
        self._has_stopped = False

    def append(self, df):
        if self._has_stopped:
            return self._table.append(df)
        self._has_stopped = True
        self._table.append(df.filter("kafka_offset IN (0, 5)"))
        raise PlannedStop("stopped in the middle of a write")


def test_records_arriving_mid_load_are_deferred_to_next_load(spark, layers, log):
    class AppendOnReadLog(ParquetLog):
        def read(self, topic, ranges):
            add_records(
                spark, self.path, [make_trip_record(0, 7), make_trip_record(4, 0)]
            )
            return super().read(topic, ranges)

    load_bronze(
        AppendOnReadLog(spark, log.path), RIDES_TOPIC, layers.bronze, layers.checkpoints
    )
    assert read_log_keys(layers.bronze) == EXPECTED_LOG_KEYS
    load_bronze(log, RIDES_TOPIC, layers.bronze, layers.checkpoints)
    assert read_log_keys(layers.bronze) == sorted(
        [*EXPECTED_LOG_KEYS, (0, 7, 1), (4, 0, 1)]
    )


def test_bronze_ids_follow_offset_order_and_exceed_high_water_mark(spark, layers, log):
    layers.bronze.append(make_bronze_df(spark, [{"id": 40, **log_key(0, 3, None)}]))
    layers.silver.append(make_silver_df(spark, [trip(bronze_id=2**33)]))
    ProgressTracker(layers.checkpoints).commit_job(SILVER_JOB, 900)
    load_result = load_bronze(
        log, RIDES_TOPIC, layers.bronze, layers.checkpoints, silver=layers.silver
    )
    new_rows = collect_sorted_tuples(
        layers.bronze.read().filter(f"id > {2**33}"), "id", *LOG_KEY.names
    )
    assert load_result.after_id == 2**33
    assert [row[1:] for row in new_rows] == EXPECTED_LOG_KEYS


def test_recreated_topic_increments_generation_once(spark, tmp_path, layers, log):
    load_bronze(log, RIDES_TOPIC, layers.bronze, layers.checkpoints)
    recreated_log = add_records(
        spark, tmp_path / "recreated", [make_trip_record(0, 0), make_trip_record(0, 3)]
    )
    with pytest.raises(PlannedStop):
        load_bronze(
            recreated_log,
            RIDES_TOPIC,
            layers.bronze,
            FailBeforeCommitTable(layers.checkpoints),
        )
    for _ in range(2):
        load_bronze(recreated_log, RIDES_TOPIC, layers.bronze, layers.checkpoints)
    assert read_log_keys(layers.bronze) == sorted(
        [*EXPECTED_LOG_KEYS, (0, 0, 2), (0, 3, 2)]
    )
    position = JobPositions(layers.checkpoints.read()).of_topic(RIDES_TOPIC)
    assert position == TopicPosition({0: 4, 1: 0}, 2)


def test_detects_reset_by_payload_when_topic_is_refilled_past_checkpoint(
    spark, tmp_path, layers, log
):
    load_bronze(log, RIDES_TOPIC, layers.bronze, layers.checkpoints)
    new_records = [
        make_trip_record(partition, offset, vendorid=2)
        for partition in (0, 1)
        for offset in range(8)
    ]
    refilled_log = add_records(spark, tmp_path / "refilled", new_records)
    assert not was_silently_reset(log, RIDES_TOPIC, layers.bronze.read(), 1)
    assert was_silently_reset(refilled_log, RIDES_TOPIC, layers.bronze.read(), 1)
    load_bronze(
        refilled_log, RIDES_TOPIC, layers.bronze, layers.checkpoints, known_reset=True
    )
    assert layers.bronze.read().filter("kafka_generation = 2").count() == len(
        new_records
    )


def test_running_totals_count_overlapping_increments_once(spark, tmp_path, layers):
    totals_table = ParquetTable(spark, str(tmp_path / "totals"), DAILY_TOTALS_SCHEMA)
    silver_df = make_silver_df(
        spark, [trip(), trip(None), trip(), trip(NEXT_NOON), trip()]
    )
    for predicate in ("id <= 2", "id BETWEEN 1 AND 4", "id >= 4"):
        apply_increment(silver_df.filter(predicate), totals_table, layers.gold)
    assert read_gold_metrics(layers) == EXPECTED_METRICS


def test_splitting_bronze_into_silver_and_quarantine_is_idempotent(
    spark, tmp_path, layers
):
    quarantine_table = ParquetTable(
        spark, str(tmp_path / "quarantine"), QUARANTINE_SCHEMA
    )
    payloads = [
        make_payload(trip()),
        None,
        make_payload(trip(None)),
        make_payload(trip(vendorid="wrong")),
    ]
    layers.bronze.append(
        make_bronze_df(spark, [{"json_data": payload} for payload in payloads])
    )
    for _ in range(2):
        split_bronze(layers.bronze, layers.silver, quarantine_table)
    assert collect_sorted_tuples(layers.silver.read(), "bronze_id") == [(1,), (4,)]
    assert collect_sorted_tuples(quarantine_table.read(), "id", "reason") == [
        (2, "empty"),
        (3, "no_pickup"),
    ]
