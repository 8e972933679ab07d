"""Tests that streams resume on restart, replay micro-batches idempotently and keep late data."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    add_file,
    add_records,
    make_payload,
    make_record,
    trip,
    collect_sorted_tuples,
)
from tripstrata.drills import FailAfterWriteTable
from tripstrata.maintenance.bronze import archive_bronze
from tripstrata.schemas import BRONZE, LAKE_BRONZE, RIDES_TOPIC, TRIP_FILE
from tripstrata.sources.arrivals import read_parquet_stream
from tripstrata.sources.tables import ParquetTable
from tripstrata.streaming import monitors, queries, trips
from tripstrata.streaming.sinks import StreamRun


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def run_with_replay(start_query, table):
    """Fail a stream after its first write, then restart it and run it to completion."""
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        start_query(FailAfterWriteTable(table)).awaitTermination()
    start_query(table).awaitTermination()


def make_timed_record(offset, minutes, **overrides):
    return make_record(
        0,
        offset,
        make_payload(trip(**overrides)),
        time=NOON + timedelta(minutes=minutes),
    )


def test_refund_join_key_fan_out_is_bounded(spark, source):
    refunds = [
        make_timed_record(hour, 60 * hour, total_amount=-13.5) for hour in range(4)
    ]
    records = add_records(spark, source, refunds).records(RIDES_TOPIC)
    assert trips.explode_refund_join_keys(records).count() == 20


def test_deduplicates_resent_trips_across_restart(session, source, target, run):
    output = ParquetTable(session, target, trips.DISTINCT_TRIPS)
    log = add_records(
        session,
        source,
        [
            make_timed_record(0, 0, vendorid=None),
            make_timed_record(1, 0, vendorid=None),
        ],
    )

    def start_query(table):
        return trips.stream_distinct_trips(log.stream(RIDES_TOPIC), table, run)

    start_query(output).awaitTermination()
    duplicate = make_timed_record(2, 100_000, vendorid=None, extra=9)
    add_records(
        session,
        source,
        [duplicate, make_timed_record(3, -100_000, vendorid=None, total_amount=1)],
    )
    run_with_replay(start_query, output)
    assert collect_sorted_tuples(output.read(), "total_amount") == [(1.0,), (13.5,)]


def test_matches_refund_that_arrives_before_charge(spark, source, target, run):
    delays = {1: -0.001, 2: 0, 3: 60, 4: 60.001}
    refunds = [
        make_timed_record(offset, 20 + delay, total_amount=-13.5)
        for offset, delay in delays.items()
    ]
    for records in (refunds, [make_timed_record(9, 20)]):
        log = add_records(spark, source, records)
        trips.stream_refund_pairs(
            log.stream(RIDES_TOPIC), target, run
        ).awaitTermination()
    pairs = collect_sorted_tuples(
        spark.read.parquet(target), "charge_offset", "refund_offset", "delay_seconds"
    )
    assert pairs == [(9, 2, 0.0), (9, 3, 3600.0)]


def test_out_of_order_fare_does_not_overwrite_current_fare(spark, source, target, run):
    def add_fare_message(fare, hours):
        value = json.dumps({"trip_id": 0, "fare": fare})
        message = {
            "kafka_value": value,
            "kafka_timestamp": NOON + timedelta(hours=hours),
        }
        add_file(source, [message], LAKE_BRONZE)

    def start_query(table):
        return trips.stream_fare_history(
            read_parquet_stream(spark, source, LAKE_BRONZE), table, run
        )

    history = trips.open_fare_history_table(spark, target)
    add_fare_message(8.0, hours=5)
    start_query(history).awaitTermination()
    add_fare_message(9.0, hours=1)
    run_with_replay(start_query, history)
    assert collect_sorted_tuples(
        history.read(), "first_fare", "current_fare", "messages"
    ) == [(9.0, 8.0, 2)]


def test_late_record_merges_two_sessions(spark, source, target, run):
    activity = monitors.open_activity_table(spark, target)

    def ingest_and_collect_sessions(*records):
        log = add_records(spark, source, records)
        monitors.stream_feed_activity(
            log.stream(RIDES_TOPIC), activity, run
        ).awaitTermination()
        return collect_sorted_tuples(
            monitors.sessionize_feed_activity(activity.read()),
            "records",
            "silence_seconds",
        )

    assert ingest_and_collect_sessions(
        make_timed_record(0, 10), make_timed_record(1, 70)
    ) == [(1, None), (1, 3600.0)]
    assert ingest_and_collect_sessions(make_timed_record(2, 40)) == [(3, None)]
