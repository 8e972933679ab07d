"""Tests that maintenance jobs modify only the affected rows and are idempotent."""

from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    add_records,
    assert_same_rows,
    make_bronze_df,
    list_files,
    log_key,
    make_payload,
    make_record,
    make_trip_record,
    make_silver_df,
    trip,
    collect_sorted_tuples,
)
from tripstrata.drills import PlannedStop, FailAfterWriteTable
from tripstrata.functions.payloads import parse_trips
from tripstrata.maintenance import bronze, compaction, silver
from tripstrata.plans.checkpoints import (
    GOLD_JOB,
    SILVER_JOB,
    ProgressTracker,
    TopicPosition,
)
from tripstrata.schemas import LOG_KEY, RIDES_TOPIC, TRIP_COLUMNS, TRIP_FILE
from tripstrata.session import create_local_dataframe
from tripstrata.sources.layers import open_parquet_layer


def test_backfill_writes_log_keys_and_removes_keyless_duplicates(
    spark, tmp_path, layers
):
    log = add_records(
        spark,
        tmp_path / "log",
        [make_record(0, n, payload) for n, payload in enumerate("aab")],
    )
    rows = [{"json_data": payload} for payload in "aaab"] + [
        {"json_data": "b", **log_key(0, 2)}
    ]
    layers.bronze.append(make_bronze_df(spark, [*rows, log_key(7, None)]))
    bronze.backfill_log_keys(log, RIDES_TOPIC, layers.bronze, layers.checkpoints)
    assert collect_sorted_tuples(
        layers.bronze.read(), "id", "json_data", *LOG_KEY.names
    ) == [
        (1, "a", 0, 0, 1),
        (2, "a", 0, 1, 1),
        (3, "a", None, None, None),
        (5, "b", 0, 2, 1),
        (6, None, 7, None, 1),
    ]


def test_restores_only_committed_records_missing_from_all_layers(
    spark, tmp_path, layers
):
    log = add_records(
        spark, tmp_path / "log", [make_record(0, n, str(n)) for n in range(4)]
    )
    layers.bronze.append(make_bronze_df(spark, [log_key(0, 1)]))
    layers.silver.append(make_silver_df(spark, [trip(bronze_id=50, **log_key(0, 0))]))
    ProgressTracker(layers.checkpoints).commit_topic(
        RIDES_TOPIC, TopicPosition({0: 3}, 1)
    )
    tables = (layers.bronze, layers.silver, layers.checkpoints)
    (restored_row,) = bronze.restore_missing_records(
        log, RIDES_TOPIC, *tables
    ).collect()
    assert restored_row.json_data == "2" and restored_row.id > 50
    assert bronze.restore_missing_records(log, RIDES_TOPIC, *tables).isEmpty()


def test_restore_skips_records_already_stored_without_log_keys(spark, tmp_path, layers):
    vendor_ids = [1, 1, 2, 3, 4]
    log = add_records(
        spark,
        tmp_path / "log",
        [make_trip_record(0, n, vendorid=v) for n, v in enumerate(vendor_ids)],
    )
    layers.bronze.append(make_bronze_df(spark, [{"json_data": make_payload(trip())}]))
    existing_trips = [
        trip(bronze_id=1),
        trip(vendorid=2, bronze_id=-7),
        trip(vendorid=3, **log_key(0, 3, None)),
    ]
    layers.silver.append(
        make_silver_df(
            spark, [*existing_trips, trip(vendorid=4, **log_key(0, 99, None))]
        )
    )
    ProgressTracker(layers.checkpoints).commit_topic(
        RIDES_TOPIC, TopicPosition({0: 5}, 1)
    )
    tables = (layers.bronze, layers.silver, layers.checkpoints)
    restored_df = bronze.restore_missing_records(log, RIDES_TOPIC, *tables)
    assert collect_sorted_tuples(restored_df, "kafka_offset") == [(1,), (4,)]

    bronze.backfill_log_keys(log, RIDES_TOPIC, layers.bronze, layers.checkpoints)
    files_before = list_files(tmp_path)
    bronze.backfill_log_keys(log, RIDES_TOPIC, layers.bronze, layers.checkpoints)
    assert list_files(tmp_path) == files_before
    assert collect_sorted_tuples(layers.bronze.read(), "kafka_offset") == [
        (0,),
        (1,),
        (4,),
    ]


def test_restore_skips_rows_already_in_legacy_silver_table(spark, layers):
    payload = make_payload(trip())
    layers.bronze.append(
        make_bronze_df(
            spark, [{"json_data": payload, **log_key(0, n)} for n in range(4)]
        )
    )
    layers.silver.append(
        make_silver_df(spark, [trip(**log_key(0, n, None)) for n in range(3)])
    )
    ProgressTracker(layers.checkpoints).commit_job(SILVER_JOB, 4)
    restored_df = silver.restore_lost_rows(
        layers.bronze, layers.silver, layers.checkpoints
    )
    assert collect_sorted_tuples(restored_df, "kafka_offset") == [(3,)]


def test_archive_recovers_from_failure_between_writes(spark, tmp_path, layers):
    keys = [
        log_key(0, 0),
        log_key(0, 1),
        log_key(0, 2),
        log_key(None, None),
        log_key(0, 0),
    ]
    layers.bronze.append(make_bronze_df(spark, keys))
    layers.silver.append(
        make_silver_df(spark, [trip(bronze_id=n) for n in (1, 1, 3, 4, 5)])
    )
    tracker = ProgressTracker(layers.checkpoints)
    tracker.commit_topic(RIDES_TOPIC, TopicPosition({0: 2}, 1))
    tracker.commit_job(SILVER_JOB, 4)
    archive = open_parquet_layer(spark, "bronze", str(tmp_path / "archive"))
    tables = (layers.bronze, layers.silver, layers.checkpoints)
    with pytest.raises(PlannedStop):
        bronze.archive_bronze(RIDES_TOPIC, *tables, FailAfterWriteTable(archive))
    assert layers.bronze.read().count() == 5
    bronze.archive_bronze(RIDES_TOPIC, *tables, archive)
    assert collect_sorted_tuples(archive.read(), "id") == [(1,), (4,)]
    assert_same_rows(
        archive.read().union(layers.bronze.read()), make_bronze_df(spark, keys)
    )
    files_before = list_files(tmp_path)
    bronze.archive_bronze(RIDES_TOPIC, *tables, archive)
    assert list_files(tmp_path) == files_before


def test_deduplication_and_restore_are_idempotent(spark, tmp_path, layers):
    keys = [
        log_key(0, 0),
        log_key(0, 0),
        log_key(0, 1),
        log_key(None, None),
        log_key(0, 2),
    ]
    layers.bronze.append(make_bronze_df(spark, keys))
    layers.silver.append(
        make_silver_df(spark, [trip(bronze_id=n, **keys[0]) for n in (1, 2, 1)])
    )
    ProgressTracker(layers.checkpoints).commit_job(SILVER_JOB, 4)
    tables = (layers.bronze, layers.silver, layers.checkpoints)

    assert collect_sorted_tuples(
        silver.repair_duplicates(layers.silver), "id", "kept_id"
    ) == [(2, 1), (3, 1)]
    assert collect_sorted_tuples(silver.restore_lost_rows(*tables), "bronze_id") == [
        (3,),
        (4,),
    ]
    assert silver.restore_lost_rows(*tables).isEmpty()
    files_before = list_files(tmp_path)
    assert silver.repair_duplicates(layers.silver).isEmpty()
    assert list_files(tmp_path) == files_before
    assert collect_sorted_tuples(layers.silver.read(), "bronze_id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_backfill_loads_latest_version_once(spark, layers):
    layers.silver.append(make_silver_df(spark, [trip(vendorid=None)]))
    ProgressTracker(layers.checkpoints).commit_job(GOLD_JOB, 70)
    source_values = [("a", None, 1.0), ("a", 2, 1.0), ("b", 2, 5.0)]
    rows = [
        trip(file_name=name, file_row=index, vendorid=vendor_id, tip_amount=tip)
        for index, (name, vendor_id, tip) in enumerate(source_values)
    ]
    files_df = create_local_dataframe(spark, rows, TRIP_FILE)
    for _ in range(2):
        silver.backfill_from_files(files_df, layers.silver, layers.checkpoints)
    assert collect_sorted_tuples(layers.silver.read(), "id", "tip_amount") == [
        (1, 2.0),
        (71, 5.0),
    ]


def test_schema_upgrade_preserves_previously_parsed_values(spark):
    payload = (
        make_payload(trip())[:-1]
        + ', "vendorid": 9, "airport_fee": 9, "zone_fee": 0.75}'
    )
    raw_df = make_bronze_df(spark, [{"json_data": payload}, {"json_data": None}])
    upgraded_df = silver.parse_with_upgraded_schema(raw_df)
    assert_same_rows(
        upgraded_df.select(*TRIP_COLUMNS), parse_trips(raw_df).select(*TRIP_COLUMNS)
    )
    assert collect_sorted_tuples(upgraded_df, "zone_fee", "gained_fields") == [
        (None, 0),
        (0.75, 1),
    ]


def test_compaction_splits_only_large_date_partitions(spark, layers):
    trips_df = make_silver_df(
        spark, [trip()] * 200 + [trip(NOON + timedelta(days=1)), trip(None)] * 3
    )
    for predicate in ("id % 2 = 0", "id % 2 = 1"):
        layers.silver.append(trips_df.filter(predicate))
    compaction.compact_by_date(layers.silver, rows_per_file=20)
    manifest = collect_sorted_tuples(
        compaction.date_manifest(layers.silver), "stored_rows", "data_files"
    )
    assert manifest[:2] == [(3, 1), (3, 1)] and manifest[2][1] > 1
    assert_same_rows(layers.silver.read().drop("trip_date"), trips_df)


def test_compaction_aborts_on_row_count_mismatch(spark, layers, monkeypatch):
    layers.silver.append(make_silver_df(spark, [trip()]))
    counts = iter([{NOON.date(): 1}, {}])
    monkeypatch.setattr(compaction, "_rows_per_date", lambda _: next(counts))
    with pytest.raises(RuntimeError, match="row counts"):
        compaction.compact_by_date(layers.silver)
    assert not layers.silver.was_replaced()
