"""Tests for source file ingestion, publishing and the data lake jobs."""

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    add_file,
    assert_same_rows,
    list_files,
    trip,
    collect_sorted_tuples,
    write_rows,
)
from tripstrata.functions.payloads import parse_trip_records
from tripstrata.jobs import lake
from tripstrata.jobs.files import first_rows, ingest_files, read_source_files
from tripstrata.jobs.publish import publish_trips
from tripstrata.maintenance.silver import backfill_from_files
from tripstrata.schemas import LAKE_BRONZE, TRIP, TRIP_COLUMNS, TRIP_FIELDS, TRIP_FILE
from tripstrata.session import create_local_dataframe
from tripstrata.sources.log import ParquetLog
from tripstrata.sources.tables import ParquetTable


def make_fare_message(trip_id, amount, hours=0):
    value = json.dumps({"trip_id": trip_id, "fare": amount})
    return {"kafka_value": value, "kafka_timestamp": NOON + timedelta(hours=hours)}


def test_ingest_preserves_previous_runs_unknown_columns_and_lineage(spark, tmp_path):
    target_path = str(tmp_path / "bronze")
    for file_name, codes in (
        ("january.parquet", ["b", "a"]),
        ("february.parquet", [None]),
    ):
        pq.write_table(
            pa.table({"Base Code": pa.array(codes, pa.string())}), tmp_path / file_name
        )
        ingest_files(spark, str(tmp_path / file_name), target_path)
    assert collect_sorted_tuples(
        spark.read.parquet(target_path), "file_name", "file_row", "Base Code"
    ) == [
        ("february.parquet", 0, None),
        ("january.parquet", 0, "b"),
        ("january.parquet", 1, "a"),
    ]


def test_ingest_rejects_lossy_cast_before_writing(spark, tmp_path):
    pq.write_table(pa.table({"VendorID": [1.0, 2.5]}), tmp_path / "odd.parquet")
    with pytest.raises(ValueError, match="odd.parquet.*VendorID"):
        ingest_files(spark, str(tmp_path / "odd.parquet"), str(tmp_path / "bronze"))
    assert not (tmp_path / "bronze").exists()


def test_first_rows_orders_by_file_position_across_gaps(spark):
    positions = [("a", 2**30), ("a", 7), ("a", 2**21), ("a", 2**21 + 1), ("b", 5)]
    rows = [trip(file_name=name, file_row=index) for name, index in positions]
    result_df = first_rows(create_local_dataframe(spark, rows, TRIP_FILE), limit=2)
    assert collect_sorted_tuples(result_df, "file_name", "send_order", "file_row") == [
        ("a", 1, 7),
        ("a", 2, 2**21),
        ("b", 1, 5),
    ]


def test_publish_resumes_from_end_offsets_in_file_order(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path / "log"))
    for file_name, num_partitions in (("a.parquet", 3), ("b.parquet", None)):
        write_rows(tmp_path / file_name, [trip()] * 40, TRIP)
        publish_trips(
            read_source_files(spark, str(tmp_path / file_name)),
            log,
            "rides",
            num_partitions,
        )
    columns = ("log_partition", "log_offset", "file_name", "file_row")
    records = collect_sorted_tuples(spark.read.parquet(log.path), *columns)
    assert len(records) == 80 and set(log.extents("rides")) == {0, 1, 2}
    for partition_id in range(3):
        partition_rows = [row for row in records if row[0] == partition_id]
        assert [row[1] for row in partition_rows] == list(range(len(partition_rows)))
        assert partition_rows == sorted(partition_rows, key=lambda row: row[2:])


def test_accepts_legacy_column_names_types_and_missing_columns(spark, tmp_path, layers):
    expected = trip(passenger_count=2, airport_fee=None)
    legacy_row = {field.key: expected[field.column] for field in TRIP_FIELDS[:-1]}
    pq.write_table(pa.Table.from_pylist([legacy_row]), tmp_path / "trips.parquet")
    files_df = read_source_files(spark, str(tmp_path / "trips.parquet"))
    log = ParquetLog(spark, str(tmp_path / "log"))
    publish_trips(files_df, log, "rides")
    backfill_from_files(files_df, layers.silver, layers.checkpoints)
    for trips_df in (parse_trip_records(log.records("rides")), layers.silver.read()):
        assert_same_rows(trips_df.select(*TRIP_COLUMNS), [expected])


def test_lake_processes_each_message_once_and_keeps_one_summary_per_run(
    spark, tmp_path
):
    layer_paths = [str(tmp_path / layer) for layer in ("bronze", "silver", "gold")]
    add_file(layer_paths[0], [make_fare_message(None, 5.0)], LAKE_BRONZE)
    lake.run_lake(spark, *layer_paths, run_id=1)
    add_file(
        layer_paths[0],
        [
            make_fare_message(1, 4.0),
            make_fare_message(1, 4.0),
            make_fare_message(2, None),
        ],
        LAKE_BRONZE,
    )
    lake.run_lake(spark, *layer_paths, run_id=2)
    gold_df = spark.read.parquet(lake.run_lake(spark, *layer_paths, run_id=2).path)
    assert collect_sorted_tuples(gold_df, *gold_df.columns) == [
        (1, 0, None, None),
        (2, 3, 8.0, 4.0),
    ]


def test_lake_gold_does_not_start_if_silver_fails(spark, tmp_path):
    layer_paths = [str(tmp_path / layer) for layer in ("missing", "silver", "gold")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        lake.run_lake(spark, *layer_paths, run_id=1)
    assert not (tmp_path / "gold").exists()


def test_merge_latest_fares_is_idempotent(spark, tmp_path):
    fares_table = ParquetTable(spark, str(tmp_path), lake.LATEST_FARES_SCHEMA)
    messages = [
        make_fare_message(1, 9.0),
        make_fare_message(1, None, hours=1),
        make_fare_message(2, 3.0),
        make_fare_message(2, 4.0),
        make_fare_message(2, None),
    ]
    lake.merge_latest_fares(
        create_local_dataframe(spark, messages, LAKE_BRONZE), fares_table
    )
    files_before = list_files(tmp_path)
    lake.merge_latest_fares(
        create_local_dataframe(spark, messages, LAKE_BRONZE), fares_table
    )
    assert list_files(tmp_path) == files_before
    assert collect_sorted_tuples(fares_table.read(), "trip_id", "fare") == [
        (1, None),
        (2, 4.0),
    ]
    lake.merge_latest_fares(
        create_local_dataframe(
            spark, [make_fare_message(1, 7.0), make_fare_message(2, 1.0)], LAKE_BRONZE
        ),
        fares_table,
    )
    assert collect_sorted_tuples(fares_table.read(), "fare", "action") == [
        (None, "inserted"),
        (1.0, "updated"),
    ]
