"""Tests for reading from and writing to a relational database."""

import math
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    add_records,
    assert_same_rows,
    make_bronze_df,
    make_df,
    make_record,
    make_silver_df,
    trip,
    collect_sorted_tuples,
)
from tripstrata.jobs.bronze import load_bronze
from tripstrata.schemas import INT, RIDES_TOPIC
from tripstrata.sources.database import Database
from tripstrata.sources.layers import open_database_layer
from tripstrata.sources.tables import Wanted


@pytest.fixture
def bronze(database, table_name):
    return open_database_layer(database, "bronze", table_name)


def test_round_trip_preserves_values_except_nan_and_infinity(
    spark, database, table_name
):
    trips = [
        trip(datetime(2024, 3, 10, 2, 30, 0, 1), id=2**62, store_and_fwd_flag=" Ｎ "),
        trip(None, id=-1, store_and_fwd_flag="", extra=1e-300),
    ]
    silver = open_database_layer(database, "silver", table_name)
    silver.append(
        make_silver_df(spark, [*trips, trip(id=3, extra=math.nan, mta_tax=-math.inf)])
    )
    nullified_trip = trip(id=3, extra=None, mta_tax=None)
    assert_same_rows(silver.read(), make_silver_df(spark, [*trips, nullified_trip]))


def test_read_query_runs_arbitrary_sql(spark, database, bronze):
    payloads = ["skipped", None, "", "😀 " * 30_000]
    bronze.append(
        make_bronze_df(spark, [{"json_data": payload} for payload in payloads])
    )
    result_df = database.read_query(
        f"SELECT * FROM {bronze.name} WHERE id > 1 -- new;", split_by="id"
    )
    assert (
        collect_sorted_tuples(result_df, "id", "json_data")
        == list(enumerate(payloads, 1))[1:]
    )
    assert database.read_query(
        f"SELECT id FROM {bronze.name} WHERE id > 9", "id"
    ).isEmpty()


def test_table_read_is_partitioned_across_connections(spark, database, bronze):
    bronze.append(make_bronze_df(spark, [{}] * 100))
    assert bronze.read().selectExpr("spark_partition_id()").distinct().count() == 8


def test_small_backlog_is_distributed_evenly_across_partitions(spark, bronze):
    ids = [*range(0, 100_000, 5000), *range(100_001, 100_017)]
    bronze.append(make_bronze_df(spark, [{"id": row_id} for row_id in ids]))
    df = bronze.read(Wanted(100_000)).selectExpr("id", "spark_partition_id() AS task")
    assignments = collect_sorted_tuples(df, "id", "task")
    assert [row_id for row_id, _ in assignments] == ids
    assert [partition_id for _, partition_id in assignments[-16:]] == sorted(
        [*range(8)] * 2
    )


def test_loads_configured_driver_class(spark, database):
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException"):
        Database(spark, database.url, driver="org.example.AbsentDriver").has_table(
            "any"
        )


def test_append_failure_without_key_conflict_skips_read_back(
    spark, bronze, monkeypatch
):
    monkeypatch.setattr(bronze, "read", None)
    with pytest.raises(Py4JJavaError, match="NULL"):
        bronze.append(make_bronze_df(spark, [{"id": None}]))


def test_write_table_respects_save_mode(spark, database, table_name):
    for mode, value in (("append", 1), ("overwrite", 2), ("append", 3), ("ignore", 4)):
        database.write_table(make_df(spark, [(value,)], n=INT), table_name, mode)
    assert collect_sorted_tuples(database.read_table(table_name), "n") == [(2,), (3,)]


def test_append_completes_partial_write_and_rejects_conflicting_rows(spark, bronze):
    rows = [{"json_data": "a"}, {"json_data": "b"}]
    bronze.append(make_bronze_df(spark, rows[:1]))
    bronze.append(make_bronze_df(spark, rows).coalesce(1))
    assert collect_sorted_tuples(bronze.read(), "id", "json_data") == [
        (1, "a"),
        (2, "b"),
    ]
    with pytest.raises(Py4JJavaError):
        bronze.append(
            make_bronze_df(spark, [{"json_data": "another row under the same id"}])
        )


def test_execute_commits_statements_atomically(database, bronze):
    insert_sql = f"INSERT INTO {bronze.name} (id) VALUES (1)"
    with pytest.raises(Py4JJavaError):
        database.execute(insert_sql, insert_sql)
    assert bronze.read().isEmpty()


def test_loads_into_existing_table_with_different_column_order_and_types(
    spark, tmp_path, database, table_name, layers
):
    database.execute(
        f"CREATE TABLE {table_name} (kafka_offset BIGINT, kafka_partition INT, note VARCHAR(9),"
        " json_data VARCHAR(999), id INT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY)",
        f"INSERT INTO {table_name} (json_data) VALUES ('old')",
        f"ALTER TABLE {table_name} ADD COLUMN kafka_generation INT",
    )
    existing_table = open_database_layer(database, "bronze", table_name)
    log = add_records(spark, tmp_path / "log", [make_record(0, 7, "new")])
    load_bronze(log, RIDES_TOPIC, existing_table, layers.checkpoints)
    assert collect_sorted_tuples(existing_table.read(), "id", "json_data") == [
        (1, "old"),
        (2, "new"),
    ]
