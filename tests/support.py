"""Test data builders and order-insensitive result comparison."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tripstrata.schemas import (
    BRONZE,
    DROPOFF,
    LOG,
    PICKUP,
    RIDES_TOPIC,
    SILVER,
    TRIP_FIELDS,
    table_schema,
)
from tripstrata.session import create_local_dataframe
from tripstrata.snapshot import TABLES
from tripstrata.sources.log import ParquetLog

NOON = datetime(2024, 3, 1, 12)


def trip(pickup=NOON, minutes=10, **overrides):
    """Build a valid trip whose charges sum to its total, then apply any overrides."""
    return {
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        **overrides,
    }


def make_payload(trip_row):
    """Serialize a trip to the JSON payload sent by a taxi meter."""
    return json.dumps(
        {field.key: trip_row[field.column] for field in TRIP_FIELDS}, default=str
    )


def make_record(partition, offset, payload, topic=RIDES_TOPIC, time=NOON, key=None):
    """Build a log record."""
    value = None if payload is None else payload.encode()
    return dict(zip(LOG.names, (offset, partition, topic, key, value, time)))


def make_trip_record(partition, offset, pickup=NOON, **overrides):
    """Build a log record whose payload is the default trip with any overrides applied."""
    return make_record(partition, offset, make_payload(trip(pickup, **overrides)))


def log_key(partition, offset, generation=1):
    """Return the composite key that identifies a stored row's source log record."""
    return {
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_generation": generation,
    }


def make_df(spark, rows, **columns):
    """Create a DataFrame from tuples with the given column names and types."""
    return create_local_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], table_schema(**columns)
    )


def make_bronze_df(spark, rows):
    """Create a bronze DataFrame, defaulting each id to its 1-based row number."""
    return create_local_dataframe(
        spark, [{"id": n, **row} for n, row in enumerate(rows, 1)], BRONZE
    )


def make_silver_df(spark, trips):
    """Create a silver DataFrame, defaulting each id to its 1-based row number."""
    return create_local_dataframe(
        spark, [{"id": n, **row} for n, row in enumerate(trips, 1)], SILVER
    )


def list_files(directory):
    """List files recursively, so tests can check that a run wrote nothing."""
    return sorted(path for path in Path(directory).rglob("*") if path.is_file())


def write_rows(path, rows, schema):
    """Write rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def add_file(directory, rows, schema):
    """Write rows to a new, sequentially numbered Parquet file in the directory."""
    write_rows(
        Path(directory) / f"{len(list(Path(directory).glob('*'))):03d}.parquet",
        rows,
        schema,
    )


def add_records(spark, log_dir, records, **stream_options):
    """Append records to a Parquet log and return the log."""
    add_file(log_dir, records, LOG)
    return ParquetLog(spark, str(log_dir), **stream_options)


def write_snapshot(snapshot_dir, **tables):
    """Write a snapshot with the given rows per table, leaving unspecified tables empty."""
    for name, schema in TABLES.items():
        write_rows(Path(snapshot_dir) / f"{name}.parquet", tables.get(name, []), schema)
    return str(snapshot_dir)


def run_sql(snapshot_dir, sql):
    """Run a SQL query against a snapshot with DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_dicts(rows):
    """Collect a Spark DataFrame, Arrow table or list into a list of dictionaries."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def collect_sorted_tuples(rows, *columns):
    """Collect the given columns as tuples, sorted with nulls first."""
    values = [tuple(row[name] for name in columns) for row in collect_dicts(rows)]
    return sorted(values, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert equal rows in any order. Doubles use a tolerance because summation order can vary."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=float_columns.__contains__)
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual, *columns),
        collect_sorted_tuples(expected, *columns),
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}:\n{actual_row} instead of\n{expected_row}"
