"""End-to-end tests that run every CLI command against a small deployment."""

import json
import shlex

import pytest

from tests.support import (
    NOON,
    add_records,
    make_record,
    make_trip_record,
    trip,
    collect_sorted_tuples,
    write_rows,
)
from tripstrata.catalog import QUERIES
from tripstrata.cli import main
from tripstrata.jobs import lake
from tripstrata.schemas import FARES_TOPIC, LOG_KEY, TRIP
from tripstrata.sources.layers import Layers, open_parquet_layer
from tripstrata.sources.tables import ParquetTable
from tripstrata.streaming import monitors, trips


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs CLI commands, expanding ~ to the test's temp directory."""

    def run_commands(*commands, session=spark):
        for command in commands:
            main(
                [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)],
                session,
            )

    return run_commands


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads columns from a command's Parquet output as sorted tuples."""
    return lambda name, *columns: collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


@pytest.fixture
def log(spark, tmp_path):
    """Create a log containing a charge, its duplicate, its refund and one fare message."""
    fare_record = make_record(
        0, 0, json.dumps({"trip_id": 1, "fare": 2.5}), FARES_TOPIC
    )
    ride_records = [
        make_trip_record(0, 0),
        make_trip_record(0, 1),
        make_trip_record(1, 0, total_amount=-13.5),
    ]
    return add_records(spark, tmp_path / "log", [*ride_records, fare_record])


def read_trip_counts(gold_table):
    return collect_sorted_tuples(gold_table.read(), "total_trips")


def test_ingests_files_and_queries_live_tables(run, written, tmp_path, layers):
    write_rows(
        tmp_path / "in/march.parquet", [trip(vendorid=n) for n in range(5)], TRIP
    )
    run(
        "ingest ~/in --target ~/landed",
        "publish ~/in --log ~/log --first-rows 3",
        "run --log ~/log --root ~/tables",
        "query zone_hourly_balance ~/tables --output ~/balance",
        "backfill-silver ~/in --root ~/tables",
        "backlog --root ~/tables --output ~/backlog",
        "query gold_incremental_refresh ~/tables --output ~/rehearsed",
    )
    assert len(written("landed", "file_row")) == 5
    assert written("balance", "zone_id", "net_inflow") == [(10, -3), (20, 3)]
    assert written("backlog", "job_name", "pending_rows") == [
        ("gold", 2),
        ("silver", 0),
    ]
    assert (written("rehearsed", "total_trips"), read_trip_counts(layers.gold)) == (
        [(5,)],
        [(3,)],
    )


def test_runs_stages_individually_with_jdbc_gold_table(
    spark, run, written, log, database, table_name
):
    session = spark.newSession()
    session.conf.set("spark.tripstrata.jdbc.url", database.url)
    run(
        "bronze --log ~/log --root ~/tables --compare-contents",
        "silver --root ~/tables --page-size 2",
        f"gold --root ~/tables --gold db:{table_name}gold_days --feed ~/feed",
        f"extract 'SELECT total_revenue FROM {table_name}gold_days' --output ~/revenue",
        "set-position gold 1 --root ~/tables",
        "positions --root ~/tables --output ~/positions",
        "replay 0=1 --log ~/log --output ~/replayed",
        session=session,
    )
    assert read_trip_counts(Layers.in_database(database, table_name).gold) == [(3,)]
    assert written("revenue", "total_revenue") == [(13.5,)]
    assert written("positions", "job_name", "last_processed_id")[2:] == [
        ("gold", 1),
        ("silver", 3),
    ]
    assert written("replayed", "kafka_offset") == [(1,)]


def test_maintenance_commands_preserve_data_in_healthy_tables(
    spark, run, tmp_path, log, layers
):
    run(
        "run --log ~/log --root ~/tables",
        "restore-keys --log ~/log --root ~/tables",
        "quarantine --root ~/tables --silver ~/accepted --rejected ~/rejected",
        "upgrade-silver --root ~/tables --target ~/upgraded",
        "archive --root ~/tables --target ~/archive",
        "restore-records --log ~/log --root ~/tables",
        "restore-trips --root ~/tables",
        "remove-doubles --root ~/tables",
        "compact silver --root ~/tables",
        "compact checkpoints --root ~/tables",
        "rebuild-gold --root ~/tables",
        f"backfill-gold {NOON.date()} {NOON.date()} --root ~/tables",
        "run --log ~/log --root ~/tables",
        "gold-from-totals --root ~/tables --totals ~/totals",
    )
    assert layers.bronze.read().isEmpty() and read_trip_counts(layers.gold) == [(3,)]
    for layer, name in (
        ("silver", "accepted"),
        ("silver", "upgraded"),
        ("bronze", "archive"),
    ):
        assert (
            open_parquet_layer(spark, layer, str(tmp_path / name)).read().count() == 3
        )


def test_migration_repair_rollback_and_restatement_commands(
    spark, run, written, tmp_path, log, database, table_name
):
    session = spark.newSession()
    session.conf.set("spark.tripstrata.jdbc.url", database.url)
    database.execute(
        f"CREATE TABLE {table_name} (pipeline_name VARCHAR(9), last_processed_id BIGINT,"
        " last_processed_offset BIGINT, kafka_generation INT)",
        f"INSERT INTO {table_name} VALUES ('bronze', NULL, 1, 4)",
    )
    write_rows(tmp_path / "in/march.parquet", [trip()], TRIP)
    run(
        f"adopt-positions {table_name} --log ~/log --root ~/tables",
        "run --log ~/log --root ~/tables --output ~/counts",
        "adopt-silver --root ~/tables",
        "restore-payloads --log ~/log --root ~/tables",
        "roll-back 2001-01-01T00:00:00 --root ~/tables --output ~/undone",
        "restate ~/in --silver ~/file_trips --gold ~/file_days",
        session=session,
    )
    expected_counts = [("bronze", 1), ("bronze", 1), ("gold", 1), ("silver", 2)]
    assert written("counts", "job_name", "written_rows") == expected_counts
    assert written("undone", "deleted_rows", "total_trips") == [(2, None)]
    assert written("file_days", "total_trips") == [(1,)]


def test_streaming_gold_recomputes_counts_after_compaction(run, capsys, log, layers):
    bronze_path = "~/tables/bronze_trips.parquet"
    stream_command = (
        f"stream-gold --source {bronze_path} --root ~/tables --progress ~/progress"
    )
    run(
        "bronze --log ~/log --root ~/tables",
        stream_command,
        "compact bronze --root ~/tables",
        stream_command,
    )
    assert read_trip_counts(layers.gold) == [(3,)]
    run(f"superseded {bronze_path}")
    assert capsys.readouterr().out.endswith(
        "bronze_trips.parquet/_history/0000000001\n"
    )


def test_archived_ids_are_not_reused_after_checkpoint_rewind(spark, run, log, layers):
    run(
        "run --log ~/log --root ~/tables",
        "archive --root ~/tables --target ~/archive",
        "set-position silver 0 --root ~/tables",
    )
    add_records(spark, log.path, [make_trip_record(0, 2)])
    run("bronze --log ~/log --root ~/tables", "silver --root ~/tables")
    assert layers.silver.read().count() == 4


def test_bronze_starts_from_manually_set_offsets(run, log, layers):
    run(
        "set-offsets 0=2,1=1 --generation 3 --root ~/tables",
        "set-offsets 0=1 --root ~/tables",
        "bronze --log ~/log --root ~/tables",
    )
    assert collect_sorted_tuples(layers.bronze.read(), *LOG_KEY.names) == [(0, 1, 3)]


def test_trip_streaming_commands(spark, run, written, tmp_path, log, layers):
    write_rows(tmp_path / "in/march.parquet", [trip()], TRIP)
    run(
        "stream-bronze --log ~/log --root ~/tables --progress ~/p1 --batch-limit 1",
        "stream-gold --source ~/tables/bronze_trips.parquet --root ~/tables --progress ~/p2",
        "stream-silver --log ~/log --root ~/tables --target ~/typed --progress ~/p3",
        "stream-files --source ~/in --target ~/landed --manifest ~/manifest --progress ~/p4",
        "stream-distinct-trips --log ~/log --target ~/distinct --progress ~/p5",
        "stream-refunds --log ~/log --target ~/refunds --progress ~/p6",
        "stream-demand --log ~/log --target ~/demand --progress ~/p7",
        "stream-activity --log ~/log --target ~/activity --progress ~/p8",
        "stream-run --log ~/log --root ~/others --progress ~/p9",
        "sessions ~/activity --output ~/sessions",
    )
    assert read_trip_counts(layers.gold) == [(3,)]
    assert read_trip_counts(Layers.in_folder(spark, tmp_path / "others").gold) == [(3,)]
    expected_counts = {
        "typed": 3,
        "landed": 1,
        "manifest": 1,
        "distinct": 2,
        "refunds": 2,
        "sessions": 2,
    }
    assert {name: len(written(name)) for name in expected_counts} == expected_counts
    assert (
        monitors.open_demand_table(spark, str(tmp_path / "demand")).read().count() == 4
    )


def test_data_lake_commands(spark, run, tmp_path, log):
    run(
        "stream-lake --log ~/log --target ~/bronze --progress ~/p1",
        "lake-silver --bronze ~/bronze --silver ~/silver",
        "lake-gold --silver ~/silver --gold ~/gold --run-id 1",
        "lake-run --bronze ~/bronze --silver ~/silver --gold ~/gold --run-id 2",
        "lake-merge --bronze ~/bronze --latest ~/latest",
        "stream-fares --source ~/bronze --target ~/history --progress ~/p2",
    )
    gold_table = ParquetTable(spark, str(tmp_path / "gold"), lake.FARE_SUMMARIES_SCHEMA)
    latest_table = ParquetTable(
        spark, str(tmp_path / "latest"), lake.LATEST_FARES_SCHEMA
    )
    history_table = trips.open_fare_history_table(spark, str(tmp_path / "history"))
    assert collect_sorted_tuples(gold_table.read(), "run_id", "total_fare") == [
        (1, 2.5),
        (2, 2.5),
    ]
    assert (
        collect_sorted_tuples(latest_table.read(), "fare")
        == collect_sorted_tuples(history_table.read(), "current_fare")
        == [(2.5,)]
    )


def test_lists_every_query_with_its_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


@pytest.mark.parametrize(
    ("line", "hint"), [("silver", "--root"), ("gold --root db:", "jdbc.url")]
)
def test_missing_location_error_names_required_setting(run, line, hint):
    with pytest.raises(SystemExit, match=hint):
        run(line)
