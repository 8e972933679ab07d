"""Tests that every table implementation provides the guarantees the jobs rely on."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    list_files,
    make_df,
    make_silver_df,
    trip,
    collect_sorted_tuples,
    write_rows,
)
from tripstrata.schemas import LONG, SILVER, STRING, table_schema
from tripstrata.session import create_local_dataframe
from tripstrata.sources.folders import Folder
from tripstrata.sources.layers import open_parquet_layer
from tripstrata.sources.tables import ChangeLogTable, ParquetTable

NOTES_SCHEMA = table_schema(id=LONG, note=STRING)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, rows, id=LONG, note=STRING)


@pytest.fixture(params=["folder", "change log", "database"])
def table(request, spark, tmp_path, table_name, notes):
    if request.param == "database":
        table = request.getfixturevalue("database").table(
            table_name, NOTES_SCHEMA, ["id"]
        )
    else:
        table_class = ParquetTable if request.param == "folder" else ChangeLogTable
        table = table_class(spark, str(tmp_path / "notes"), NOTES_SCHEMA, ["id"])
    assert read_notes(table) == []
    table.append(notes((1, "a"), (2, "b")))
    return table


def read_notes(table):
    return collect_sorted_tuples(table.read(), "id", "note")


def test_writes_are_applied_in_sequence(table, notes):
    table.upsert(notes((2, None), (3, "c")))
    table.append(notes((4, "")))
    assert read_notes(table) == [(1, "a"), (2, None), (3, "c"), (4, "")]
    table.delete(notes((1, "ignored"), (1, "twice"), (9, "absent")))
    table.replace(table.read().filter("id != 3"))
    assert read_notes(table) == [(2, None), (4, "")]
    table.exchange(notes((2, "")).select("id"), notes((2, "again"), (5, "e")))
    assert read_notes(table) == [(2, "again"), (4, ""), (5, "e")]


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_failed_write_leaves_table_unchanged(table, notes, write):
    failing_note = when(col("id") == 3, raise_error("made to fail")).otherwise("new")
    with pytest.raises(Exception, match="made to fail"):
        getattr(table, write)(
            notes((1, ""), (3, "")).repartition(2).withColumn("note", failing_note)
        )
    assert read_notes(table) == [(1, "a"), (2, "b")]
    getattr(table, write)(notes((1, "x"), (2, "y")))
    assert read_notes(table) == [(1, "x"), (2, "y")]


@pytest.mark.parametrize(
    ("layer", "place"), [("bronze", "."), ("silver", "trip_date=2024-03-01")]
)
def test_uncommitted_files_from_killed_append_are_never_published(
    spark, tmp_path, layer, place
):
    table = open_parquet_layer(spark, layer, str(tmp_path))
    task_output_dir = tmp_path / "_temporary/0/task_202403010000_0001_m_000000"
    write_rows(task_output_dir / place / "part-0.parquet", [trip(id=1)], table.schema)
    assert table.read().isEmpty()
    table.append(create_local_dataframe(spark, [trip(id=1)], table.schema))
    assert collect_sorted_tuples(table.read(), "id") == [(1,)]


def test_writes_to_copy_leave_base_table_unchanged(spark, tmp_path, notes):
    base = ParquetTable(spark, str(tmp_path / "base"), NOTES_SCHEMA)
    base.replace(notes((1, "a")))
    files_before = list_files(base.path)
    copy = ParquetTable(
        spark, str(tmp_path / "copy"), NOTES_SCHEMA, ["id"], base=base.path
    )
    copy.append(notes((2, "b")))
    copy.upsert(notes((1, "z")))
    assert read_notes(copy) == [(1, "z"), (2, "b")]
    assert list_files(base.path) == files_before


@pytest.mark.parametrize("kind", [ParquetTable, ChangeLogTable])
def test_compaction_preserves_rows_in_single_file(spark, tmp_path, notes, kind):
    table = kind(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    table.append(notes((1, "a"), (2, "b")))
    table.append(notes((3, "c")))
    table.compact()
    assert read_notes(table) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(table.read().inputFiles()) == 1


def test_silver_stays_partitioned_by_date_after_delete(spark, tmp_path):
    silver = open_parquet_layer(spark, "silver", str(tmp_path))
    silver.append(
        make_silver_df(spark, [trip(), trip(datetime(2009, 1, 1)), trip(None)])
    )
    silver.delete(silver.read().filter("id = 1"))
    assert collect_sorted_tuples(silver.read(), "id", "trip_date") == [
        (2, date(2009, 1, 1)),
        (3, None),
    ]
    assert all("/trip_date=" in file for file in silver.read().inputFiles())


def test_unpartitioned_silver_table_stays_readable(spark, tmp_path):
    write_rows(tmp_path / "old.parquet", [trip(id=1)], SILVER)
    silver = open_parquet_layer(spark, "silver", str(tmp_path))
    silver.append(make_silver_df(spark, [trip(None, id=2)]))
    assert collect_sorted_tuples(silver.read(), "id", "trip_date") == [
        (1, date(2024, 3, 1)),
        (2, None),
    ]


@pytest.mark.parametrize("is_copy", [False, True])
def test_delete_rewrites_only_affected_files(spark, tmp_path, is_copy):
    silver = open_parquet_layer(spark, "silver", str(tmp_path / "with space"))
    silver.append(make_silver_df(spark, [trip(), trip(), trip(datetime(2009, 1, 1))]))
    files_before = set(list_files(tmp_path))
    if is_copy:
        silver = open_parquet_layer(
            spark, "silver", str(tmp_path / "copy"), base=silver.path
        )
    silver.delete(silver.read().filter("id = 1"))
    assert collect_sorted_tuples(silver.read(), "id") == [(2,), (3,)]
    rewritten_partitions = {
        path.parent.name for path in files_before - set(list_files(tmp_path))
    }
    assert rewritten_partitions == (set() if is_copy else {"trip_date=2024-03-01"})
    assert not any(
        "2009-01-01" in str(path) for path in set(list_files(tmp_path)) - files_before
    )


@pytest.mark.parametrize("moves_made", range(4))
def test_interrupted_file_swap_is_atomic(
    spark, tmp_path, notes, monkeypatch, moves_made
):
    table = ParquetTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.append(notes((1, "old")).coalesce(1))
    allowed_moves = iter([Folder.move] * moves_made)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "move", lambda *args: next(allowed_moves, None)(*args))
        table.replace(notes((1, "new")).coalesce(1))
    assert read_notes(table) == [(1, "new" if moves_made else "old")]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "id", "note"
    ) == read_notes(table)
    assert len(table.swaps.superseded()) == bool(moves_made)


def test_change_log_compacts_only_small_changes(spark, tmp_path, notes, monkeypatch):
    monkeypatch.setattr("tripstrata.sources.tables._MOST_CHANGES", 3)
    table = ChangeLogTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    table.upsert(spark.range(3000).selectExpr("id", "md5(string(id)) AS note"))
    for i in range(5):
        table.upsert(notes((i % 2, str(i))))
    changes = sorted(path.name for path in tmp_path.glob("change=*"))
    assert len(changes) <= 3 and changes[0] == "change=0000000001"
    assert (
        read_notes(table)[:2] == [(0, "4"), (1, "3")] and table.read().count() == 3000
    )
