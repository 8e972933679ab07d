"""Tests for physical plan properties that keep the jobs efficient on large tables."""

from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest

from tests.support import (
    add_records,
    make_bronze_df,
    make_df,
    log_key,
    make_trip_record,
    make_silver_df,
    trip,
    collect_sorted_tuples,
)
from tripstrata import scratch
from tripstrata.functions.times import filter_by_pickup_dates
from tripstrata.jobs.bronze import load_bronze, read_candidate_rows
from tripstrata.operators.joins import lookup_join, exclude_existing_rows
from tripstrata.operators.ordering import with_row_numbers
from tripstrata.plans.checkpoints import ProgressTracker, TopicPosition
from tripstrata.schemas import LONG, PICKUP, RIDES_TOPIC
from tripstrata.session import get_broadcast_threshold, default_conf
from tripstrata.sources import log as logs
from tripstrata.sources.layers import open_database_layer


class PlanCapturingTable:
    """A table stub that captures a DataFrame's physical plan instead of writing it."""

    def __init__(self, table):
        self.read, self.plan = table.read, None

    def append(self, df):
        self.plan = get_physical_plan(df)

    upsert = append


def get_physical_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_plan_lines(plan, prefix):
    return " ".join(line for line in plan.splitlines() if line.startswith(prefix))


def largest_task_share(df):
    """Return the fraction of rows handled by the largest of the final stage's eight tasks."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_conf(df.sparkSession, no_coalesce_conf):
        counts = dict(
            df.selectExpr("spark_partition_id() AS t").groupBy("t").count().collect()
        )
    return max(counts.values()) / sum(counts.values())


def test_bronze_load_pushes_down_offset_filters_without_shuffle(
    spark, tmp_path, layers
):
    log = add_records(
        spark, tmp_path / "log", [make_trip_record(0, offset) for offset in range(9)]
    )
    layers.bronze.append(make_bronze_df(spark, [log_key(0, 5)]))
    ProgressTracker(layers.checkpoints).commit_topic(
        RIDES_TOPIC, TopicPosition({0: 4}, 1)
    )
    bronze = PlanCapturingTable(layers.bronze)
    load_bronze(log, RIDES_TOPIC, bronze, layers.checkpoints)
    pushed = get_plan_lines(bronze.plan, "PushedFilters")
    assert (
        "GreaterThanOrEqual(log_offset,4)" in pushed
        and "LessThan(kafka_offset,9)" in pushed
    )
    assert "hashpartitioning" not in bronze.plan


def test_log_extent_scan_starts_from_stored_offsets(spark, tmp_path, monkeypatch):
    log = add_records(
        spark,
        tmp_path / "log",
        [make_trip_record(p, n) for p in (0, 1, 2) for n in (2, 7, 8)],
    )
    extents_spy = Mock(wraps=logs.offset_extents)
    monkeypatch.setattr(logs, "offset_extents", extents_spy)
    assert log.extents(RIDES_TOPIC, {0: 8, 2: 9}) == {
        0: range(7, 9),
        1: range(2, 9),
        2: range(8, 9),
    }
    (call,) = extents_spy.call_args_list
    assert "GreaterThanOrEqual(log_offset,7)" in get_plan_lines(
        get_physical_plan(call.args[0]), "PushedFilters"
    )
    assert log.extents(RIDES_TOPIC, {0: 5, 1: 99}) == dict.fromkeys(
        range(3), range(2, 9)
    )


def test_read_candidate_rows_prunes_old_bronze_partitions(spark, layers):
    large = 1 << 40
    keys = {
        1: log_key(0, 1, 2),
        2: log_key(0, large, 1),
        3: log_key(0, large, 2),
        large: log_key(0, None),
    }
    layers.bronze.append(
        make_bronze_df(spark, [{"id": n, **key} for n, key in keys.items()])
    )
    candidates = read_candidate_rows(
        layers.bronze, {0: range(large, large + 9)}, 2, after_id=large - 1
    )
    assert "offset_block" in get_plan_lines(
        get_physical_plan(candidates), "PartitionFilters"
    )
    assert collect_sorted_tuples(candidates, "id") == [(3,), (large,)]


def test_pickup_date_filter_is_pushed_down_to_database(spark, database, table_name):
    pickups = [
        datetime(2024, 1, 1) + timedelta(days=n, microseconds=-(n % 2))
        for n in range(150)
    ]
    pickups += [datetime(1, 1, 1), datetime(2024, 3, 10, 2, 30), datetime.max]
    silver = open_database_layer(database, "silver", table_name)
    silver.append(make_silver_df(spark, [{PICKUP: pickup} for pickup in pickups]))
    for dates in (
        {pickup.date() for pickup in pickups[::4]},
        {date.min, date(2024, 3, 10)},
    ):
        trips = filter_by_pickup_dates(silver.read(), dates)
        assert "*Or(" in get_plan_lines(get_physical_plan(trips), "PushedFilters")
        expected = [
            (n,) for n, pickup in enumerate(pickups, 1) if pickup.date() in dates
        ]
        assert collect_sorted_tuples(trips, "id") == expected


def test_joins_respect_broadcast_threshold(spark, without_broadcasts):
    for session, is_broadcast in ((spark, True), (without_broadcasts, False)):
        df = make_df(session, [(1, 1)], id=LONG, key=LONG)
        keys = make_df(session, [(2,)], key=LONG)
        for joined in (
            exclude_existing_rows(df, keys),
            lookup_join(df, keys, ["key"], "id"),
        ):
            assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


def test_large_replay_avoids_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    new_rows = exclude_existing_rows(session.range(1_000), session.range(998))
    assert "hashpartitioning" not in get_physical_plan(new_rows)
    assert collect_sorted_tuples(new_rows, "id") == [(998,), (999,)]


@pytest.mark.parametrize(
    ("text", "limit"), [("-1", 0), ("500", 500), ("64MB", 64 << 20)]
)
def test_broadcast_threshold_is_read_from_session_conf(spark, text, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
    assert get_broadcast_threshold(session) == limit


def test_lookup_join_distributes_skewed_key_across_tasks(without_broadcasts):
    df = without_broadcasts.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined = lookup_join(df, df.select("key").distinct(), ["key"], "id")
    assert largest_task_share(joined) < 0.25


def test_row_numbering_distributes_single_group_across_tasks(without_broadcasts):
    numbered = with_row_numbers(
        without_broadcasts.range(500_000), [], ["id"], "place", start=0
    )
    assert largest_task_share(numbered.filter("place = id")) < 0.25


def test_materialize_writes_to_configured_scratch_folder(spark, scratch_root):
    (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert file.startswith(scratch_root.as_uri())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session)
