"""Tests that each query with reference SQL matches DuckDB's result on three snapshots."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_snapshot
from tests.support import assert_same_rows, run_sql, write_snapshot
from tripstrata.catalog import QUERIES
from tripstrata.expected import load_expected_sql, has_expected_sql

# Load jobs may assign arbitrary new IDs, so their reference SQL omits the id column.
STATEMENTS = {
    name: statement
    for name in QUERIES
    for statement in (name, f"{name}_without_ids")
    if has_expected_sql(statement)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, without_broadcasts, sample_folder, tmp_path_factory):
    """Yield the snapshot directory and a future per selected query. Queries run concurrently."""
    session, snapshot_dir = spark, sample_folder
    if request.param == "awkward":
        session = without_broadcasts
        snapshot_dir = write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))
    elif request.param == "empty":
        snapshot_dir = write_snapshot(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        return QUERIES[name](session, snapshot_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield snapshot_dir, {
            name: pool.submit(run_query, name) for name in _selected_names(request)
        }
        pool.shutdown(cancel_futures=True)


def _selected_names(request):
    items = [item for item in request.session.items if item.module is request.module]
    return dict.fromkeys(item.callspec.params["name"] for item in items)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(outcomes, name):
    snapshot_dir, futures = outcomes
    actual, expected = futures[name].result(), run_sql(
        snapshot_dir, load_expected_sql(STATEMENTS[name])
    )
    if STATEMENTS[name] != name:
        assert len(actual["id"].drop_null().unique()) == actual.num_rows
        actual = actual.drop_columns("id")
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(actual, expected)
