"""Tests that each query with a SQL reference matches it exactly on sample, edge-case and empty tables."""

import pytest

from tests.helpers import assert_tables_equal, concurrent_runs, run_sql
from tillwatch.queries import catalogue, sql_for, sql_names

QUERIES_WITH_SQL = sorted(catalogue().keys() & sql_names())


@pytest.fixture(
    scope="module", params=["medium_tables", "awkward_tables", "empty_tables"]
)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, tables):
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }
    with concurrent_runs(spark, tables, sorted(query_names)) as query_runs:
        yield query_runs


def test_append_preserves_lines_load_numbers_and_ids(spark, tables):
    result = catalogue()["append_csv_export"](spark, tables).toArrow()
    assert_tables_equal(
        result.drop_columns(["txn_id", "first_txn_id"]),
        run_sql(sql_for("appended_lines"), tables),
    )
    ids, first_ids, load_numbers = (
        result[column].to_pylist() for column in ("txn_id", "first_txn_id", "load_no")
    )
    assert len(set(ids) - {None}) == len(ids)
    assert first_ids == [
        txn_id if load_no == 1 else None for txn_id, load_no in zip(ids, load_numbers)
    ]
