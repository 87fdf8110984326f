"""Helpers for running queries and SQL and comparing their results."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import catalogue

TABLES = (
    "payments",
    "payment_lines",
    "payment_feed",
    "scored_payments",
    "fraud_verdicts",
    "sessions",
    "model_trees",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def concurrent_runs(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run queries concurrently, since a single query leaves most cores idle on small tables."""

    def run_query(name: str) -> pa.Table:
        return catalogue()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_key(row: Sequence[Any]) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign the rows being compared."""
    non_float_values = tuple(
        repr(value) for value in row if not isinstance(value, float)
    )
    return non_float_values, tuple(value for value in row if isinstance(value, float))


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that two collections of rows are equal, ignoring order and allowing a tolerance for doubles."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values()))
