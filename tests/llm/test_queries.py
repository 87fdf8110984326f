"""Tests that Spark query results match the reference SQL run in DuckDB."""

import zlib
from pathlib import Path

import duckdb
import pytest

from tests.helpers import assert_tables_equal
from tillwatch.llm import queries

QUERIES_WITH_SQL = {
    "token_count_scores": queries.language_model_scores,
    "frequent_line_removal": queries.frequent_line_removal,
    "quality_measures": queries.quality_verdicts,
    "nearest_vectors": queries.nearest_vectors,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_tables, name):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(medium_tables, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(queries.sql_for(name)).to_arrow_table()
    assert_tables_equal(
        QUERIES_WITH_SQL[name](spark, medium_tables)
        .select(expected.column_names)
        .toArrow(),
        expected,
    )
