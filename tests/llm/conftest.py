"""Edge-case and empty document fixtures shared by all corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpus
from tillwatch.sources.scratch import stage


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return stage(
        corpus.with_conflicting_columns(
            corpus.table(spark, corpus.make_edge_case_documents())
        )
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return stage(corpus.table(spark, []))
