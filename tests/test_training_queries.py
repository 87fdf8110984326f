"""Tests that training jobs with default settings meet minimum holdout metrics on the largest sample tables."""

import math

import pandas as pd
import pytest
from tests.helpers import concurrent_runs, run_sql
from tillwatch.queries import sql_for, training

MIN_ROC_AUC = 0.85
MIN_AVERAGE_PRECISION = 0.3

TRAINING_QUERIES = ("daily_run",)


@pytest.fixture(scope="module")
def result(spark, large_tables):
    with concurrent_runs(spark, large_tables, TRAINING_QUERIES) as futures:
        yield lambda name: futures[name].result().to_pandas()


def test_daily_run_publishes_every_parsed_row(result, large_tables):
    bronze_pdf = run_sql(sql_for("ingest_csv_to_bronze"), large_tables).to_pandas()
    (row,) = result("daily_run").itertuples()
    assert (row.n, row.fraud_count) == (len(bronze_pdf), bronze_pdf.isFraud.sum())
    assert (
        math.ceil(row.n / 100) <= row.alerts < row.n / 10 and row.roc_auc >= MIN_ROC_AUC
    )
