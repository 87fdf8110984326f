"""Tests that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, builders
from tests.helpers import run_sql
from tillwatch.queries import estimates, sql_for
from tillwatch.schema import FEATURES, SIDES


@pytest.fixture(scope="module")
def crowded_tables(spark, tmp_path_factory, saved_models):
    """Write tables with far more distinct fraud scores than sketch bins, heavily skewed toward 0 and 1."""
    rng = np.random.default_rng(0)
    labels = (rng.random(60_000) < 0.2).astype(int)
    scores = 1 / (1 + np.exp(-20 * (rng.normal(size=labels.size) + labels - 0.5)))
    records = pd.DataFrame(
        {"txn_id": range(labels.size), "score": scores, "isFraud": labels}
    ).to_dict("records")
    return builders.write_tables(
        tmp_path_factory.mktemp("crowded"), {"scored_payments": records}, saved_models
    )


@pytest.fixture(params=["large_tables", "awkward_tables", "crowded_tables"])
def score_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_tables", "awkward_tables"])
def ledger_tables(request):
    return request.getfixturevalue(request.param)


def read(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def test_alert_thresholds_are_within_rank_tolerance(spark, score_tables):
    scores = read(score_tables, "scored_payments")["score"].dropna()
    actual = sorted(estimates.approx_alert_thresholds(spark, score_tables).collect())
    assert [(row.per_mille, row.n) for row in actual] == [
        (rate, len(scores)) for rate in (1, 5, 10)
    ]
    for row in actual:
        target_rank = row.n * row.per_mille / 1000
        rank_tol = 0.0001 * row.n + 1
        assert (scores == row.threshold).any()
        assert (
            (scores > row.threshold).sum() - rank_tol
            <= target_rank
            <= (scores >= row.threshold).sum() + rank_tol
        )


def test_roc_auc_and_pr_auc_are_within_tolerance(spark, score_tables):
    rows = read(score_tables, "scored_payments").dropna(subset=["score", "isFraud"])
    actual = estimates.approx_model_metrics(spark, score_tables).first()
    assert (actual.n, actual.frauds) == (len(rows), rows.isFraud.sum())
    assert actual.roc_auc == pytest.approx(
        brute_force.roc_auc(rows.score, rows.isFraud), abs=0.002
    )
    assert actual.pr_auc == pytest.approx(
        brute_force.average_precision(rows.score, rows.isFraud), abs=0.01
    )


def test_downsampled_curve_has_exact_points_and_bounded_gaps(spark, score_tables):
    exact = (
        run_sql(sql_for("roc_curve_points"), score_tables)
        .to_pandas()
        .dropna()
        .set_index("threshold")
        .sort_index()
    )
    actual = (
        estimates.approx_report_curves(spark, score_tables)
        .toPandas()
        .set_index("threshold")
        .sort_index()
    )
    assert len(actual) <= 1000 and actual.index.is_unique
    assert (actual.index[0], actual.index[-1]) == (exact.index[0], exact.index[-1])
    np.testing.assert_allclose(
        actual[["flagged", "fpr", "recall"]],
        exact.loc[actual.index, ["flagged", "fpr", "tpr"]],
    )
    backfilled = actual.reindex(exact.index, method="bfill")
    assert (exact.tpr - backfilled.recall).max() <= 0.005 and (
        exact.fpr - backfilled.fpr
    ).max() <= 0.005


def test_fan_in_approximates_distinct_sender_count(spark, ledger_tables):
    exact = run_sql(
        """
        WITH dated AS (SELECT nameDest, nameOrig, floor(step / 24)::INT AS day FROM payments)
        SELECT nameDest, active.day, count(*) AS exact_n, count(DISTINCT nameOrig) AS exact_senders
        FROM (SELECT DISTINCT nameDest, day FROM dated) AS active JOIN dated USING (nameDest)
        WHERE dated.day BETWEEN active.day - 6 AND active.day
        GROUP BY ALL
        """,
        ledger_tables,
    ).to_pandas()
    joined = (
        estimates.approx_receiver_fan_in(spark, ledger_tables)
        .toPandas()
        .merge(exact, how="outer")
    )
    error = (joined.senders - joined.exact_senders).abs()
    assert len(joined) == len(exact) and (joined.n == joined.exact_n).all()
    assert (error <= np.maximum(0.05 * joined.exact_senders, 1)).all()


def test_hot_accounts_have_at_least_half_a_percent_of_payments(spark, ledger_tables):
    ledger = read(ledger_tables, "payments")
    expected = {
        (side, account, count)
        for side, column in SIDES.items()
        for account, count in ledger[column].value_counts().items()
        if count >= 0.005 * len(ledger)
    }
    assert (
        expected
        and set(
            map(tuple, estimates.approx_hot_accounts(spark, ledger_tables).collect())
        )
        == expected
    )


def test_feature_quantiles_are_within_rank_tolerance(spark, ledger_tables):
    matrix = run_sql(sql_for("build_feature_matrix"), ledger_tables).to_pandas()
    actual = (
        estimates.approx_feature_quantiles(spark, ledger_tables)
        .toPandas()
        .sort_values("pct")
    )
    assert len(actual) == 99 * len(FEATURES)
    for feature, rows in actual.groupby("feature"):
        values = np.sort(matrix[feature].dropna())
        target_rank = len(values) * rows.pct / 100
        rank_tol = 0.001 * len(values) + 1
        value_tol = 1e-9 * rows.quantile_value.abs()
        assert (
            rows.n == len(values)
        ).all() and rows.quantile_value.is_monotonic_increasing
        assert (
            values.searchsorted(rows.quantile_value - value_tol, "left")
            <= target_rank + rank_tol
        ).all()
        assert (
            values.searchsorted(rows.quantile_value + value_tol, "right")
            >= target_rank - rank_tol
        ).all()


def test_estimates_handle_empty_tables(spark, empty_tables):
    thresholds = estimates.approx_alert_thresholds(spark, empty_tables)
    quantiles = estimates.approx_feature_quantiles(spark, empty_tables)
    assert thresholds.select("n", "threshold").collect() == [(0, None)] * 3
    assert quantiles.select("n", "quantile_value").collect() == [(0, None)] * (
        99 * len(FEATURES)
    )
    assert estimates.approx_model_metrics(spark, empty_tables).collect() == [
        (0, 0, None, None)
    ]
    for query in (
        estimates.approx_report_curves,
        estimates.approx_receiver_fan_in,
        estimates.approx_hot_accounts,
    ):
        assert query(spark, empty_tables).isEmpty()
