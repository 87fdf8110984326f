"""Tests for reports on a small set of payments, against hand-computed results."""

import math

import pytest
from pyspark.sql.functions import col

from tests import builders
from tests.helpers import assert_rows
from tillwatch.models.trees import Tree
from tillwatch.operators import alerts, drift, metrics, patterns, quality, velocity
from tillwatch.operators.changes import get_latest_decided_verdicts
from tillwatch.operators.features import feature_matrix, to_silver
from tillwatch.operators.label_delay import label_delays
from tillwatch.sources.scratch import stage

COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "nameDest",
    "isFraud",
    "isFlaggedFraud",
    "score",
)
PAYMENTS = [
    (0, "TRANSFER", 100.0, "A", "X", 1, 1, 0.3),
    (1, "PAYMENT", 10.0, "B", "Y", 0, 0, 0.1),
    (1, "PAYMENT", 20.0, "B", "Y", 0, 1, 0.8),
    (25, "TRANSFER", 50.0, "A", "X", 1, 0, 0.9),
    (30, "TRANSFER", 5.0, "A", "Y", 1, None, 0.8),
    (30, "odd", -4.0, "C", "Z", None, 0, 0.6),
    (None, "PAYMENT", None, "C", "Y", 0, 0, None),
]


@pytest.fixture(scope="module")
def scored(spark):
    records = [
        {**builders.DEFAULT_PAYMENT, **dict(zip(COLUMNS, row))} for row in PAYMENTS
    ]
    return builders.table(
        spark,
        "scored_payments",
        [{**row, "txn_id": i} for i, row in enumerate(records, 1)],
    )


@pytest.fixture(scope="module")
def matrix(scored):
    return stage(feature_matrix(to_silver(scored)))


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        (3, 0, 2, "analyst"),
        (3, 1, 25, "chargeback"),
        (6, 0, 230, "chargeback"),
        (6, None, 999, "analyst"),
    ]
    rows += [(4, 1, 20, None), (7, 0, 5, "analyst"), (99, 1, 5, "analyst")]
    records = [
        {
            "verdict_id": i,
            "txn_id": txn_id,
            "isFraud": label,
            "decided_at": builders.timestamp_at_hour(hour),
            "channel": channel,
        }
        for i, (txn_id, label, hour, channel) in enumerate(rows)
    ]
    return builders.table(spark, "fraud_verdicts", records)


def make_stump(tree_no, feature, threshold, left_value, right_value):
    return Tree(
        tree_no, [feature], [threshold], [True], [-1], [-2], [left_value, right_value]
    )


BY_AMOUNT = make_stump(1, "amount", 15.0, -1.0, 1.0)
BY_TYPE = make_stump(2, "type_TRANSFER", 0.5, -3.0, 5.0)


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def test_cost_optimal_threshold_increases_with_review_cost(scored):
    # In descending score order, the top 1, 3, 4 and 5 alerts catch fraud amounts of 50, 55, 155 and 155.
    assert_rows(
        metrics.cost_optimal_thresholds(scored, [1, 35, 50]),
        [
            (1.0, 0.3, 4, 3, 155.0, 151.0),
            (35.0, 0.9, 1, 1, 50.0, 15.0),
            (50.0, None, 0, 0, 0.0, 0.0),
        ],
    )


def test_verdicts_change_auc_metrics(scored, verdicts):
    result_df = metrics.auc_before_and_after_verdicts(
        scored, get_latest_decided_verdicts(verdicts)
    ).select("n", "frauds", "roc_auc", "pr_auc")
    assert_rows(
        result_df,
        [
            (5, 3, 4.5 / 6, (1 + 2 / 3 + 3 / 4) / 3),
            (6, 4, 7 / 8, (1 + 1 + 1 + 4 / 5) / 4),
        ],
    )


def test_label_delays_use_latest_decided_verdict(scored, verdicts):
    chargeback_row = ("chargeback", 2, 2, 0, 112.0, 182.4, 198.24, 200.0, 0.5, 0.5, 1.0)
    assert_rows(
        label_delays(scored, verdicts), [chargeback_row, (None, 1, 0, 1, *[None] * 7)]
    )


def test_finds_lowest_threshold_meeting_target_when_precision_is_non_monotonic(scored):
    result_df = metrics.thresholds_for_precision(
        metrics.operating_points(scored), [60, 70, 80, 101]
    )
    assert_rows(
        result_df,
        [
            (60, 0.1, 5, 3, 0.6, 1.0),
            (70, 0.3, 4, 3, 0.75, 1.0),
            (80, 0.9, 1, 1, 1.0, 1 / 3),
            (101, None, 0, 0, None, 0.0),
        ],
    )


def test_budget_curve_rounds_up_and_breaks_ties_by_id(scored):
    result_df = metrics.budget_curve(scored, 600).filter(
        col("per_mille").isin(1, 200, 201, 600)
    )
    top_1 = (1, 0.9, 1, 1.0, 1 / 3, 50.0)
    top_2 = (2, 0.8, 1, 0.5, 1 / 3, 50.0)
    top_3 = (3, 0.8, 2, 2 / 3, 2 / 3, 55.0)
    assert_rows(result_df, [(1, *top_1), (200, *top_1), (201, *top_2), (600, *top_3)])


def test_metrics_are_computed_per_segment(scored):
    assert_rows(
        metrics.segment_metrics(scored),
        [
            ("day", "0", 3, 1, 0.5, 0.5, 0.0, 0.0),
            ("day", "1", 2, 2, None, None, 1.0, 0.5),
            ("type", "PAYMENT", 2, 0, None, None, 0.0, 0.0),
            ("type", "TRANSFER", 3, 3, None, None, 1.0, 1 / 3),
        ],
    )


def test_reliability_curve_includes_empty_bins(scored):
    low_bin = (0, 2, 1, 0.2, 0.5, (0.49 + 0.01) / 2)
    high_bin = (2, 3, 2, 2.5 / 3, 2 / 3, (0.64 + 0.01 + 0.04) / 3)
    assert_rows(
        metrics.reliability_curve(scored, bands=3),
        [low_bin, (1, 0, 0, None, None, None), high_bin],
    )


def test_daily_summary_computes_threshold_per_day(scored):
    assert_rows(
        alerts.daily_summary(scored),
        [(0, 3, 0.4, 1, 1, 0.79), (1, 3, 2.3 / 3, 2, 1, 0.898)],
    )


def test_backtest_threshold_uses_only_prior_days(scored):
    assert_rows(alerts.threshold_backtest(scored), [(1, 0.79, 3, 2, 2, 2)])


def test_rule_and_model_flag_different_frauds(scored):
    assert_rows(
        alerts.rule_flag_overlap(scored, 0.8),
        [
            (False, False, 3, 0, 1, 0.0),
            (False, True, 2, 2, 0, 55.0),
            (True, False, 1, 1, 0, 100.0),
            (True, True, 1, 0, 0, 0.0),
        ],
    )


def test_time_to_flag_counts_fraud_after_first_alert(scored):
    assert_rows(alerts.time_to_flag(scored, 0.8), [("A", 3, 0, 25, 25, 1, 5.0)])
    assert_rows(alerts.time_to_flag(scored, 0.95), [("A", 3, 0, None, None, 0, 0.0)])


def test_receivers_are_ranked_by_alert_count_then_score(scored):
    expected = [
        ("Y", 4, 2, 2, 25.0, 0.8, 1),
        ("X", 2, 1, 1, 50.0, 0.9, 2),
        ("Z", 1, 1, 1, -4.0, 0.6, 3),
    ]
    assert_rows(alerts.receiver_ranking(scored, 0.6), expected)


def test_score_drift_smooths_bin_counts(spark):
    two_weeks_df = builders.scored(
        spark, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6], [0] * 6
    ).withColumn("step", col("step") * 42)
    assert_rows(
        drift.weekly_score_drift(two_weeks_df, bins=2), [(1, 2, 4, math.log(5) / 3)]
    )


def test_feature_profile_groups_by_label(matrix):
    assert_rows(
        drift.feature_profile(matrix)
        .filter("feature = 'amount' AND label != 'fraud'")
        .drop("feature"),
        [
            ("legit", 3, 1, 10.0, 20.0, 15.0, 5.0),
            ("unlabelled", 1, 0, -4.0, -4.0, -4.0, 0.0),
        ],
    )


def test_auc_is_computed_per_feature(matrix):
    result_df = drift.feature_auc(matrix).filter(
        "feature IN ('amount', 'type_PAYMENT', 'delta_bal')"
    )
    assert_rows(
        result_df,
        [
            ("amount", 5, 3, 4 / 6),
            ("type_PAYMENT", 6, 3, 0.0),
            ("delta_bal", 6, 3, 0.5),
        ],
    )


def test_hour_of_day_profile_aggregates_across_days(scored):
    assert_rows(
        patterns.hour_of_day_profile(scored).filter(
            "hour_of_day = 1 OR type_group = 'OTHER'"
        ),
        [
            (1, "PAYMENT", 2, 2, 0, 0.0, 30.0),
            (1, "TRANSFER", 1, 1, 1, 1.0, 50.0),
            (1, "ALL", 3, 3, 1, 1 / 3, 80.0),
            (6, "OTHER", 1, 0, 0, None, -4.0),
        ],
    )


def test_quality_checks_count_failures_per_day(scored):
    results = quality.daily_quality_metrics(scored).collect()
    failed_checks = (
        "unknown_type",
        "negative_amount",
        "null_isFraud",
        "null_isFlaggedFraud",
    )
    day_one_failures = [(1, name, 3, 1, 1 / 3) for name in failed_checks]
    null_day_failures = [
        (None, name, 1, 1, 1.0) for name in ("null_step", "null_amount")
    ]
    assert len(results) == 3 * 15
    assert_rows(
        [row for row in results if row.failed], day_one_failures + null_day_failures
    )


def test_hourly_velocity_excludes_hour_just_outside_window(scored):
    result_df = (
        velocity.hourly_velocity(scored).filter("account = 'A'").drop("side", "account")
    )
    assert_rows(
        result_df,
        [
            (0, 1, 1, 1, 100.0, 100.0),
            (25, 1, 1, 2, 150.0, 100.0),
            (30, 1, 2, 3, 155.0, 100.0),
        ],
    )
