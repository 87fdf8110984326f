"""Tests for ranking metrics, review budgets and alert summaries."""

import random

import pytest
from pyspark.sql.functions import col

from tests import brute_force, builders
from tests.helpers import assert_rows
from tillwatch.operators import alerts, metrics, review


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(0)
    scores = [
        rng.choice([0.0, 0.3, 1.0, rng.random(), rng.random()]) for _ in range(994)
    ]
    return scores, [int(rng.random() < score / 2) for score in scores]


def test_auc_metrics_match_brute_force_and_skip_invalid_rows(spark, sample):
    scores, labels = sample
    result_df = metrics.compute_auc_metrics(
        builders.scored(spark, [*scores, None, 0.7, 0.7], [*labels, 1, None, 2])
    )
    assert_rows(
        result_df,
        [
            (
                994,
                sum(labels),
                brute_force.roc_auc(*sample),
                brute_force.average_precision(*sample),
            )
        ],
    )


def test_metrics_are_invariant_under_increasing_score_transform(spark, sample):
    scored_df = builders.scored(spark, *sample)
    rescaled_df = scored_df.withColumn("score", col("score") ** 3 - 5)
    assert_rows(
        metrics.compute_summary_metrics(rescaled_df),
        metrics.compute_summary_metrics(scored_df).collect(),
    )


def test_negated_scores_give_complement_of_roc_auc(spark, sample):
    scores, labels = sample
    result = metrics.compute_auc_metrics(
        builders.scored(spark, [-score for score in scores], labels)
    ).first()
    assert result.roc_auc == pytest.approx(1 - brute_force.roc_auc(*sample))


@pytest.mark.parametrize(
    ("scores", "labels", "expected"),
    [
        ([0.4] * 4, [1, 0, 0, 0], (0.5, 0.25)),
        ([0.9, 0.8, 0.1], [1, 1, 0], (1.0, 1.0)),
        ([0.9, 0.1], [0, 0], (None, None)),
        ([0.9, 0.1], [1, 1], (None, None)),
    ],
)
def test_auc_metrics_on_degenerate_inputs(spark, scores, labels, expected):
    assert_rows(
        metrics.compute_auc_metrics(builders.scored(spark, scores, labels)).select(
            "roc_auc", "pr_auc"
        ),
        [expected],
    )


def test_downsampled_curves_keep_endpoints_and_stay_within_tolerance(spark, sample):
    points_df = metrics.operating_points(builders.scored(spark, *sample))
    exact, downsampled = (
        metrics.roc_and_pr_curves(df)
        .toPandas()
        .set_index("flagged")
        .sort_index()[["fpr", "recall"]]
        for df in (points_df, metrics.downsample_curve(points_df, 20))
    )
    assert len(downsampled) <= 41 and (downsampled.index[0], downsampled.index[-1]) == (
        exact.index[0],
        exact.index[-1],
    )
    assert (
        exact - downsampled.reindex(exact.index, method="ffill")
    ).max().max() < 1 / 20


@pytest.mark.parametrize(
    ("rounding", "sizes"), [("ceil", (1, 5, 10)), ("floor", (1, 4, 9))]
)
def test_budget_metrics_apply_rounding_mode_and_break_ties_by_id(
    spark, rounding, sizes
):
    scored_df = builders.scored(spark, [0.5] * 994, [1] + [0] * 992 + [1])
    expected = [value for size in sizes for value in (1 / size, 0.5)]
    assert_rows(
        metrics.compute_budget_metrics(scored_df, rounding=rounding), [expected]
    )


def test_review_rate_uses_exact_arithmetic(spark):
    assert (
        review.top_fraction(
            builders.scored(spark, [0.5] * 100, [0] * 100), 0.07
        ).count()
        == 7
    )


def test_rejects_out_of_range_review_rate(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        review.top_fraction(builders.scored(spark, [0.5], [0]), 5)


def test_summary_accepts_zero_threshold(spark):
    scored_df = builders.scored(spark, [0.0, 0.5, None], [None, 1, 1])
    assert_rows(alerts.summary(scored_df, threshold=0), [(3, 0.25, 2, 2, 0.0)])


def test_alerts_include_all_ties_at_percentile_threshold(spark):
    scored_df = builders.scored(spark, [0.1] * 150 + [0.7] * 50, [0] * 200)
    assert alerts.summary(scored_df).select("alerts", "threshold").first() == (50, 0.7)
