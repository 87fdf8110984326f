"""Tests that isotonic and sigmoid calibration find the optimal fit and round-trip through save and load."""

import random

import numpy as np
import pytest

from tests import brute_force, builders
from tests.helpers import assert_rows
from tillwatch.models.calibration import SCORE_CLIP, IsotonicMap, SigmoidMap
from tillwatch.plans.calibrate import calibrate_isotonic, calibrate_sigmoid
from tillwatch.queries import evaluation


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(0)
    scores = [rng.choice([0.5, rng.randrange(2, 26) / 25]) for _ in range(400)]
    return scores, [int(rng.random() < 0.8 * score**2) for score in scores]


def test_isotonic_map_matches_brute_force_and_uses_step_interpolation(
    spark, sample, tmp_path
):
    scores, labels = sample
    expected = brute_force.isotonic_fit(scores, labels)
    scored = builders.scored(
        spark, [*scores, 0.0, 0.79, None], [*labels, None, None, 1]
    ).repartition(5)
    actual = (
        calibrate_isotonic(scored, str(tmp_path))
        .select("score", "calibrated")
        .distinct()
    )
    assert_rows(
        actual,
        [
            *expected.items(),
            (0.0, expected[0.08]),
            (0.79, expected[0.76]),
            (None, None),
        ],
    )
    assert_rows(
        IsotonicMap.load(spark, str(tmp_path)).apply(actual.select("score")),
        actual.collect(),
    )


def test_sigmoid_map_has_zero_log_likelihood_gradient(spark, sample, tmp_path):
    actual = calibrate_sigmoid(builders.scored(spark, *sample), str(tmp_path)).first()
    scores, labels = map(np.array, sample)
    clipped = scores.clip(SCORE_CLIP, 1 - SCORE_CLIP)
    logits = np.log(clipped / (1 - clipped))
    residual = labels - 1 / (1 + np.exp(-(actual.slope * logits + actual.intercept)))

    assert (actual.train_n, actual.valid_n) == (360, 40)
    assert [residual[:360].sum(), (residual * logits)[:360].sum()] == pytest.approx(
        [0, 0], abs=1e-8
    )
    assert actual.brier_before == pytest.approx(((labels - scores)[360:] ** 2).mean())
    assert actual.brier_after == pytest.approx((residual[360:] ** 2).mean())
    assert SigmoidMap.load(spark, str(tmp_path)) == SigmoidMap(
        actual.slope, actual.intercept
    )


@pytest.mark.parametrize(
    ("scores", "labels"),
    [
        ([0.1, 0.9], [0, 0]),
        ([0.1, 0.9], [0, 1]),
        ([0.1, 0.5, 0.5, 0.9], [1, 1, 0, 0]),
        ([0.5, 0.5], [0, 1]),
    ],
    ids=["one class", "separated", "separated but for a tie", "one score"],
)
def test_sigmoid_map_is_unfitted_without_unique_optimum(spark, scores, labels):
    assert SigmoidMap.fit(builders.scored(spark, scores, labels)) == SigmoidMap()


def test_sigmoid_calibration_improves_brier_score_on_sample_data(spark, large_tables):
    actual = evaluation.sigmoid_calibration(spark, large_tables).first()
    assert actual.brier_after < actual.brier_before


def test_calibration_handles_empty_tables(spark, empty_tables):
    assert evaluation.isotonic_calibration(spark, empty_tables).isEmpty()
    assert evaluation.sigmoid_calibration(spark, empty_tables).collect() == [
        (0, 0, None, None, None, None)
    ]
