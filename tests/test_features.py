"""Tests for row-level and velocity features against hand-computed values and brute-force references."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force, builders
from tests.helpers import assert_rows
from tillwatch.operators import velocity
from tillwatch.operators.arrival_velocity import with_arrival_velocity
from tillwatch.operators.velocity import ledger_hourly_totals
from tillwatch.operators.features import feature_matrix, to_silver
from tillwatch.schema import FEATURES, VELOCITY_FEATURES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@pytest.fixture(scope="module", params=["awkward", "extreme steps", "all copies"])
def ledger(request):
    if request.param == "all copies":
        return [{"txn_id": txn_id, **builders.DEFAULT_PAYMENT} for txn_id in range(300)]
    if request.param == "extreme steps":
        return builders.make_edge_case_payments(
            300, steps=(None, INT_MIN, INT_MIN + 24, 0, INT_MAX - 168, INT_MAX)
        )
    return builders.make_edge_case_payments(600)


def collect_features(spark, *overrides):
    return sorted(
        feature_matrix(to_silver(builders.payments(spark, *overrides))).collect()
    )


def test_feature_matrix_columns_are_in_model_order(spark):
    assert feature_matrix(to_silver(builders.payments(spark, {}))).columns == [
        "txn_id",
        *FEATURES,
        "isFraud",
    ]
    assert len(FEATURES) == 29


def test_type_flags_are_null_for_missing_type_and_zero_for_unknown_type(spark):
    rows = collect_features(
        spark, {"type": "TRANSFER"}, {"type": "transfer"}, {"type": None}
    )
    flags = [
        [row[name] for name in FEATURES if name.startswith("type_")] for row in rows
    ]
    assert flags == [[0, 1, 0, 0, 0], [0] * 5, [None] * 5]


def test_undefined_ratios_and_logarithms_are_null(spark):
    undefined, defined = collect_features(
        spark, {"amount": -1.0, "oldbalanceOrg": -1.0}, {"oldbalanceOrg": 4.0}
    )
    assert (undefined.log_amount, undefined.amt_over_old_org) == (None, None)
    assert (defined.log_amount, defined.amt_over_old_org) == (
        pytest.approx(math.log(11)),
        2.0,
    )


def test_amount_is_compared_with_signed_balance_change(spark):
    rows = collect_features(
        spark,
        {"newbalanceOrig": 111.0},
        {"newbalanceOrig": 111.01},
        {"newbalanceOrig": 90.0},
    )
    assert [row.amount_close_to_delta_orig for row in rows] == [1, 0, 0]


def test_weekend_flag_respects_step_sign(spark):
    rows = collect_features(
        spark, *({"step": step} for step in (4, 5, 13, 14, -1, None))
    )
    assert [row.is_weekend for row in rows] == [0, 1, 1, 0, 0, None]


def test_one_day_window_includes_both_bounds_and_entire_current_hour(spark):
    rows = collect_features(
        spark, *({"step": step} for step in (1, 25, 26, 26, None, None))
    )
    assert [row.tx_count_orig_1d for row in rows] == [1, 2, 3, 3, 2, 2]


def test_full_ledger_velocity_matches_brute_force(spark, ledger):
    actual = velocity.with_velocity(builders.table(spark, "payments", ledger))
    assert_rows(
        actual.select("txn_id", *VELOCITY_FEATURES),
        [brute_force.velocity(row, ledger) for row in ledger],
    )


def test_subset_velocity_uses_full_ledger(spark, ledger):
    subset = ledger[::7]
    actual = velocity.with_ledger_velocity(
        *(builders.table(spark, "payments", rows) for rows in (subset, ledger))
    )
    assert_rows(
        actual.select("txn_id", *VELOCITY_FEATURES),
        [brute_force.velocity(row, ledger) for row in subset],
    )


def test_point_in_time_velocity_excludes_later_payments_in_same_hour(spark, ledger):
    def compute_expected(row):
        return brute_force.velocity(
            row,
            ledger,
            lambda txn: txn["step"] != row["step"] or txn["txn_id"] <= row["txn_id"],
        )

    actual = velocity.point_in_time_velocity(builders.table(spark, "payments", ledger))
    assert_rows(actual.drop("step"), map(compute_expected, ledger))


def test_arrival_velocity_includes_history_and_excludes_later_arrivals(spark, ledger):
    rng = random.Random(0)
    history = ledger[:100]
    arrivals = [
        {
            **row,
            "delivery_id": delivery_id,
            "received_at": builders.timestamp_at_hour(
                rng.choice([0, rng.randrange(30)])
            ),
        }
        for delivery_id, row in enumerate(ledger[100:])
    ]
    arrivals.sort(key=lambda row: (row["received_at"], row["delivery_id"]))
    actual = with_arrival_velocity(
        builders.table(spark, "payment_feed", arrivals).orderBy(F.hash("txn_id")),
        ledger_hourly_totals(builders.table(spark, "payments", history)),
    )
    expected = [
        brute_force.velocity(row, history + arrivals[:position])
        for position, row in enumerate(arrivals, 1)
    ]
    assert_rows(actual.select("txn_id", *VELOCITY_FEATURES), expected)
