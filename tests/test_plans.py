"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.helpers import get_physical_plan
from tillwatch.queries import catalogue

ROW_LEVEL_QUERIES = (
    "build_feature_matrix",
    "account_hourly_velocity",
    "point_in_time_velocity",
    "repeated_payments",
    "balance_breaks",
    "renewal_cadence",
    "micro_payment_bursts",
    "transfer_cash_out_pairs",
    "daily_review_queue",
    "time_to_flag",
)


@pytest.fixture
def plan(spark, medium_tables):
    return lambda name: get_physical_plan(catalogue()[name](spark, medium_tables))


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES)
def test_row_level_queries_avoid_single_partition_nested_loops_and_python_udfs(
    plan, name
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python", plan(name)
    )


def test_velocity_features_require_no_join(plan):
    assert "Join" not in plan("build_feature_matrix")


def test_top_scores_prunes_columns_and_avoids_global_sort(plan):
    plan_text = plan("top_scores")
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text
    assert (
        "ReadSchema: struct<txn_id:bigint,step:int,amount:double,score:double>"
        in plan_text
    )


def test_alert_threshold_is_pushed_down_to_scan(plan):
    assert "GreaterThanOrEqual(score," in plan("alert_list")


def test_roc_curve_uses_lag_but_pr_curve_does_not(plan):
    assert "lag(" in plan("roc_curve_points") and "lag(" not in plan("pr_curve_points")


def test_model_scoring_uses_single_vectorized_udf(plan):
    assert re.findall(r"\(\d+\) (\w+Python)", plan("score_with_user_model")) == [
        "ArrowEvalPython"
    ]
