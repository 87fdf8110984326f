"""Tests for model scoring, training, persistence and registration."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force, builders
from tests.helpers import assert_rows
from tillwatch.models import external, trees
from tillwatch.models.loading import load_model
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.trees import Tree, TreeModel
from tillwatch.operators.features import feature_matrix, to_silver
from tillwatch.schema import FEATURES
from tillwatch.sources.scratch import stage
from tillwatch.sources.tables import local_table

CONSTANT_MODEL = TreeModel((Tree(1, [], [], [], [], [], [0.0]),))


def make_feature_matrix(spark, records):
    return stage(feature_matrix(to_silver(builders.table(spark, "payments", records))))


@pytest.fixture(scope="module")
def awkward_matrix(spark):
    return make_feature_matrix(spark, builders.make_edge_case_payments(300))


@pytest.fixture(scope="module")
def learnable_matrix(spark):
    return make_feature_matrix(spark, builders.make_learnable_payments(3000))


def test_scores_match_brute_force_tree_traversal(model, awkward_matrix):
    for row in model.score(awkward_matrix).collect():
        margin = sum(
            brute_force.predict_tree(tree, row.asDict()) for tree in model.trees
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-12)


@pytest.mark.parametrize("leaves", [2, 128, 129, 255, 300])
def test_all_leaves_of_deep_tree_are_reachable(leaves):
    internal_nodes = range(leaves - 1)
    tree = Tree(
        tree_no=1,
        split_feature=["step" for _ in internal_nodes],
        threshold=[float(node) for node in internal_nodes],
        default_left=[node == leaves - 2 for node in internal_nodes],
        left_child=[~node for node in internal_nodes],
        right_child=[*internal_nodes[1:], -leaves],
        leaf_value=[float(leaf) for leaf in range(leaves)],
    )
    assert tree.values({"step": np.array([*range(leaves), np.nan])}).tolist() == [
        *range(leaves),
        leaves - 2,
    ]


def test_contributions_sum_to_margin_up_to_constant_bias(model, awkward_matrix):
    rows = awkward_matrix.select(
        model.margins_by_tree(), model.contributions()
    ).collect()
    assert (
        np.ptp([margins[-1] - sum(contributions) for margins, contributions in rows])
        < 1e-9
    )


def test_save_overwrites_existing_model_and_round_trips(spark, model, tmp_path):
    CONSTANT_MODEL.save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert TreeModel.load(spark, str(tmp_path)) == model


def test_load_rejects_missing_or_oversized_model(spark, saved_models, monkeypatch):
    with pytest.raises(LookupError, match="no model named"):
        TreeModel.load(spark, str(saved_models), "retired")
    monkeypatch.setattr(trees, "MAX_MODEL_LEAVES", 10)
    with pytest.raises(ValueError, match="limit"):
        TreeModel.load(spark, str(saved_models))


def make_noisy_rows(spark, num_rows):
    """Build a DataFrame with two features, the first sometimes null, and a noisy label that depends on both."""
    rng = np.random.default_rng(0)
    x_values, y_values = rng.integers(0, 40, (2, num_rows)).tolist()
    rows = [
        (
            i,
            i % 100,
            None if x < 4 else float(x),
            float(y),
            int(rng.random() < (0.7 if x < 4 else (x + y / 4) / 60)),
        )
        for i, (x, y) in enumerate(zip(x_values, y_values))
    ]
    return stage(
        local_table(
            spark,
            rows,
            "txn_id bigint, step int, one double, other double, isFraud int",
        )
    )


def test_external_model_receives_only_features_and_preserves_input_columns(
    spark, awkward_matrix, tmp_path
):
    class Classifier:
        def predict_proba(self, features):
            if tuple(features.columns) != FEATURES:
                raise ValueError("unexpected columns")
            missing = features["amount"].isna().to_numpy(float)
            return np.column_stack([1 - missing, missing])

    path = str(tmp_path / "model.pkl")
    external.save_model_object(spark, Classifier(), path)
    expected = [(*row, float(row.amount is None)) for row in awkward_matrix.collect()]
    assert_rows(load_model(spark, path).score(awkward_matrix), expected)


def test_oversized_external_model_is_not_broadcast(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "model.pkl")
    external.save_model_object(spark, external.AmountBaseline(), path)
    monkeypatch.setattr(external, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="limit"):
        load_model(spark, path)


def test_interrupted_promotion_keeps_previous_model_active(spark, model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.add(CONSTANT_MODEL, "current")
    registry.record([], activate=registry.add(model, "challenger"))
    max(tmp_path.glob("entries/_commits/*/_SUCCESS")).unlink()
    assert registry.entries().filter("active").count() == 1
    assert load_model(spark, str(tmp_path)) == CONSTANT_MODEL
