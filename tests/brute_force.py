"""Brute-force reference implementations of the operators, written directly from their definitions."""

from collections.abc import Callable, Sequence
from statistics import fmean

import numpy as np

from tests.builders import Record
from tillwatch.models.trees import Tree


def velocity(
    payment: Record,
    payments: Sequence[Record],
    is_visible: Callable[[Record], bool] = lambda _: True,
) -> tuple:
    """Return a payment's id and eight velocity features, computed over the payments that satisfy ``is_visible``."""

    def is_in_window(other: Record, lookback_hours: int) -> bool:
        if payment["step"] is None or other["step"] is None:
            return payment["step"] is other["step"]
        return 0 <= payment["step"] - other["step"] <= lookback_hours

    features = []
    for account_col in ("nameOrig", "nameDest"):
        history = [
            other
            for other in payments
            if other[account_col] == payment[account_col] and is_visible(other)
        ]
        day, week, month = (
            [other["amount"] for other in history if is_in_window(other, hours)]
            for hours in (24, 168, 720)
        )
        week_amounts = [amount for amount in week if amount is not None]
        month_max = max(
            (amount for amount in month if amount is not None), default=None
        )
        features += [
            len(day),
            len(week),
            sum(week_amounts) if week_amounts else None,
            month_max,
        ]
    return payment["txn_id"], *features


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, counting ties as half."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    negatives = scores[labels == 0]
    return fmean(
        (score > negatives).mean() + (score == negatives).mean() / 2
        for score in scores[labels == 1]
    )


def average_precision(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the mean precision, using each fraud's score as an inclusive threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    return fmean(labels[scores >= score].mean() for score in scores[labels == 1])


def isotonic_fit(scores: Sequence[float], labels: Sequence[int]) -> dict[float, float]:
    """Fit a least-squares isotonic regression using the max-min formula."""
    levels = sorted(set(scores))

    def fraud_rate(low: float, high: float) -> float:
        return fmean(
            label for score, label in zip(scores, labels) if low <= score <= high
        )

    return {
        level: max(
            min(fraud_rate(low, high) for high in levels if high >= level)
            for low in levels
            if low <= level
        )
        for level in levels
    }


def predict_tree(tree: Tree, features: Record) -> float:
    """Traverse the tree from the root and return the leaf value."""
    node = 0 if tree.split_feature else -1
    while node >= 0:
        value = features[tree.split_feature[node]]
        goes_left = (
            tree.default_left[node] if value is None else value <= tree.threshold[node]
        )
        node = tree.left_child[node] if goes_left else tree.right_child[node]
    return tree.leaf_value[-node - 1]
