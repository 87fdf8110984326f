"""Boosted-tree models, stored as a table with one row per tree and applied to Arrow batches.

A model with a hundred trees is too large for a single generated SQL expression, so each task evaluates the splits
with vectorized NumPy operations instead.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, size

from tillwatch.schema import FEATURES, HOURLY
from tillwatch.sources.tables import local_table

CURRENT = "current"

# The model is serialized to every task, so its size is checked before loading.
MAX_MODEL_LEAVES = 2_000_000

_TABLE_DDL = (
    "model_name string, tree_no int, split_feature array<string>, threshold array<double>, "
    "default_left array<boolean>, left_child array<int>, right_child array<int>, leaf_value array<double>, "
    "features array<string>, velocity string"
)

# A batch of payments, mapping each feature name to a float64 array with NaN for null.
Batch = dict[str, np.ndarray]


@dataclass(frozen=True)
class Tree:
    """A decision tree. All lists except ``leaf_value`` are indexed by internal node; child ``c < 0`` is leaf ``~c``."""

    tree_no: int
    split_feature: list[str]
    threshold: list[float]
    default_left: list[bool]
    left_child: list[int]
    right_child: list[int]
    leaf_value: list[float]

    def leaves(self, batch: Batch) -> np.ndarray:
        """Return the leaf index for each payment."""
        index_type = np.min_scalar_type(-len(self.leaf_value)).type
        leaves_by_node = {
            ~leaf: index_type(leaf) for leaf in range(len(self.leaf_value))
        }
        for node in reversed(self._nodes()):
            left, right = (leaves_by_node.pop(child) for child in self._children(node))
            values = batch[self.split_feature[node]]
            threshold = self.threshold[node]
            # Comparisons with NaN are false, so nulls follow the default branch.
            if self.default_left[node]:
                leaves_by_node[node] = left + (values > threshold) * (right - left)
            else:
                leaves_by_node[node] = right + (values <= threshold) * (left - right)
        return (
            leaves_by_node[0]
            if self.split_feature
            else np.zeros(len(next(iter(batch.values()))), int)
        )

    def values(self, batch: Batch) -> np.ndarray:
        """Return this tree's contribution to each payment's margin."""
        return np.take(self.leaf_value, self.leaves(batch))

    def credits(self) -> np.ndarray:
        """Return a leaf-by-feature contribution matrix, summing the change in node value at each split on the path.

        An internal node's value is the mean of its two children's values.
        """
        node_values = {~leaf: value for leaf, value in enumerate(self.leaf_value)}
        for node in reversed(self._nodes()):
            node_values[node] = (
                sum(node_values[child] for child in self._children(node)) / 2
            )
        contributions = {node_id: np.zeros(len(FEATURES)) for node_id in node_values}
        for node in self._nodes():
            for child in self._children(node):
                contributions[child] += contributions[node]
                contributions[child][FEATURES.index(self.split_feature[node])] += (
                    node_values[child] - node_values[node]
                )
        return np.stack([contributions[~leaf] for leaf in range(len(self.leaf_value))])

    def _children(self, node: int) -> tuple[int, int]:
        return self.left_child[node], self.right_child[node]

    def _nodes(self) -> list[int]:
        """Return the internal nodes in breadth-first order, parents before children."""
        nodes = [0] if self.split_feature else []
        for node in nodes:
            nodes.extend(child for child in self._children(node) if child >= 0)
        return nodes


@dataclass(frozen=True)
class TreeModel:
    """A boosted-tree ensemble and its training feature metadata. Leaf values sum to the log-odds of fraud."""

    trees: tuple[Tree, ...]
    features: tuple[str, ...] = FEATURES
    velocity: str = HOURLY

    @classmethod
    def load(cls, spark: SparkSession, path: str, name: str = CURRENT) -> "TreeModel":
        """Load a model from a table of trees, raising if it is not found. Missing feature metadata uses defaults."""
        trees_df = spark.read.parquet(path).filter(col("model_name") == name)
        n_leaves = trees_df.agg(F.sum(size("leaf_value"))).first()[0]
        if n_leaves is None:
            raise LookupError(f"{path} holds no model named {name!r}")
        if n_leaves > MAX_MODEL_LEAVES:
            raise ValueError(
                f"model {name!r} has {n_leaves} leaves; the limit is {MAX_MODEL_LEAVES}"
            )
        rows = sorted(
            (row.asDict() for row in trees_df.collect()), key=lambda row: row["tree_no"]
        )
        trees = tuple(
            Tree(*(row[field.name] for field in fields(Tree))) for row in rows
        )
        return cls(
            trees,
            tuple(rows[0].get("features", FEATURES)),
            rows[0].get("velocity", HOURLY),
        )

    @property
    def digest(self) -> str:
        """The SHA-256 hash that identifies this model."""
        return hashlib.sha256(repr(self).encode()).hexdigest()

    def save(self, spark: SparkSession, path: str, name: str = CURRENT) -> None:
        """Save this model as a table of trees, overwriting any existing table at ``path``."""
        rows = [
            (name, *vars(tree).values(), self.features, self.velocity)
            for tree in self.trees
        ]
        local_table(spark, rows, _TABLE_DDL).coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the fraud probability to a feature matrix as ``score``."""
        return features_df.withColumn("score", self.probability())

    def probability(self) -> Column:
        """Return a column with the predicted fraud probability."""

        def predict_margin(batch: Batch) -> pa.Array:
            return pa.array(sum(tree.values(batch) for tree in self.trees))

        return 1 / (
            1 + exp(-_map_feature_batches(self.features, predict_margin, "double"))
        )

    def margins_by_tree(self) -> Column:
        """Return an array column with the cumulative margin after each tree."""
        return _map_feature_batches_to_arrays(
            self.features,
            lambda batch: np.cumsum([tree.values(batch) for tree in self.trees], 0).T,
        )

    def contributions(self) -> Column:
        """Return an array column of feature contributions. Together with the root values, they sum to the margin."""
        tree_contribs = [(tree, tree.credits()) for tree in self.trees]
        return _map_feature_batches_to_arrays(
            self.features,
            lambda batch: sum(
                contribs[tree.leaves(batch)] for tree, contribs in tree_contribs
            ),
        )


def _map_feature_batches(
    features: Sequence[str], batch_fn: Callable[[Batch], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to the feature columns as a UDF, calling it once per Arrow batch."""

    def apply_trees(*columns: pa.Array) -> pa.Array:
        feature_arrays = (
            column.cast(pa.float64()).to_numpy(zero_copy_only=False)
            for column in columns
        )
        return batch_fn(dict(zip(features, feature_arrays, strict=True)))

    return arrow_udf(apply_trees, return_type)(*features)


def _map_feature_batches_to_arrays(
    features: Sequence[str], batch_fn: Callable[[Batch], np.ndarray]
) -> Column:
    """Build an array column from ``batch_fn``, which must return a matrix with one row per payment."""

    def compute_list_array(batch: Batch) -> pa.Array:
        matrix = batch_fn(batch)
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
        )

    return _map_feature_batches(features, compute_list_array, "array<double>")
