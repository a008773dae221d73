"""Tree structures of fitted Spark ML ensembles, used to explain, truncate and combine them."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from patronage.functions.sql import literal

# Maps each feature index on the path to a leaf to the interval (low, high] that reaches that leaf.
FeatureBounds = dict[int, tuple[float, float]]
_NODE_TABLE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class Split(NamedTuple):
    """An internal node. A leaf is a plain float: its contribution to the model's output."""

    feature: int
    threshold: float
    at_most: Split | float
    above: Split | float


def read_trees(
    spark: SparkSession, path: str, weights: Sequence[float]
) -> list[Split | float]:
    """Read the trees from a saved ensemble's node table, scaling each tree's leaf values by its weight."""
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{path}/data").collect()
    }

    def build_subtree(tree_id: int, node_id: int) -> Split | float:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weights[tree_id] * node.prediction
        (threshold,) = node.split.leftCategoriesOrThreshold
        return Split(
            node.split.featureIndex,
            threshold,
            build_subtree(tree_id, node.leftChild),
            build_subtree(tree_id, node.rightChild),
        )

    return [build_subtree(tree_id, 0) for tree_id in range(len(weights))]


def _flatten_nodes(node: Split | float, node_id: int = 0) -> list[tuple]:
    if not isinstance(node, Split):
        return [
            (node_id, node, 0.0, [1.0, node, node**2], 1, -1.0, -1, -1, (-1, [], -1))
        ]
    left = _flatten_nodes(node.at_most, node_id + 1)
    right = _flatten_nodes(node.above, node_id + 1 + len(left))
    split = (node.feature, [node.threshold], -1)
    return [
        (node_id, 0.0, 0.0, [1.0, 0.0, 0.0], 1, 0.0, left[0][0], right[0][0], split),
        *left,
        *right,
    ]


def write_trees(
    spark: SparkSession,
    path: str,
    kind: str,
    roots: Sequence[Split | float],
    num_features: int,
    params: dict,
) -> None:
    """Save unit-weight trees as a Spark ML ensemble of class ``kind``. For scoring only: nodes have no training statistics."""

    def build_metadata(class_name: str, **extra_fields) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": f"trees_{uuid.uuid4().hex}",
                "paramMap": {},
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    def create_writer(rows: list[tuple], schema: str):
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write

    tree_rows = [
        (tree_id, build_metadata("regression.DecisionTreeRegressionModel"), 1.0)
        for tree_id in range(len(roots))
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in _flatten_nodes(root)
    ]
    model_metadata = build_metadata(
        kind, paramMap=params, numFeatures=num_features, numTrees=len(roots)
    )
    create_writer([(model_metadata,)], "value string").text(f"{path}/metadata")
    create_writer(tree_rows, "treeID int, metadata string, weights double").parquet(
        f"{path}/treesMetadata"
    )
    create_writer(node_rows, _NODE_TABLE_SCHEMA).parquet(f"{path}/data")


def leaves(
    node: Split | float, box: FeatureBounds | None = None
) -> Iterator[tuple[FeatureBounds, float]]:
    """Yield the feature bounds and value of every leaf in a tree."""
    box = box or {}
    if not isinstance(node, Split):
        yield box, node
        return
    low, high = box.get(node.feature, (-math.inf, math.inf))
    yield from leaves(
        node.at_most, box | {node.feature: (low, min(high, node.threshold))}
    )
    yield from leaves(
        node.above, box | {node.feature: (max(low, node.threshold), high)}
    )


def scale_tree(node: Sequence | float, factor: float) -> Split | float:
    """Multiply a tree's leaf values by ``factor``. The tree may be given as nested lists."""
    if not isinstance(node, Sequence):
        return factor * node
    feature, threshold, left, right = node
    return Split(
        feature, threshold, scale_tree(left, factor), scale_tree(right, factor)
    )


def tree_to_sql(node: Split | float, features: Sequence[str]) -> str:
    """Return a SQL expression that computes a tree's output."""
    if not isinstance(node, Split):
        return literal(node)
    condition = f"{features[node.feature]} <= {literal(node.threshold)}"
    return f"if({condition}, {tree_to_sql(node.at_most, features)}, {tree_to_sql(node.above, features)})"


def evaluate_tree(node: Split | float, columns: np.ndarray) -> np.ndarray | float:
    """Compute a tree's outputs; ``columns`` has one array row per feature."""
    if not isinstance(node, Split):
        return node
    goes_left = columns[node.feature] <= node.threshold
    return np.where(
        goes_left,
        evaluate_tree(node.at_most, columns),
        evaluate_tree(node.above, columns),
    )


def _leaf_values(node: Split | float) -> list[float]:
    return (
        _leaf_values(node.at_most) + _leaf_values(node.above)
        if isinstance(node, Split)
        else [node]
    )


def _find_leaf_indices(
    node: Split | float, numbers: Iterator[np.integer], goes_left: Callable
) -> np.ndarray | np.integer:
    """Return each row's leaf index, assigning the ascending ``numbers`` to the leaves from left to right."""
    if not isinstance(node, Split):
        return next(numbers)
    left = _find_leaf_indices(node.at_most, numbers, goes_left)
    right = _find_leaf_indices(node.above, numbers, goes_left)
    return right - goes_left(node.feature, node.threshold) * (right - left)


def sum_tree_outputs(
    roots: Sequence[Split | float],
    columns: Sequence[np.ndarray],
    initial: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Add the trees' outputs to ``initial`` in tree order; ``columns`` has one array per feature.

    Split conditions shared by several trees are evaluated once, and leaves are located with small-integer arithmetic.
    """

    @cache
    def goes_left(feature: int, threshold: float) -> np.ndarray:
        return (columns[feature] <= threshold).view(np.uint8)

    total = initial + np.zeros(len(columns[0]))
    for root in roots:
        values = np.array(_leaf_values(root), float)
        leaf_indices = np.arange(len(values), dtype=np.min_scalar_type(len(values)))
        total += values.take(
            _find_leaf_indices(root, iter(leaf_indices), goes_left), mode="clip"
        )
    return total
