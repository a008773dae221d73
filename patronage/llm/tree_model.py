"""A tree-structured conditional random field with binary node states and exact sum-product inference.

A node's potential for being content is linear in its features. An edge adds a weight when the parent and
child labels differ, with one weight per direction and child kind. Trees are processed in batches,
one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from patronage.llm.descent import minimize_adam, sigmoid

# Prior weights for "only the parent is content" and "only the child is content", for elements and for text nodes.
EDGE_PRIORS = np.array([[-0.5, -0.5], [-2.0, -2.0]])


@dataclass(frozen=True)
class Forest:
    """The nodes of a batch of trees. ``kinds`` selects each node's edge weights; roots have depth 0."""

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    features: np.ndarray

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each node is content, and the joint probability that it and its parent are.

        ``weights`` holds one weight per feature, followed by the flattened edge weights.
        """
        only_parent, only_child = (
            weights[-EDGE_PRIORS.size :].reshape(EDGE_PRIORS.shape)[self.kinds].T
        )
        logits = self.features @ weights[: -EDGE_PRIORS.size]
        for level in reversed(self._levels):
            msgs = np.logaddexp(only_parent[level], logits[level]) - np.logaddexp(
                0, logits[level] + only_child[level]
            )
            np.add.at(logits, self.parents[level], msgs)
        p_content = sigmoid(logits)
        p_joint = np.zeros_like(logits)
        for level in self._levels:
            p_parent = p_content[self.parents[level]]
            p_joint[level] = p_parent * sigmoid(logits[level] - only_parent[level])
            p_content[level] = p_joint[level] + (1 - p_parent) * sigmoid(
                logits[level] + only_child[level]
            )
        return p_content, p_joint

    def statistics(self, p_content: np.ndarray, p_joint: np.ndarray) -> np.ndarray:
        """Return the sufficient statistic for each weight, summed over all nodes, given labels or marginals."""
        edge_masks = (self.kinds == np.arange(len(EDGE_PRIORS))[:, None]) & (
            self.depths > 0
        )
        disagreements = np.column_stack(
            [p_content[self.parents] - p_joint, p_content - p_joint]
        )
        return np.concatenate(
            [p_content @ self.features, (edge_masks @ disagreements).ravel()]
        )


def fit_weights(
    trees: Forest, labels: np.ndarray, prior: np.ndarray, precision: float
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior with mean ``prior`` and the given per-node ``precision``."""
    observed = trees.statistics(labels, labels * labels[trees.parents])

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (trees.statistics(*trees.marginals(weights)) - observed) / len(
            labels
        ) + precision * (weights - prior)

    return minimize_adam(gradient, prior, steps=120)
