"""Balanced sampling of one shard of documents with the cube method (Deville and Tillé, 2004).

The inclusion probabilities form a point in the unit cube. The flight phase is a random walk that preserves the
expected token count, the expected document count and the expectation of each probability. Each step ends on a
face of the cube, fixing one more probability at 0 or 1. The landing phase rounds the few remaining fractional
probabilities.
"""

from __future__ import annotations

import itertools

import numpy as np

from patronage.llm.arrays import splitmix64

MAX_LANDING_DOCUMENTS = 10
_BOUNDARY_TOLERANCE = 1e-12


def fractional_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of the probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def _null_space_directions(sizes: np.ndarray) -> np.ndarray:
    """For each row of three sizes, return a direction orthogonal to both that row and (1, 1, 1)."""
    directions = np.cross(np.ones(3), sizes)
    directions[~directions.any(axis=1)] = 1, -1, 0
    return directions


def _max_step_sizes(probs: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step each row can take along its direction without leaving the unit cube."""
    slack = np.where(directions > 0, 1 - probs, probs)
    return np.divide(
        slack,
        np.abs(directions),
        out=np.full_like(slack, np.inf),
        where=directions != 0,
    ).min(axis=1)


def _halving_indices(sizes: np.ndarray) -> np.ndarray:
    """Given descending sizes, return the indices of the smallest that are at least 1/2, 1/4, ... of the first."""
    thresholds = np.outer(sizes[:1], 0.5 ** np.arange(1, MAX_LANDING_DOCUMENTS - 1))
    return np.unique(np.searchsorted(-sizes, -thresholds, side="right") - 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the probabilities with all but at most :data:`MAX_LANDING_DOCUMENTS` fixed at 0 or 1.

    ``sizes`` must be in descending order, and ``seeds`` determine the random steps. Disjoint triples are updated
    together: two large documents exchange expected tokens while a small one balances the document count. The longest
    documents are the hardest to resolve, so documents of successively halved sizes are reserved for the landing
    phase, which can use them to offset the rounding error of any two.
    """
    probs, fractional = probs.copy(), fractional_indices(probs)
    reserved = fractional[_halving_indices(sizes[fractional])]
    for step in itertools.count():
        fractional = np.setdiff1d(
            fractional_indices(probs), reserved, assume_unique=True
        )
        n_triples = min(
            len(fractional) // 3,
            len(fractional) + len(reserved) - MAX_LANDING_DOCUMENTS,
        )
        if n_triples <= 0:
            return probs
        triples = np.column_stack(
            [fractional[: 2 * n_triples].reshape(n_triples, 2), fractional[-n_triples:]]
        )
        before = probs[triples]
        directions = _null_space_directions(sizes[triples])
        max_forward = _max_step_sizes(before, directions)
        max_backward = _max_step_sizes(before, -directions)
        is_forward = splitmix64(seeds[triples[:, 0]], step) / 2**64 < max_backward / (
            max_forward + max_backward
        )
        after = (
            before
            + np.where(is_forward, max_forward, -max_backward)[:, None] * directions
        )
        probs[triples] = np.where(
            np.abs(after - after.round()) < _BOUNDARY_TOLERANCE,
            np.abs(after.round()),
            after,
        )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the fractional probabilities to minimize the token count error, breaking ties by document count error."""
    fractional = fractional_indices(probs)
    rounded = probs.copy()
    vertices = (
        np.arange(2 ** len(fractional))[:, None] >> np.arange(len(fractional)) & 1
    )
    errors = vertices - probs[fractional]
    rounded[fractional] = vertices[
        np.lexsort(
            (np.abs(errors.sum(axis=1)), np.abs(errors @ sizes[fractional]).round(6))
        )[0]
    ]
    return rounded
