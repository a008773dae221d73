"""Newton's method for models with a few parameters and any number of rows.

Every evaluation is one Spark pass: each task sums the terms for its rows, and only those partial
sums, a few numbers per task, are collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.operators.splits import SEED

# Returns the objective value, gradient and Hessian at a point.
DerivativesFunction = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]
# Returns a vector of terms summed over a batch, which is passed as an array of shape (columns, rows).
TermsFunction = Callable[[np.ndarray], np.ndarray]
# Averages the terms of a TermsFunction over all rows.
RowMeanFunction = Callable[[TermsFunction], np.ndarray]

_WARM_START_ROWS = 5_000


class Solution(NamedTuple):
    """The best point found, and whether the solver converged within the pass limit."""

    point: np.ndarray
    converged: bool


def minimise(
    derivatives: DerivativesFunction,
    start: np.ndarray,
    longest_step: float = np.inf,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> Solution:
    """Minimise a smooth objective, stopping when a step's predicted decrease is below ``tolerance``."""
    best_point = np.asarray(start, dtype=float)
    best_value = np.inf
    step = 0.0
    for _ in range(max_passes):
        value, gradient, hessian = derivatives(best_point + step)
        if not value <= best_value + tolerance:
            step = step / 4
            continue
        best_point, best_value = best_point + step, value
        # Using absolute eigenvalues ensures a descent direction where the objective is not convex.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = -eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-14)
        )
        step = step / max(1.0, np.abs(step).max() / longest_step)
        if -gradient @ step < tolerance:
            return Solution(best_point + step, True)
    return Solution(best_point, False)


def finite_difference_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], step: float = 2e-4
) -> DerivativesFunction:
    """Build a central-difference derivatives function from an objective that evaluates many points per call."""

    def compute_derivatives(point: np.ndarray):
        num_params = len(point)
        axis_steps = np.eye(num_params) * step
        axis_pairs = list(itertools.combinations(range(num_params), 2))
        offsets = np.vstack(
            [axis_steps, *(axis_steps[i] + axis_steps[j] for i, j in axis_pairs)]
        )
        values = objective(np.vstack([point, point + offsets, point - offsets]))
        forward, backward = np.split(values[1:], 2)
        second_diffs = (forward + backward - 2 * values[0]) / step**2
        hessian = np.diag(second_diffs[:num_params])
        for (i, j), pair_diff in zip(axis_pairs, second_diffs[num_params:]):
            hessian[i, j] = hessian[j, i] = (
                pair_diff - second_diffs[i] - second_diffs[j]
            ) / 2
        return values[0], (forward - backward)[:num_params] / (2 * step), hessian

    return compute_derivatives


def _batch_to_array(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array([column.to_numpy() for column in batch.columns], dtype=float)


def _sum_over_rows(df: DataFrame, terms: TermsFunction) -> np.ndarray:
    def sum_partition(batches):
        total = sum(terms(_batch_to_array(batch)) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch({"sums": [total]})

    coalesced_df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return np.sum(
        [
            row.sums
            for row in coalesced_df.mapInArrow(
                sum_partition, "sums array<double>"
            ).collect()
        ],
        axis=0,
    )


def minimise_over_rows(
    df: DataFrame,
    row_count: int,
    objective: Callable[[RowMeanFunction], DerivativesFunction],
    start: np.ndarray,
    longest_step: float = np.inf,
) -> np.ndarray:
    """Minimise an objective built on means over all ``row_count`` rows of ``df``, which should be materialized.

    All columns must be numeric. The solver is warm-started on a sample of a few thousand rows, which saves
    most passes without changing the result: the optimum for the full dataset.
    """
    sample = _batch_to_array(
        df.sample(min(1.0, _WARM_START_ROWS / row_count), SEED)
        .limit(2 * _WARM_START_ROWS)
        .toArrow()
    )
    warm_start = minimise(
        objective(lambda terms: terms(sample) / sample.shape[1]), start, longest_step
    )
    cached_df = df.persist()
    try:
        solution = minimise(
            objective(lambda terms: _sum_over_rows(cached_df, terms) / row_count),
            warm_start.point,
            longest_step,
        )
    finally:
        cached_df.unpersist()
    if not solution.converged:
        raise RuntimeError("the fit did not converge")
    return solution.point
