"""Ridge logistic regression, fitted with Newton's method to converge in a few passes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, literal
from patronage.functions.statistics import sigmoid
from patronage.models.newton import RowMeanFunction, minimise_over_rows
from patronage.operators.rules import DataCheckError


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per feature, on the original feature scale."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> str:
        """Return the predicted probability as a SQL expression."""
        if math.isinf(self.intercept):
            return literal(float(self.intercept > 0))
        terms = [
            f"{literal(weight)} * {feature}" for feature, weight in self.weights.items()
        ]
        return sigmoid(" + ".join([literal(self.intercept), *terms]))


def _log_loss_terms(
    point: np.ndarray, scale: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a batch's summed log loss, gradient and Hessian as one flat array. ``columns[0]`` is the label."""
    labels = columns[0]
    design = np.vstack([np.ones_like(labels), columns[1:] / scale[:, None]])
    log_odds = point @ design
    softplus = np.logaddexp(0, log_odds)
    probs = np.exp(log_odds - softplus)
    hessian = (design * (probs * (1 - probs))) @ design.T
    return np.concatenate(
        [
            [np.sum(softplus - labels * log_odds)],
            design @ (probs - labels),
            hessian.ravel(),
        ]
    )


def fit_logistic(
    frame: DataFrame, features: Sequence[str], label: str
) -> LogisticModel:
    """Minimise the summed log loss plus half the squared weights; the intercept is not penalised.

    Quasi-Newton solvers need hundreds of passes on unscaled and collinear features, so this uses the
    exact Hessian. Every pass reads the input, which should be materialized.
    """
    scale_sql = array_of(
        f"greatest(max(abs(double({feature}))), 1D)" for feature in features
    )
    row_count, positive_rate, scale = frame.selectExpr(
        "count(*)", f"avg({label})", scale_sql
    ).first()
    if not row_count:
        raise DataCheckError("there are no rows to train on")
    if positive_rate in (0, 1):
        return LogisticModel(math.inf if positive_rate else -math.inf, {})

    # Solving for scaled features keeps the Hessian well conditioned; the penalty is scaled to match.
    scale = np.array(scale)
    penalty = np.concatenate([[0.0], 1 / scale**2]) / row_count

    def compute_derivatives(row_mean: RowMeanFunction, point: np.ndarray):
        loss, gradient, hessian = np.split(
            row_mean(partial(_log_loss_terms, point, scale)), [1, 1 + len(point)]
        )
        return (
            loss[0] + penalty @ point**2 / 2,
            gradient + penalty * point,
            hessian.reshape(len(point), -1) + np.diag(penalty),
        )

    start = np.concatenate(
        [[math.log(positive_rate / (1 - positive_rate))], np.zeros(len(features))]
    )
    train_df = frame.select(label, *features)
    coefs = minimise_over_rows(
        train_df,
        row_count,
        lambda row_mean: partial(compute_derivatives, row_mean),
        start,
        longest_step=10.0,
    )
    return LogisticModel(
        float(coefs[0]), dict(zip(features, (coefs[1:] / scale).tolist()))
    )
