"""The BG/NBD purchase model and the Gamma-Gamma spend model.

The formulas follow Fader, Hardie and Lee (2005), "Counting Your Customers the Easy Way" and "RFM and
CLV". Log-likelihoods are summed over all customers in Spark.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from patronage.functions.sql import literal, named
from patronage.models.newton import (
    RowMeanFunction,
    finite_difference_derivatives,
    minimise_over_rows,
)
from patronage.plans.execution import materialize, run_concurrently

logger = logging.getLogger(__name__)

L2_PENALTY = 0.01
HORIZON_DAYS = 365

# If many customers placed all their orders on one day, the likelihood is unbounded as parameters approach zero.
# A penalty below this log value keeps such a fit finite (a warning is logged) and does not affect other fits.
_MIN_LOG_PARAM = -12.0
_SERIES_TOLERANCE = 1e-10


def build_repeat_histories(customers: DataFrame) -> DataFrame:
    """Filter to customers with two or more invoices and add the input columns for both models."""
    return customers.filter("frequency >= 2").select(
        "*",
        *named(
            repeat_orders="frequency - 1",
            age_days="tenure_days + recency_days",
            mean_order="monetary_avg",
        ),
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(value) for value in values])


def _hyp2f1(a: float, b: float, c: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Evaluate the Gauss hypergeometric function 2F1(a, b; c; z) for 0 <= z < 1, which Spark SQL lacks.

    The series is summed until each element converges. Near z = 1 the terms decay only polynomially, so the
    remainder is bounded by the current term times its index.
    """
    total = np.ones_like(z)
    term = np.ones_like(z)
    unconverged_indices = np.arange(len(z))
    for k in itertools.count():
        term = (
            term
            * z[unconverged_indices]
            * (a + k)
            * (b + k)
            / ((c[unconverged_indices] + k) * (k + 1))
        )
        total[unconverged_indices] += term
        above_tolerance = (k + 1) * np.abs(term) > _SERIES_TOLERANCE * np.abs(
            total[unconverged_indices]
        )
        term = term[above_tolerance]
        unconverged_indices = unconverged_indices[above_tolerance]
        if not len(unconverged_indices):
            return total


def _make_purchase_log_likelihood(columns: np.ndarray) -> Callable[..., float]:
    """Return a batch's total BG/NBD log-likelihood as a function of the parameters."""
    orders, tenure, age, weight = columns
    unique_orders, inverse_indices = np.unique(orders, return_inverse=True)
    group_weights = np.bincount(inverse_indices, weight)

    def log_likelihood(r: float, alpha: float, a: float, b: float) -> float:
        shared_term = (
            r * math.log(alpha) + math.lgamma(a + b) - math.lgamma(r) - math.lgamma(b)
        )
        order_terms = (
            shared_term
            + _log_gamma(r + unique_orders)
            + _log_gamma(b + unique_orders)
            - _log_gamma(a + b + unique_orders)
        )
        alive_term = -(r + orders) * np.log(alpha + age)
        dropout_term = np.log(a / (b + (orders - 1))) - (r + orders) * np.log(
            alpha + tenure
        )
        return group_weights @ order_terms + weight @ np.logaddexp(
            alive_term, dropout_term
        )

    return log_likelihood


def _make_spend_log_likelihood(columns: np.ndarray) -> Callable[..., float]:
    """Return a batch's total Gamma-Gamma log-likelihood, up to a constant, as a function of the parameters."""
    orders, mean_order = columns
    unique_orders, customer_counts = np.unique(orders, return_counts=True)
    total_spend = orders * mean_order

    def log_likelihood(p: float, q: float, v: float) -> float:
        order_terms = (
            _log_gamma(p * unique_orders + q)
            - _log_gamma(p * unique_orders)
            - math.lgamma(q)
        )
        return (
            customer_counts @ order_terms
            - p * orders @ np.log1p(v / total_spend)
            - q * np.log1p(total_spend / v).sum()
        )

    return log_likelihood


def _fit_penalised_mle(
    rows: DataFrame, row_count: int, make_log_likelihood: Callable, scales: list[float]
) -> list[float]:
    """Fit positive parameters by maximising the mean log-likelihood, with an L2 penalty relative to ``scales``."""

    def objective(row_mean: RowMeanFunction):
        def compute_losses(log_params: np.ndarray) -> np.ndarray:
            normalised_params = np.exp(log_params)

            def evaluate_batch(columns: np.ndarray) -> np.ndarray:
                log_likelihood = make_log_likelihood(columns)
                return np.array(
                    [
                        log_likelihood(*parameters)
                        for parameters in normalised_params * scales
                    ]
                )

            lower_bound_penalty = np.minimum(log_params - _MIN_LOG_PARAM, 0) ** 4
            return (L2_PENALTY * normalised_params**2 + lower_bound_penalty).sum(
                axis=1
            ) - row_mean(evaluate_batch)

        return finite_difference_derivatives(compute_losses)

    if not row_count:
        return scales
    log_params = minimise_over_rows(
        rows, row_count, objective, np.zeros(len(scales)), longest_step=1.0
    )
    if log_params.min() < _MIN_LOG_PARAM:
        logger.warning(
            "the histories drive a parameter to zero; it is held just above, and forecasts are unreliable"
        )
    return (np.exp(log_params) * scales).tolist()


def _add_parameter_columns(histories: DataFrame, model) -> DataFrame:
    return histories.select(
        "*", *named(**{name: literal(value) for name, value in asdict(model).items()})
    )


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD model: daily purchase rates are Gamma(r, alpha); dropout probability after a purchase is Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float

    @classmethod
    def fit(cls, histories: DataFrame) -> PurchaseModel:
        """Fit on materialized repeat histories. ``alpha`` is penalised relative to the maximum customer age."""
        customer_count, max_age_days = histories.selectExpr(
            "count(*)", "double(greatest(max(age_days), 1))"
        ).first()
        # Collapse identical histories into one weighted row, so the cost per pass does not grow with the customer count.
        distinct_histories = materialize(
            histories.groupBy("repeat_orders", "tenure_days", "age_days").count()
        )
        distinct_count = distinct_histories.count()
        weighted_rows = distinct_histories.withColumn(
            "count", col("count") * (distinct_count / max(customer_count, 1))
        )
        return cls(
            *_fit_penalised_mle(
                weighted_rows,
                distinct_count,
                _make_purchase_log_likelihood,
                [1.0, max_age_days, 1.0, 1.0],
            )
        )

    def forecast(self, histories: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
        """Add the parameters, ``p_alive`` and the ``expected_purchases`` within ``days``."""
        r, alpha, a, b = astuple(self)

        def expected_purchases_if_alive(repeat_orders, age_days):
            # Euler's transformation keeps the series terms small, regardless of the customer's order count.
            c = a + b + (repeat_orders.to_numpy() - 1)
            z = days / (alpha + age_days.to_numpy() + days)
            return pa.array(
                c
                / (a - 1)
                * (1 - (1 - z) ** (a - 1) * _hyp2f1(a + b - r - 1, a - 1, c, z))
            )

        dropout_odds = "a / (b + (repeat_orders - 1)) * pow((alpha + age_days) / (alpha + tenure_days), r + repeat_orders)"
        customers = _add_parameter_columns(histories, self).select(
            "*", *named(p_alive=f"1 / (1 + {dropout_odds})")
        )
        expected_purchases = col("p_alive") * arrow_udf(
            expected_purchases_if_alive, "double"
        )("repeat_orders", "age_days")
        return customers.withColumn("expected_purchases", expected_purchases)


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma model: order values are Gamma with shape p, and their rate varies across customers as Gamma(q, v)."""

    p: float
    q: float
    v: float

    @classmethod
    def fit(cls, histories: DataFrame) -> SpendModel:
        """Fit on materialized repeat histories."""
        rows = histories.select("repeat_orders", "mean_order")
        return cls(
            *_fit_penalised_mle(
                rows, rows.count(), _make_spend_log_likelihood, [1.0, 1.0, 1.0]
            )
        )

    def forecast(self, histories: DataFrame) -> DataFrame:
        """Add the parameters and the ``expected_order`` value."""
        expected_order = (
            "p * (v + repeat_orders * mean_order) / (p * repeat_orders + q - 1)"
        )
        return _add_parameter_columns(histories, self).select(
            "*", *named(expected_order=expected_order)
        )


def add_probabilistic_value(
    training: DataFrame, histories: DataFrame, output_col: str
) -> DataFrame:
    """Fit both models on ``training``; add their forecasts to ``histories``, and their product as ``output_col``."""
    purchase_model, spend_model = run_concurrently(
        training.sparkSession,
        lambda: PurchaseModel.fit(training),
        lambda: SpendModel.fit(training),
    )
    forecasts = spend_model.forecast(purchase_model.forecast(histories))
    return forecasts.selectExpr(
        "*", f"greatest(0D, expected_order * expected_purchases) AS {output_col}"
    )
