"""Time-to-churn survival analysis: a proportional-hazards model with one baseline hazard per month of tenure.

Active accounts are right-censored: their churn time is only known to exceed their current tenure. In the likelihood,
every account is at risk from month 0 through its tenure, and only churners contribute an event. The baseline is
smoothed across adjacent months, so a month with no observed churn still has a non-zero hazard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from patronage.churn import stages
from patronage.churn.accounts import CHURN_FEATURES
from patronage.functions.sql import literal, named
from patronage.models.additive import AdditiveModel
from patronage.models.newton import RowMeanFunction, minimise_over_rows
from patronage.operators.rules import DataCheckError, build_range_rules
from patronage.plans import stage
from patronage.plans.run import Run
from patronage.scores.metrics import compute_auc_by_group

MONTHS = 73
HORIZON_MONTHS = (1, 3, 6)
# Features that depend on tenure would leak the time of churn.
_TENURE_DEPENDENT_FEATURES = (
    "tenure",
    "total_charges",
    "monthly_per_tenure",
    "total_charges_gap",
)
SURVIVAL_FEATURES = tuple(
    feature for feature in CHURN_FEATURES if feature not in _TENURE_DEPENDENT_FEATURES
)
# Prior standard deviation of the month-to-month change in the log baseline hazard.
_MONTHLY_DRIFT = 0.3
# Cap on the cumulative hazard, so the survival probability does not underflow to zero.
_MAX_LOG_HAZARD = 700


def _compute_likelihood_terms(
    point: np.ndarray, scale: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a batch's negative log-likelihood, gradient and Hessian, concatenated into one flat array.

    ``columns`` holds tenure and churn, followed by the features.
    """
    tenure = columns[0].astype(int)
    churn = columns[1]
    design = columns[2:] / scale[:, None]
    hazards = np.exp(point[:MONTHS])
    log_hazard_ratio = point[MONTHS:] @ design
    hazard_ratio = np.exp(log_hazard_ratio)
    cumulative_hazard = hazards.cumsum()[tenure] * hazard_ratio
    sums_by_tenure = np.array(
        [
            np.bincount(tenure, weights, MONTHS)
            for weights in (hazard_ratio, *(design * hazard_ratio))
        ]
    )
    risk_set_terms = sums_by_tenure[:, ::-1].cumsum(axis=1)[:, ::-1] * hazards
    loss = cumulative_hazard.sum() - churn @ (point[tenure] + log_hazard_ratio)
    gradient = np.concatenate(
        [
            risk_set_terms[0] - np.bincount(tenure, churn, MONTHS),
            design @ (cumulative_hazard - churn),
        ]
    )
    hessian = np.block(
        [
            [np.diag(risk_set_terms[0]), risk_set_terms[1:].T],
            [risk_set_terms[1:], design * cumulative_hazard @ design.T],
        ]
    )
    return np.concatenate([[loss], gradient, hessian.ravel()])


@dataclass(frozen=True)
class SurvivalModel:
    """Monthly baseline hazards, and each feature's log hazard ratio in its original units."""

    hazards: list[float]
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, accounts: DataFrame, features: tuple[str, ...] = SURVIVAL_FEATURES
    ) -> SurvivalModel:
        """Maximise the censored likelihood of persisted accounts using Newton's method.

        If there are no churners, all hazards are zero.
        """
        scale_exprs = (
            f"greatest(max(abs(double({feature}))), 1D)" for feature in features
        )
        row_count, event_rate, *scale = accounts.selectExpr(
            "count(*)", "sum(churn) / sum(tenure + 1)", *scale_exprs
        ).first()
        if not row_count:
            raise DataCheckError("there are no rows to train on")
        if not event_rate:
            return cls([0.0] * MONTHS, {})
        scale, diff_matrix = (
            np.array(scale),
            np.diff(np.eye(MONTHS), axis=0) / _MONTHLY_DRIFT,
        )
        penalty = np.eye(MONTHS + len(features)) / row_count
        penalty[:MONTHS, :MONTHS] = diff_matrix.T @ diff_matrix / row_count

        def evaluate_objective(row_mean: RowMeanFunction, point: np.ndarray):
            loss, gradient, hessian = np.split(
                row_mean(partial(_compute_likelihood_terms, point, scale)),
                [1, 1 + len(point)],
            )
            return (
                loss[0] + point @ penalty @ point / 2,
                gradient + penalty @ point,
                hessian.reshape(penalty.shape) + penalty,
            )

        initial_params = np.concatenate(
            [np.full(MONTHS, np.log(event_rate)), np.zeros(len(features))]
        )
        train_df = accounts.select("tenure", "churn", *features)
        fitted_params = minimise_over_rows(
            train_df,
            row_count,
            lambda row_mean: partial(evaluate_objective, row_mean),
            initial_params,
            longest_step=2.0,
        )
        return cls(
            np.exp(fitted_params[:MONTHS]).tolist(),
            dict(zip(features, (fitted_params[MONTHS:] / scale).tolist())),
        )

    def with_curves(self, accounts: DataFrame) -> DataFrame:
        """Add the monthly ``survival`` curve and, for active accounts, the churn risk within each horizon."""
        cumulative_hazards = literal(np.cumsum(self.hazards).tolist())
        risk_exprs = {
            f"risk_{horizon}m": f"if(churn = 0, 1 - get(survival, tenure + {horizon}) / survival[tenure], NULL)"
            for horizon in HORIZON_MONTHS
        }
        survival_curve = named(
            survival=f"transform({cumulative_hazards}, hazard -> exp(-least(hazard * _ratio, {_MAX_LOG_HAZARD})))"
        )
        hazard_ratio = named(
            _ratio=f"exp({AdditiveModel(list(self.weights), weights=self.weights).output()})"
        )
        return (
            accounts.select("*", *hazard_ratio)
            .select(*accounts.columns, *survival_curve)
            .select("*", *named(**risk_exprs))
        )


def concordance(accounts: DataFrame, risk_expr: str) -> float | None:
    """Compute the concordance index (C-index) of ``risk_expr``.

    This is the share of pairs of a churner and a longer-surviving account in which the churner has the higher risk.
    Ties count as half. It is computed as a pair-weighted mean of monthly AUCs, so the pairs are never materialised.
    """
    account_months = accounts.selectExpr(
        "tenure",
        "churn",
        f"{risk_expr} AS score",
        "explode(sequence(0, tenure)) AS month",
    )
    cases = account_months.filter("month < tenure OR churn = 1").selectExpr(
        "month", "score", "int(month = tenure) AS outcome"
    )
    pair_count_expr = "(outcome_rate * (1 - outcome_rate) * cases * cases)"
    return (
        compute_auc_by_group(cases, ["month"])
        .selectExpr(f"try_divide(sum(auc * {pair_count_expr}), sum({pair_count_expr}))")
        .first()[0]
    )


@stage.json_stage("churn/survival/model", SurvivalModel)
def survival_model(run: Run) -> SurvivalModel:
    """Fit the survival model on all non-test rows."""
    return SurvivalModel.fit(stages.split_table(run).filter("split <> 'test'"))


@stage.table(
    "churn/survival/curves",
    rules=build_range_rules(
        **{f"risk_{horizon}m": (0, 1) for horizon in HORIZON_MONTHS}
    ),
)
def curves(run: Run) -> DataFrame:
    """Compute every account's survival curve and short-term churn risks."""
    scored = survival_model(run).with_curves(stages.split_table(run))
    return scored.select(
        "subscriber_id",
        "tenure",
        "churn",
        "split",
        "survival",
        scored.colRegex("`risk_.*`"),
    )


@stage.json_stage("churn/reports/survival")
def survival_report(run: Run) -> dict:
    """Report the concordance index and the expected versus observed churner counts on the test set."""
    test_df = curves(run).filter("split = 'test'")
    totals = test_df.selectExpr(
        "count(*) accounts",
        "sum(churn) churners",
        "sum(-ln(survival[tenure])) expected_churners",
    )
    return {
        **totals.first().asDict(),
        "concordance": concordance(test_df, "-survival[24]"),
    }
