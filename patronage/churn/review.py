"""Churn model evaluation: applies the diagnostics in :mod:`patronage.scores` to the model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from patronage.churn import stages
from patronage.churn.accounts import (
    CATEGORY_LEVELS,
    clean_accounts,
    decode_one_hot,
    with_derived_features,
)
from patronage.churn.explanations import account_cards
from patronage.functions.sql import named
from patronage.operators.drift import Baseline, drift_status, compute_baselines
from patronage.plans import stage
from patronage.plans.run import Run
from patronage.scores import decisions, diagnostics, metrics
from patronage.scores.cases import TIER_THRESHOLDS, to_cases


@stage.table("churn/cases")
def cases(run: Run) -> DataFrame:
    """Return every valid account as a scored case, with its split and attributes."""
    scored = stages.churn_model(run).with_probability(stages.split_table(run))
    decoded = scored.select(
        "*", *named(**{column: decode_one_hot(column) for column in CATEGORY_LEVELS})
    )
    return to_cases(
        decoded,
        "subscriber_id",
        "probability",
        "churn",
        "split",
        *diagnostics.CASE_ATTRIBUTES,
    )


def _get_test_cases(run: Run) -> DataFrame:
    return cases(run).filter("split = 'test'")


@stage.table("churn/slice_quality")
def slice_quality(run: Run) -> DataFrame:
    """Compute the test AUC by contract, internet service and age group."""
    return diagnostics.slice_quality(_get_test_cases(run), diagnostics.SLICE_DIMENSIONS)


@stage.report("churn/reports/calibration")
def calibration_report(run: Run) -> DataFrame:
    """Report predicted versus observed churn on the test set, with the lift of each bin."""
    return metrics.compute_calibration_bins(_get_test_cases(run))


@stage.report("churn/reports/class_separation")
def separation_report(run: Run) -> DataFrame:
    """Report how well the test scores separate the two classes."""
    return metrics.class_separation(_get_test_cases(run))


@stage.report("churn/reports/failure_profiles")
def failure_report(run: Run) -> DataFrame:
    """Profile the test accounts with large prediction errors."""
    return diagnostics.failure_profiles(_get_test_cases(run))


@stage.report("churn/reports/contact_curve")
def contact_report(run: Run) -> DataFrame:
    """Report simulated campaign earnings at each contact depth of the ranked test set."""
    return decisions.contact_curve(_get_test_cases(run))


@stage.json_stage("churn/score_baseline", Baseline)
def score_baseline(run: Run) -> Baseline:
    """Compute the training-time score distribution used as the drift baseline."""
    return compute_baselines(cases(run), ["score"])["score"]


@stage.table("churn/refresh_monitors")
def refresh_monitors(run: Run) -> DataFrame:
    """Compute the initial model's score statistics, Brier score and drift (PSI) on each refresh's valid accounts."""
    accounts = with_derived_features(
        clean_accounts(run.read("subscriber_refreshes"), "refresh_date").distinct()
    )
    agg_exprs = named(
        accounts="count(*)",
        mean_probability="avg(score)",
        high_risk_share=f"avg(int(score > {TIER_THRESHOLDS['High Risk']}))",
        churn_rate="avg(churn)",
        brier="avg(pow(score - churn, 2))",
        psi=score_baseline(run).psi("score"),
    )
    refresh_metrics = (
        stages.churn_model(run)
        .with_probability(accounts, "score")
        .groupBy("refresh_date")
        .agg(*agg_exprs)
    )
    return refresh_metrics.select("*", *named(status=drift_status("psi")))


def case_studies(run: Run) -> DataFrame:
    """Build an account card for one representative account in each of the high, medium and low risk bands."""
    scored, explainer = run.together(cases, stages.explainer)
    representatives = diagnostics.select_representative_cases(scored).selectExpr(
        "band", "case_id AS subscriber_id"
    )
    accounts = stages.split_table(run).join(broadcast(representatives), "subscriber_id")
    return account_cards(accounts, stages.churn_model(run), explainer, ["band"])


SUPPLEMENTARY_REPORTS = (
    calibration_report,
    separation_report,
    failure_report,
    contact_report,
    score_baseline,
)
