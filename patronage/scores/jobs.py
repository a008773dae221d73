"""Jobs on the churn model's audit log. Each reads the tables in ``data_dir`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.execution import materialize
from patronage.plans.run import Run
from patronage.scores import decisions, diagnostics, metrics, monitoring, stages
from patronage.scores.cases import decided_cases, scored_cases
from patronage.scores.diagnostics import CASE_ATTRIBUTES, SLICE_DIMENSIONS
from patronage.sources.tables import read_table


def _read_risk_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_log")


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on labeled cases: ranking, calibration, confusion matrix at 0.5 and top-quintile lift."""
    return metrics.compute_classification_metrics(
        decided_cases(_read_risk_log(spark, data_dir))
    )


def score_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a KS test on the scores of churned and retained accounts, and find the best separating threshold."""
    return metrics.class_separation(decided_cases(_read_risk_log(spark, data_dir)))


def score_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true-positive rate at false-positive rates of 0%, 10%, ... 100%."""
    return metrics.roc_points(decided_cases(_read_risk_log(spark, data_dir)))


def score_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates per score bin to check calibration."""
    return metrics.compute_calibration_bins(
        materialize(decided_cases(_read_risk_log(spark, data_dir)).drop("case_id"))
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score histograms of churned and retained accounts for plotting."""
    return diagnostics.score_histogram(decided_cases(_read_risk_log(spark, data_dir)))


def score_isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibrator on labeled cases, and apply it to every scored case."""
    calibrator = stages.calibrator(Run(spark, data_dir, output_dir))
    return calibrator.apply(
        scored_cases(_read_risk_log(spark, data_dir)).drop("outcome"),
        "score",
        "calibrated",
    )


def cost_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the misclassification cost of each threshold under four cost scenarios, and flag the minimum."""
    return decisions.compute_threshold_costs(
        decided_cases(_read_risk_log(spark, data_dir))
    )


def contact_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contact-rate curve used to choose how many top-risk accounts a retention campaign targets."""
    return decisions.contact_curve(decided_cases(_read_risk_log(spark, data_dir)))


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and the monthly charges at risk for each of the four risk tiers."""
    return diagnostics.summarize_risk_tiers(
        scored_cases(
            _read_risk_log(spark, data_dir), "contract", "tenure", "monthly_charges"
        )
    )


def representative_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a high-, a medium- and a low-risk case as examples for stakeholders."""
    return diagnostics.select_representative_cases(
        materialize(scored_cases(_read_risk_log(spark, data_dir)))
    )


def score_slice_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC by contract, internet service and age group to find underperforming slices."""
    return diagnostics.slice_quality(
        decided_cases(_read_risk_log(spark, data_dir), *SLICE_DIMENSIONS),
        SLICE_DIMENSIONS,
    )


def score_failure_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the accounts with large prediction errors against the overall population."""
    cases = decided_cases(_read_risk_log(spark, data_dir), *CASE_ATTRIBUTES)
    return diagnostics.failure_profiles(materialize(cases.drop("case_id")))


def score_stability_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the first month's score distribution as the baseline and compute each month's PSI against it."""
    run = Run(spark, data_dir, output_dir)
    cases = scored_cases(run.read("risk_log"), "scored_at")
    return monitoring.compute_drift_by_period(
        cases, stages.baseline(run), "month"
    ).drop("mean_score")


def score_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day, week, month or quarter in which a monitored metric exceeded its alert threshold."""
    return monitoring.compute_monitoring_metrics(
        scored_cases(_read_risk_log(spark, data_dir), "scored_at")
    )
