"""Model drift and performance monitoring against a first-month baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, literal, map_lookup, named
from patronage.operators.drift import Baseline, drift_status, compute_baselines
from patronage.plans.execution import materialize
from patronage.scores.cases import TIER_THRESHOLDS, scored_cases

# Maximum allowed deviation of each monitored metric from its expected value.
ALERT_THRESHOLDS = {
    "mean_score": 0.03,
    "high_risk_share": 0.05,
    "brier": 0.02,
    "churn_rate": 0.05,
}


def compute_first_month_baseline(risk_log: DataFrame) -> Baseline:
    """Compute the score distribution of the earliest calendar month that has scored cases."""
    (next_month_start,) = (
        risk_log.filter("score BETWEEN 0 AND 1")
        .selectExpr("last_day(min(scored_at)) + 1")
        .first()
    )
    cases = scored_cases(
        risk_log.filter(f"scored_at < timestamp({literal(next_month_start)})")
    )
    return compute_baselines(materialize(cases.select("score")), ["score"])["score"]


def compute_drift_by_period(
    cases: DataFrame, baseline: Baseline, granularity: str
) -> DataFrame:
    """Compute the case count, mean score, PSI and drift status per 'week' or 'month'."""
    period_stats = cases.groupBy(
        *named(**{f"{granularity}_start": f"trunc(scored_at, '{granularity}')"})
    ).agg(*named(cases="count(*)", mean_score="avg(score)", psi=baseline.psi("score")))
    return period_stats.select("*", *named(status=drift_status("psi")))


def compute_monitoring_metrics(cases: DataFrame) -> DataFrame:
    """Compute daily mean score, weekly high-risk share, monthly churn rate and quarterly Brier score, with alerts.

    All four are ratios of daily sums, so every step after the first aggregation processes only a few rows per date.
    """
    daily_totals = cases.groupBy(*named(day="date(scored_at)")).agg(
        *named(
            scored="count(*)",
            scores="sum(score)",
            high_risk=f"count_if(score > {TIER_THRESHOLDS['High Risk']})",
            known="count(outcome)",
            churners="sum(outcome)",
            known_scores="sum(if(outcome IS NULL, NULL, score))",
            squared_errors="sum(pow(score - outcome, 2))",
        )
    )
    metric_specs = {
        "mean_score": ("day", "scores", "scored"),
        "high_risk_share": ("trunc(day, 'week')", "high_risk", "scored"),
        "brier": ("trunc(day, 'quarter')", "squared_errors", "known"),
        "churn_rate": ("trunc(day, 'month')", "churners", "known"),
    }
    metric_structs = array_of(
        f"struct('{monitor}' AS monitor, {period} AS period_start, double({numerator}) AS amount, {denominator} AS weight)"
        for monitor, (period, numerator, denominator) in metric_specs.items()
    )
    monitor_window = "OVER (PARTITION BY monitor)"
    baseline_expr = f"try_divide(sum(if(is_baseline, amount, 0)) {monitor_window}, sum(if(is_baseline, weight, 0)) {monitor_window})"
    period_metrics = (
        daily_totals.selectExpr("day", "known_scores", f"inline({metric_structs})")
        .selectExpr("*", f"day <= last_day(min(day) {monitor_window}) AS is_baseline")
        .selectExpr("*", f"{baseline_expr} AS baseline")
        .filter("weight > 0")
        .groupBy("monitor", "period_start")
        .agg(
            *named(
                observed="sum(amount) / sum(weight)",
                expected="if(monitor = 'churn_rate', sum(known_scores) / sum(weight), max(baseline))",
            )
        )
    )
    deviation = (
        "round(if(monitor = 'brier', observed - expected, abs(observed - expected)), 9)"
    )
    return period_metrics.selectExpr(
        "*",
        f"coalesce({deviation} > {map_lookup('monitor', ALERT_THRESHOLDS)}, false) AS alert",
    )
