"""Test score recalibration and the evaluation of degenerate score logs."""

from datetime import datetime

import pytest

from patronage.scores import decisions, jobs, metrics
from patronage.scores.cases import risk_tier
from tests.support import run_query, write_tables


def cases(spark, *scores_and_outcomes):
    rows = [(case_id, *pair) for case_id, pair in enumerate(scores_and_outcomes)]
    return spark.createDataFrame(rows, "case_id bigint, score double, outcome int")


def test_tied_scores_rank_no_better_than_chance(spark):
    tied_df = cases(spark, (0.5, 1), (0.5, 0), (0.5, 0), (0.5, 1))
    actual = metrics.compute_classification_metrics(tied_df).first()
    assert (
        actual.auc,
        actual.ks,
        actual.average_precision,
        actual.top_lift,
        actual.top_capture,
    ) == (0.5, 0, 0.5, 2, 0.5)
    assert dict(metrics.roc_points(tied_df).collect()) == pytest.approx(
        {rate: rate / 100 for rate in range(0, 101, 10)}
    )
    assert metrics.class_separation(tied_df).first().p_value == 1


def test_perfect_classifier_has_tpr_of_one_at_every_roc_point(spark):
    assert {
        row.tpr
        for row in metrics.roc_points(
            cases(spark, (0.9, 1), (0.8, 1), (0.1, 0))
        ).collect()
    } == {1}


@pytest.mark.parametrize("outcome", [0, 1])
def test_ranking_metrics_are_null_for_single_class(spark, outcome):
    single_class_df = cases(spark, (0.2, outcome), (0.7, outcome))
    actual = metrics.compute_classification_metrics(single_class_df).first()
    assert {
        actual[name]
        for name in ("auc", "average_precision", "ks", "top_lift", "top_capture")
    } == {None}
    assert actual.cases == 2 and actual.precision_half == outcome
    assert [row.tpr for row in metrics.roc_points(single_class_df).collect()] == [
        None
    ] * 11


def test_score_equal_to_threshold_is_flagged(spark):
    costs_df = decisions.compute_threshold_costs(
        cases(spark, *((percent / 100, 1) for percent in range(101))), [(1, 1)]
    )
    assert all(row.missed == row.threshold_pct for row in costs_df.collect())


def test_score_on_tier_boundary_gets_lower_tier(spark):
    tiers = (
        spark.range(1)
        .selectExpr(*(risk_tier(f"{score}D") for score in (0.2, 0.4, 0.6, 0.61)))
        .first()
    )
    assert list(tiers) == [
        "Low Risk",
        "Medium-Low Risk",
        "Medium-High Risk",
        "High Risk",
    ]


def test_unprofitable_campaign_has_no_break_even_point(spark):
    curve = decisions.contact_curve(cases(spark, *[(0.5, 0)] * 100)).toPandas()
    assert not curve.is_break_even.any() and curve.gain.isna().all()
    assert list(curve[curve.is_optimum].rate_pct) == [1]


def test_brier_monitor_does_not_alert_without_baseline_outcomes(spark, tmp_path):
    risk_log = [
        {"case_id": 1, "scored_at": datetime(2023, 1, 1), "score": 0.5},
        {"case_id": 2, "scored_at": datetime(2023, 5, 1), "score": 0.1, "churned": 1},
    ]
    brier_df = jobs.score_monitors(
        spark, write_tables(tmp_path, risk_log=risk_log)
    ).where("monitor = 'brier'")
    assert brier_df.select("expected", "alert").collect() == [(None, False)]


def test_recalibration_is_monotonic_and_preserves_churn_rate(spark, data_dir, duck):
    calibrated = (
        jobs.score_isotonic_calibration(spark, data_dir).toPandas().sort_values("score")
    )
    assert len(calibrated) == len(run_query(duck, "FROM ${scored_cases}"))
    assert (
        calibrated.calibrated.diff().dropna() >= -1e-12
    ).all() and calibrated.calibrated.between(0, 1).all()
    labelled = calibrated.merge(
        run_query(duck, "SELECT case_id, churned FROM ${decided_cases}")
    )
    assert labelled.calibrated.mean() == pytest.approx(labelled.churned.mean())
