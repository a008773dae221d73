"""Tests for churn model tuning, stacking, survival analysis, recalibration and fairness auditing."""

from datetime import date
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from patronage.churn import jobs, stages, tuning
from patronage.churn.accounts import BASE_FEATURES, CHURN_FEATURES
from patronage.churn.fairness import disparate_impact
from patronage.churn.model import fit_churn_trees
from patronage.churn.scenarios import score_feature_changes, compute_feature_sensitivity
from patronage.churn.survival import SurvivalModel
from patronage.models.tuning import run_successive_halving, select_best_config
from patronage.plans.run import Run
from tests.support import (
    auc,
    read_document,
    read_report,
    read_rows,
    read_stage,
    write_tables,
)


def test_successive_halving_prunes_worst_configs_and_batches_remaining_folds():
    # Config 7 has the best overall score, but ranks last after the first fold.
    first_fold_scores = {1: 0.5, 2: 0.9, 3: 0.8, 4: 0.8, 5: 0.8, 6: 0.3, 7: 0.1}
    later_fold_scores = {2: 0.1, 3: 0.7, 4: 0.7 + 1e-12, 7: 1.0}
    calls = []

    def evaluate_folds(folds, config_ids):
        calls.append((folds, config_ids))
        return [
            first_fold_scores if fold == "a" else later_fold_scores for fold in folds
        ]

    scores = run_successive_halving(list(first_fold_scores), "abcde", evaluate_folds)
    assert calls == [("a", list(first_fold_scores)), ("b", [2, 3, 4]), ("cde", [3, 4])]
    assert scores[2] == [0.9, 0.1] and select_best_config(scores) == 3


def test_tuning_selects_by_cross_validation_and_tests_only_best_config(
    spark, data_dir, output_dir, monkeypatch
):
    session = spark.newSession()
    for name, values in {"depth": "1,2", "rate": "0.5", "trees": "1,3"}.items():
        session.conf.set(f"spark.patronage.tuning.{name}", values)
    scores = jobs.churn_model_tuning(session, data_dir, output_dir).toPandas()
    aucs = {
        config_id: [auc(rows.churn, rows.score) for _, rows in group.groupby("fold")]
        for config_id, group in scores.groupby("setting_no")
    }
    finalists = [config_id for config_id in aucs if len(aucs[config_id]) == 5]
    assert sorted(map(len, aucs.values())) == [1, 1, 5, 5]
    assert max(aucs[n][0] for n in aucs if n not in finalists) <= min(
        aucs[n][0] for n in finalists
    )
    best_id = max(finalists, key=lambda config_id: fmean(aucs[config_id]))
    test = scores[scores.fold.isna()]
    assert (
        set(test.setting_no) == {best_id}
        and (scores.chosen == (scores.setting_no == best_id)).all()
    )
    assert read_document(output_dir, "churn/reports/tuned_model")[
        "test_auc"
    ] == pytest.approx(auc(test.churn, test.score))
    for row in read_report(output_dir, "churn/reports/tuning"):
        assert row["fold_aucs"] == pytest.approx(aucs[row["setting_no"]])

    run = Run(session, data_dir, output_dir)
    accounts_df = stages.split_table(run)
    smallest_config = tuning.build_search_space(run.setting)[1]
    standalone_df = fit_churn_trees(
        accounts_df.where("fold <> 1"), boosting=smallest_config
    ).with_probability(accounts_df, "alone")
    joined = (
        standalone_df.select("subscriber_id", "alone")
        .toPandas()
        .merge(scores[scores.setting_no == 1])
    )
    np.testing.assert_allclose(joined.score, joined.alone, atol=1e-12)
    monkeypatch.setattr(
        tuning,
        "fit_churn_trees",
        lambda *_, **__: pytest.fail("a finished trial was run again"),
    )
    assert jobs.churn_model_tuning(session, data_dir, output_dir).count() == len(scores)


def test_stack_is_optimal_on_out_of_fold_margins_and_contributions_are_additive(
    spark, data_dir, output_dir
):
    rows = jobs.churn_stacked_ensemble(spark, data_dir, output_dir).toPandas()
    log_odds = np.log(rows.probability / (1 - rows.probability))
    blend_weights = np.linalg.lstsq(
        rows[["logistic_margin", "main_margin"]].assign(one=1), log_odds
    )[0]
    train = rows[rows.fold.notna()]
    test = rows[rows.fold.isna()]
    oof_margins = train[["held_logistic", "held_main"]].assign(one=1).to_numpy()
    gradient = (
        1 / (1 + np.exp(-oof_margins @ blend_weights)) - train.churn
    ) @ oof_margins + blend_weights * [1, 1, 0]
    np.testing.assert_allclose(gradient, 0, atol=1e-4)
    assert test.held_main.isna().all() and (train.held_main != train.main_margin).all()

    assert all(
        [entry["feature"] for entry in entries] == sorted(CHURN_FEATURES)
        for entries in rows.contributions
    )
    reconstructed = rows.base_value + rows.contributions.map(
        lambda entries: sum(entry["contribution"] for entry in entries)
    )
    np.testing.assert_allclose(reconstructed, log_odds, atol=1e-9)
    is_background = rows.subscriber_id.isin(
        read_stage(output_dir, "churn/background").subscriber_id
    )
    np.testing.assert_allclose(rows.base_value, log_odds[is_background].mean())
    aucs = {
        row["model_name"]: row["auc"]
        for row in read_report(output_dir, "churn/reports/stack")
    }
    assert aucs["blend"] == pytest.approx(auc(test.churn, test.probability))
    assert aucs["blend"] >= max(0.73, *(value - 0.01 for value in aucs.values()))


def test_survival_recovers_a_known_hazard_despite_heavy_censoring(spark):
    rng = np.random.default_rng(0)
    is_risky = rng.integers(0, 2, 20_000)
    censoring_times = rng.integers(0, 73, 20_000)
    churn_times = rng.geometric(0.005 * 3**is_risky) - 1
    accounts = pd.DataFrame(
        {
            "tenure": np.minimum(churn_times, censoring_times),
            "churn": 1 * (churn_times <= censoring_times),
            "risky": is_risky,
        }
    )
    model = SurvivalModel.fit(spark.createDataFrame(accounts), ("risky",))
    assert np.exp(model.weights["risky"]) == pytest.approx(3, rel=0.08)
    assert np.mean(model.hazards[:48]) == pytest.approx(0.005, rel=0.08)
    no_churn_model = SurvivalModel.fit(
        spark.createDataFrame(accounts[:9].assign(churn=0)), ("risky",)
    )
    assert no_churn_model.with_curves(
        spark.sql("SELECT 70 AS tenure, 0 AS churn")
    ).first()[2:] == ([1] * 73, 0, None, None)


def test_survival_curves_match_churn_count_and_rank_test_accounts(
    spark, data_dir, output_dir
):
    rows = jobs.churn_survival_curves(spark, data_dir, output_dir).toPandas()
    curves = np.stack(rows.survival)
    assert curves.shape[1] == 73 and curves.min() > 0 and (np.diff(curves) <= 0).all()
    padded_curves = np.column_stack([curves, np.full((len(rows), 6), np.nan)])
    assert -np.log(padded_curves[rows.index, rows.tenure]).sum() == pytest.approx(
        rows.churn.sum(), rel=0.05
    )
    expected = np.where(
        rows.churn,
        np.nan,
        1
        - padded_curves[rows.index, rows.tenure + 6]
        / padded_curves[rows.index, rows.tenure],
    )
    np.testing.assert_allclose(rows.risk_6m, expected)

    test = rows.assign(staying=curves[:, 24])[rows.split == "test"][
        ["tenure", "churn", "staying"]
    ]
    pairs = test[test.churn == 1].merge(test, "cross").query("tenure_x < tenure_y")
    concordance = (np.sign(pairs.staying_y - pairs.staying_x).mean() + 1) / 2
    assert concordance >= 0.7 and read_document(output_dir, "churn/reports/survival")[
        "concordance"
    ] == pytest.approx(concordance)


@pytest.fixture
def account(spark):
    values = {
        "tenure": 66,
        "monthly_charges": "20D",
        "total_charges": "1000D",
        "contract_monthly": 1,
        "partner": 1,
    }
    return spark.sql(
        "SELECT 'a' AS subscriber_id, "
        + ", ".join(f"{values.get(n, 0)} AS {n}" for n in CHURN_FEATURES)
    )


RISK_EXPR = (
    "0.3D + 0.4 * contract_monthly - 0.25 * contract_two_year - 0.01 * num_services"
)
STUB_RISK_MODEL = SimpleNamespace(
    with_probability=lambda accounts, into: accounts.selectExpr(
        "*", f"{RISK_EXPR} AS {into}"
    )
)


def test_sensitivity_perturbs_one_feature_at_a_time(account):
    changes = {
        row.feature: row[2:]
        for row in compute_feature_sensitivity(account, STUB_RISK_MODEL).collect()
    }
    assert set(changes) == set(BASE_FEATURES) - {"contract_monthly"}
    assert changes["contract_two_year"] == pytest.approx(
        (0, 1, 0, 1, 320, 0.7, 0.05, -0.65, "High Risk", "Low Risk")
    )
    assert changes["tenure"][:5] == (66, 72, 0, 1, 440) and changes["monthly_charges"][
        :5
    ] == (20, 0, 0, 1, -1000)
    assert changes["partner"][:4] == (1, 0, 0, 0) and changes["streaming_tv"][:3] == (
        0,
        1,
        1,
    )


def test_scenario_applies_multiple_changes_and_ignores_unknown_features(account):
    changes = "map('contract_one_year', 1, 'tech_support', 1, 'num_services', 8, 'shoe_size', 44)"
    result = score_feature_changes(account, STUB_RISK_MODEL, changes).first()
    assert (result.contract_monthly, result.tenure, result.new_probability) == (
        0,
        66,
        pytest.approx(0.29),
    )


def test_disparate_impact_uses_largest_group_as_reference(spark):
    subscribers_df = spark.sql(
        "VALUES (1, 'Male', 'Yes'), (2, 'Male', 'Yes'), (3, NULL, 'No')"
    ).toDF("subscriber_id", "gender", "churn")
    scores_df = spark.sql(
        "VALUES (1, 0.7D, 'Urgent intervention'), (2, 0.1D, 'Monitor'), (3, 0.3D, 'Soft outreach')"
    )
    audit_df = disparate_impact(
        scores_df.toDF("subscriber_id", "churn_probability", "recommended_action"),
        subscribers_df.selectExpr(
            "*", "0 AS senior_citizen", "'No' AS partner", "'No' AS dependents"
        ),
    )
    groups = {row[:2]: row[2:] for row in audit_df.collect()}
    assert (
        groups["gender", "Male"] == (2, 1, pytest.approx(0.4), 1, 0, 0, 1, 0.5, 1, 0.5)
        and len(groups) == 5
    )
    assert groups["gender", "unknown"] == (1, 0, 0.3, 0, 0, 1, 0, 1, 2, None)


def test_promoted_calibrator_stays_active_until_next_shift(spark, data_dir, tmp_path):
    accounts = read_rows(data_dir, "subscribers")[:400]
    session = spark.newSession()
    session.conf.set("spark.patronage.boosting.trees", "1")
    # Synthetic extracts: every account churns in March and April, but all April records are invalid.
    overrides = {2: {}, 3: {"churn": "Yes"}, 4: {"churn": "Yes", "tenure": 99}, 5: {}}
    extracts = [
        {**row, "refresh_date": date(2023, month, 1), **overrides[month]}
        for month in overrides
        for row in accounts
    ]
    dirs = (
        write_tables(
            tmp_path / "data", subscribers=accounts, subscriber_refreshes=2 * extracts
        ),
        f"{tmp_path}/out",
    )
    rows = jobs.churn_recalibrate_on_shift(session, *dirs).toPandas()
    february, march, may = (month for _, month in rows.groupby("refresh_date"))
    assert (
        february.calibrator_date.isna().all() and february.churn_probability.max() < 1
    )
    assert (
        march.recalibrated.all()
        and rows.recalibrated.sum() == len(march) == march.subscriber_id.nunique()
    )
    assert set(may.calibrator_date) == {date(2023, 3, 1)} and set(
        may.churn_probability
    ) == {1}
    assert may.candidate_probability.mean() == pytest.approx(may.churn.mean())
    report = {
        row["refresh_date"]: row
        for row in read_report(dirs[1], "churn/reports/calibrators")
    }
    assert (
        report["2023-03-01"]["candidate_brier"]
        == 0
        < report["2023-03-01"]["earlier_brier"]
    )
