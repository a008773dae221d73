"""Test the churn model, retention scenarios and incremental refreshes of the subscriber table."""

from datetime import date
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from patronage.churn import jobs, refreshes, retraining, stages
from patronage.churn.accounts import CHURN_FEATURES
from patronage.churn.scenarios import SERVICE_OFFERS, apply_offer, rank_offers
from patronage.plans.run import Run
from patronage.scores.cases import TIER_ACTIONS
from patronage.sources.schemas import TABLE_SCHEMAS
from patronage.sources.tables import read_table
from tests.support import (
    run_query,
    assert_additive,
    assert_drivers_sorted,
    assert_same_rows,
    auc,
    connect_duckdb,
    read_document,
    read_report,
    read_rows,
    read_stage,
    get_stage_path,
    write_tables,
)


@pytest.fixture(scope="module")
def published(spark, data_dir, output_dir):
    return (
        jobs.churn_end_to_end(spark, data_dir, output_dir)
        .toPandas()
        .set_index("subscriber_id")
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir, output_dir, published):
    return (
        jobs.churn_train(spark, data_dir, output_dir)
        .toPandas()
        .set_index("subscriber_id")
    )


def test_stratified_split_has_exact_proportions_per_class(spark, data_dir, trained):
    split = (
        jobs.churn_stratified_split(spark, data_dir)
        .toPandas()
        .set_index("subscriber_id")
    )
    assert split.split.to_dict() == trained.split.to_dict()
    assert (split.fold.isna() == (split.split == "test")).all()
    for _, accounts in split.groupby("churn"):
        split_sizes = accounts.split.value_counts()
        fold_sizes = accounts.fold.value_counts()
        assert split_sizes["test"] == round(len(accounts) / 5)
        assert split_sizes["calibration"] == round(
            (len(accounts) - split_sizes["test"]) / 5
        )
        assert len(fold_sizes) == 5 and fold_sizes.max() - fold_sizes.min() <= 1


def test_model_meets_holdout_auc_and_selects_min_cost_threshold(trained, output_dir):
    test_set = trained[trained.split == "test"]
    assert auc(test_set.churn, test_set.probability) >= 0.73

    def compute_cost(threshold_pct):
        flagged = test_set.probability >= threshold_pct / 100
        return (
            200 * test_set.churn[~flagged].sum()
            + 20 * (1 - test_set.churn[flagged]).sum()
        )

    best_threshold = min(range(10, 91), key=compute_cost)
    metadata = read_document(output_dir, "churn/metadata")
    assert set(trained.threshold_pct) == {best_threshold}
    assert metadata["threshold"]["saving"] == compute_cost(101) - compute_cost(
        best_threshold
    )
    assert metadata["test_auc"]["constant"] == 0.5
    assert metadata["test_metrics"]["auc"] == pytest.approx(
        auc(test_set.churn, test_set.probability)
    )


def test_published_scores_are_calibrated_and_tiered(published, trained):
    assert published.churn_probability.to_dict() == trained.probability.to_dict()
    assert published.churn_probability.mean() == pytest.approx(
        trained.churn.mean(), abs=0.05
    )
    tiers = pd.cut(
        published.churn_probability,
        [-1, 0.2, 0.4, 0.6, 1],
        labels=list(TIER_ACTIONS)[::-1],
    )
    assert (published.risk_tier == tiers).all() and (
        published.recommended_action == tiers.map(TIER_ACTIONS)
    ).all()


def test_invalid_accounts_are_quarantined_with_failed_rules(spark, tmp_path):
    account = {
        "senior_citizen": 0,
        "tenure": 3,
        "monthly_charges": 9.0,
        "total_charges": "27",
        "churn": "No",
    }
    accounts = [
        {**account, "subscriber_id": "unbilled", "tenure": 0, "total_charges": " "},
        {**account, "subscriber_id": "blank", "total_charges": " "},
        {**account, "subscriber_id": "twice", "tenure": 99, "monthly_charges": 0.0},
    ]
    valid_df = jobs.churn_clean_subscribers(
        spark,
        write_tables(tmp_path / "data", subscribers=accounts),
        f"{tmp_path}/output",
    )
    assert valid_df.select("subscriber_id", "total_charges").collect() == [
        ("unbilled", 0)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/output/churn/quarantine/v1").select(
        "subscriber_id", "broken_rules"
    )
    assert dict(quarantine_df.collect()) == {
        "blank": ["readable_total"],
        "twice": ["tenure_range", "positive_charges"],
    }


def test_logistic_baseline_matches_newton_solver(spark, data_dir, duck):
    accounts = run_query(duck, "FROM ${churn_features}").merge(
        jobs.churn_logistic_baseline(spark, data_dir).toPandas()
    )
    design_matrix = np.column_stack(
        [np.ones(len(accounts)), accounts[list(CHURN_FEATURES)]]
    )
    l2_penalty = np.diag([0.0] + [1.0] * len(CHURN_FEATURES))
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + l2_penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - accounts.churn) + l2_penalty @ weights
        )
    np.testing.assert_allclose(accounts.probability, probs, atol=1e-8)


def test_cross_validation_scores_are_out_of_fold(spark, data_dir, output_dir):
    scores = jobs.churn_cross_validation(spark, data_dir, output_dir).toPandas()
    assert scores[scores.fold.isna()].filter(like="_score").isna().all(axis=None)
    folds = scores.dropna().groupby("fold")
    for fold, held_out in folds:
        assert held_out.tree_score.nunique() <= 8
        np.testing.assert_allclose(
            held_out.naive_score, scores.dropna().query(f"fold != {fold}").churn.mean()
        )
    metrics = {
        row["model_name"]: row
        for row in read_report(output_dir, "churn/reports/cross_validation_weighted")
    }
    for model, min_auc in (
        ("naive", 0.5),
        ("tree", 0.68),
        ("logistic", 0.73),
        ("main", 0.73),
    ):
        assert metrics[model]["fold_aucs"] == pytest.approx(
            [auc(rows.churn, rows[f"{model}_score"]) for _, rows in folds]
        )
        assert metrics[model]["mean_auc"] >= min_auc


def test_oversampling_can_replace_class_weights(spark, data_dir, output_dir):
    scores = (
        jobs.churn_cross_validation(spark, data_dir, output_dir, oversample=True)
        .toPandas()
        .dropna()
    )
    assert auc(scores.churn, scores.main_score) >= 0.73


def test_oversampling_balances_folds_using_nearest_neighbours(
    spark, data_dir, output_dir
):
    training_sets = jobs.churn_oversampling(spark, data_dir, output_dir).toPandas()
    folds = read_stage(output_dir, "churn/split").set_index("subscriber_id").fold
    assert list(training_sets.groupby("held_out_fold").churn.mean()) == [0.5] * 5
    assert not training_sets.duplicated(["held_out_fold", "subscriber_id"]).any()

    first_set = training_sets[training_sets.held_out_fold == 1]
    original_rows = first_set[~first_set.is_synthetic].set_index("subscriber_id")
    assert set(original_rows.index) == set(folds[folds > 1].index)
    churners = original_rows[original_rows.churn == 1]
    group_ids = churners.groupby(
        list(churners.filter(regex="^(contract|internet)_"))
    ).ngroup()
    numeric_features = churners[["tenure", "monthly_charges", "total_charges"]]
    scaled = numeric_features / numeric_features.std(ddof=0)
    for row in first_set[first_set.is_synthetic].itertuples():
        distances = (
            (scaled[group_ids == group_ids[row.parent_id]] - scaled.loc[row.parent_id])
            ** 2
        ).sum(axis=1)
        assert distances[row.neighbour_id] <= distances.nsmallest(6).max() + 1e-9
        for feature, endpoints in numeric_features.loc[
            [row.parent_id, row.neighbour_id]
        ].items():
            assert endpoints.min() <= getattr(row, feature) <= endpoints.max()
        assert row.monthly_per_tenure == pytest.approx(
            row.monthly_charges / (row.tenure + 1)
        )


def test_contributions_sum_to_log_odds(spark, data_dir, output_dir, trained):
    contributions = jobs.churn_drivers(spark, data_dir, output_dir).toPandas()
    assert_additive(contributions, "subscriber_id", CHURN_FEATURES)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-contributions.model_output)),
        trained.raw_score[contributions.subscriber_id],
    )
    explanations = {
        row["feature"]: row["reading"]
        for row in read_report(output_dir, "churn/reports/feature_importance")
    }
    assert (
        explanations["contract_two_year"]
        == "A two-year contract lowers the predicted risk of leaving."
    )


def test_offer_overrides_only_specified_fields(spark, data_dir, output_dir):
    account_df = (
        jobs.churn_features(spark, data_dir, output_dir)
        .where("contract_monthly + internet_fiber - tech_support = 2")
        .limit(1)
    )
    offer_expr = f"cast(struct('TWO YEAR', ' DSL', NULL, -1, 50, 1, NULL) AS {TABLE_SCHEMAS['scoring_requests']['offer']}) AS offer"
    before = account_df.first()
    after = apply_offer(account_df.selectExpr("*", offer_expr)).first()
    assert (
        after.contract_two_year,
        after.contract_monthly,
        after.is_month_to_month,
    ) == (1, 0, 0)
    assert (after.internet_dsl, after.internet_fiber, after.is_fiber_optic) == (0, 0, 0)
    assert (after.tenure, after.payment_mailed, after.num_services) == (
        before.tenure,
        before.payment_mailed,
        before.num_services + 1,
    )
    assert after.total_charges_gap == pytest.approx(
        50 * before.tenure - before.total_charges
    )


def test_what_if_imputes_missing_values_with_medians(spark, data_dir, output_dir, duck):
    responses = jobs.churn_what_if(spark, data_dir, output_dir).toArrow()
    expected_sql = """
        SELECT request_id,
               if(offer.tenure >= 0, offer.tenure, (SELECT median(tenure) FROM ${valid_subscribers})) AS tenure,
               coalesce(offer.monthly_charges, (SELECT median(monthly_charges) FROM ${valid_subscribers}))
                   AS monthly_charges
        FROM scoring_requests WHERE request_kind = 'churn'"""
    assert_same_rows(
        duck,
        responses.select(["request_id", "tenure", "monthly_charges"]),
        expected_sql,
    )
    for drivers in responses["drivers"].to_pylist():
        assert_drivers_sorted(drivers)


def test_offer_requests_use_published_scores_as_baseline(
    spark, data_dir, output_dir, published, duck
):
    responses = jobs.retention_offer_requests(spark, data_dir, output_dir).toPandas()
    assert sorted(responses.request_id) == sorted(
        run_query(
            duck, "FROM scoring_requests WHERE request_kind = 'retention'"
        ).request_id
    )
    ok = responses[responses.status == "ok"]
    assert responses.drop(ok.index).iloc[:, 2:].isna().all(axis=None)
    assert list(ok.old_probability) == list(
        published.churn_probability[ok.subscriber_id]
    )
    assert (
        ok.probability_delta == ok.new_probability - ok.old_probability
    ).all() and ok.probability_delta.any()


def test_standard_offers_are_ranked_by_revenue_saved(
    spark, data_dir, output_dir, published
):
    offers = jobs.retention_offer_ranking(spark, data_dir, output_dir).toPandas()
    offers = offers.sort_values(
        ["subscriber_id", "revenue_saved", "offer_name"], ascending=[True, False, True]
    )
    assert list(offers.offer_rank) == [1, 2, 3, 4, 5] * len(published)
    assert not offers[~offers.changes_account].revenue_saved.any()
    two_year = offers[offers.offer_name == "two_year"]
    assert list(two_year.changes_account) == list(
        published.contract[two_year.subscriber_id] != "Two year"
    )
    assert two_year.revenue_saved.mean() > 0


def test_risk_cards_and_directory_pages_match_published_scores(
    spark, data_dir, output_dir, published, duck
):
    cards = jobs.subscriber_risk_cards(spark, data_dir, output_dir).toArrow()
    assert_same_rows(
        duck,
        cards.select([0, 1, 2]),
        "SELECT request_id, status, subscriber_id FROM ${subscriber_lookup}",
    )
    ok = cards.to_pandas().dropna()
    assert list(ok.churn_probability) == list(
        published.churn_probability[ok.subscriber_id]
    )
    page = (
        jobs.churn_directory_pages(spark, data_dir, output_dir, "High Risk", 1)
        .toPandas()
        .sort_values("place")
    )
    assert (
        list(page.subscriber_id)
        == sorted(published[published.risk_tier == "High Risk"].index)[:50]
    )


def test_model_review_evaluates_only_held_out_accounts(
    spark, data_dir, output_dir, published, trained
):
    test_set = trained[trained.split == "test"].join(published.contract)
    slices = (
        jobs.churn_model_review(spark, data_dir, output_dir)
        .where("dimension = 'contract'")
        .collect()
    )
    expected = {
        contract: auc(rows.churn, rows.probability)
        for contract, rows in test_set.groupby("contract")
    }
    assert {row.slice: row.auc for row in slices} == pytest.approx(expected)
    case_counts = {
        row["case_group"]: row["cases"]
        for row in read_report(output_dir, "churn/reports/failure_profiles")
    }
    assert (case_counts["all"], case_counts["churned"]) == (
        len(test_set),
        test_set.churn.sum(),
    )
    assert len(read_report(output_dir, "churn/reports/contact_curve")) == 100


def test_tier_summary_and_case_studies_match_published_scores(
    spark, data_dir, output_dir, published
):
    tiers = (
        jobs.churn_tier_summary(spark, data_dir, output_dir)
        .select("risk_tier", "charges_at_risk")
        .collect()
    )
    assert dict(tiers) == pytest.approx(
        published.groupby("risk_tier").monthly_charges.sum().to_dict()
    )
    studies = (
        jobs.churn_case_studies(spark, data_dir, output_dir)
        .orderBy("churn_probability")
        .collect()
    )
    assert [study.band for study in studies] == ["low", "medium", "high"]
    for study in studies:
        assert (
            study.churn_probability == published.churn_probability[study.subscriber_id]
        )
        assert_drivers_sorted(study.drivers)


def test_score_drift_is_detected_only_when_accounts_change(spark, data_dir, tmp_path):
    accounts = read_rows(data_dir, "subscribers")[:1000]
    # Synthetic extracts: the same accounts delivered twice, then all moved to a two-year contract.
    unchanged = [{**row, "refresh_date": date(2023, 4, 1)} for row in accounts] * 2
    drifted = [
        {**row, "refresh_date": date(2023, 7, 1), "contract": "Two year"}
        for row in accounts
    ]
    input_path = tmp_path / "data"
    output_path = f"{tmp_path}/output"
    jobs.churn_score_drift(
        spark,
        write_tables(input_path, subscribers=accounts, subscriber_refreshes=unchanged),
        output_path,
    )
    drift_df = jobs.churn_score_drift(
        spark,
        write_tables(input_path, subscriber_refreshes=unchanged + drifted),
        output_path,
    )
    first, second = sorted(drift_df.collect())
    assert (first.psi, first.status, second.status) == (0, "ok", "retrain")
    assert (
        first.accounts == second.accounts
        and second.mean_probability < first.mean_probability
    )
    assert get_stage_path(output_path, "churn/model").name == "v1"


def test_merge_picks_up_late_arriving_rows(spark, awkward_dir, tmp_path, monkeypatch):
    subscribers_df, extracts_df = (
        read_table(spark, awkward_dir, name)
        for name in ("subscribers", "subscriber_refreshes")
    )
    refreshes.merge_refreshes(
        subscribers_df, extracts_df.where("tenure < 30"), str(tmp_path)
    )
    merged_df = refreshes.merge_refreshes(subscribers_df, extracts_df, str(tmp_path))
    assert_same_rows(
        connect_duckdb(awkward_dir),
        merged_df.toArrow(),
        "FROM ${subscriber_refresh_merge}",
    )
    monkeypatch.setattr(
        refreshes, "merge_batch", lambda *_: pytest.fail("an extract was merged again")
    )
    refreshes.merge_refreshes(
        subscribers_df, extracts_df.union(extracts_df), str(tmp_path)
    )


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    subscribers_df, extracts_df = (
        read_table(spark, awkward_dir, name)
        for name in ("subscribers", "subscriber_refreshes")
    )
    table = refreshes.open_current_table(subscribers_df, str(tmp_path))
    for name in ("early delivery", "second copy"):
        refreshes.merge_batch(
            table, name, extracts_df.where("refresh_date = '2023-07-01'")
        )
    merged_df = refreshes.merge_refreshes(subscribers_df, extracts_df, str(tmp_path))
    assert_same_rows(
        connect_duckdb(awkward_dir),
        merged_df.toArrow(),
        "FROM ${subscriber_refresh_merge}",
    )


def test_challenger_is_promoted_only_if_it_beats_champion(
    spark, data_dir, tmp_path, monkeypatch
):
    accounts = read_rows(data_dir, "subscribers")[:1200]

    def make_extract(month, **transforms):
        return [
            {
                **row,
                "refresh_date": date(2023, month, 1),
                **{name: transform(row) for name, transform in transforms.items()},
            }
            for row in accounts
        ]

    def new_payment_method(_):
        return "Voucher"

    # Synthetic extracts: unchanged, flipped labels, no churners, and no valid accounts.
    extracts = [
        *make_extract(2),
        *make_extract(
            3,
            payment_method=new_payment_method,
            churn=lambda row: "No" if row["churn"] == "Yes" else "Yes",
        ),
        *make_extract(4, payment_method=new_payment_method, churn=lambda _: "No"),
        *make_extract(5, tenure=lambda _: 99),
    ]
    paths = (
        write_tables(
            tmp_path / "data", subscribers=accounts, subscriber_refreshes=extracts
        ),
        f"{tmp_path}/output",
    )
    decisions = jobs.churn_retrain_on_drift(spark, *paths).collect()
    outcomes = [
        (
            row.retrained,
            row.challenger_auc is not None,
            row.promoted,
            row.serving_version,
        )
        for row in decisions
    ]
    assert outcomes == [
        (False, False, False, 1),
        (True, True, True, 2),
        (True, False, False, 2),
        (True, False, False, 2),
    ]
    assert set(
        read_stage(paths[1], "churn/refreshes/2023-04-01/scores").model_version
    ) == {2}

    monkeypatch.setattr(
        retraining,
        "compare_models",
        lambda *_: pytest.fail("a stored decision was made again"),
    )
    assert jobs.churn_retrain_on_drift(spark, *paths).collect() == decisions


def test_tiny_dataset_trains_model_with_configured_tree_count(
    spark, data_dir, duck, tmp_path
):
    valid_ids = set(run_query(duck, "FROM ${valid_subscribers}").subscriber_id)
    accounts = [
        row
        for row in read_rows(data_dir, "subscribers")
        if row["subscriber_id"] in valid_ids
    ][:3]
    session = spark.newSession()
    session.conf.set("spark.patronage.boosting.trees", "2")
    paths = write_tables(tmp_path / "data", subscribers=accounts), f"{tmp_path}/output"
    assert (
        jobs.churn_end_to_end(session, *paths)
        .where("churn_probability BETWEEN 0 AND 1")
        .count()
        == 3
    )
    assert stages.churn_model(Run(session, *paths)).trees.ensemble.getNumTrees == 2


def test_late_rows_reprocess_only_their_refresh_and_later_decisions(
    spark, data_dir, tmp_path
):
    accounts = read_rows(data_dir, "subscribers")[:500]
    session = spark.newSession()
    session.conf.set("spark.patronage.boosting.trees", "1")

    def make_extract(month):
        return [{**row, "refresh_date": date(2023, month, 1)} for row in accounts]

    def run_retraining(extracts):
        input_path = write_tables(tmp_path / "data", subscriber_refreshes=extracts)
        return [
            row.retrained
            for row in jobs.churn_retrain_on_drift(
                session, input_path, f"{tmp_path}/output"
            ).collect()
        ]

    def get_decision_versions(*months):
        return [
            get_stage_path(
                tmp_path / "output", f"churn/refreshes/2023-0{month}-01/decision"
            ).name
            for month in months
        ]

    write_tables(tmp_path / "data", subscribers=accounts)
    extracts = [*make_extract(2), *make_extract(4), *make_extract(6)]
    assert run_retraining(extracts) == [False, False, False]
    # Synthetic late-arriving accounts with a new payment method.
    late_rows = [
        {**row, "subscriber_id": f"late {n}", "payment_method": "Voucher"}
        for n, row in enumerate(make_extract(4)[:50])
    ]
    assert run_retraining(extracts + late_rows) == [
        False,
        True,
        False,
    ] and get_decision_versions(2, 4, 6) == ["v1", "v2", "v2"]
    scores = read_stage(tmp_path / "output", "churn/refreshes/2023-04-01/scores")
    assert scores.subscriber_id.str.startswith("late").any()
    assert run_retraining(extracts + late_rows + make_extract(5)) == [
        False,
        True,
        False,
        False,
    ] and get_decision_versions(4, 6) == ["v2", "v3"]


def test_churn_rate_shift_triggers_recalibration(spark, data_dir, tmp_path):
    accounts = read_rows(data_dir, "subscribers")[:500]
    # Synthetic extracts: one unchanged, and one in which every account churns.
    extracts = [{**row, "refresh_date": date(2023, 2, 1)} for row in accounts]
    extracts += [
        {**row, "refresh_date": date(2023, 3, 1), "churn": "Yes"} for row in accounts
    ]
    input_path = write_tables(
        tmp_path / "data", subscribers=accounts, subscriber_refreshes=extracts
    )
    unchanged, shifted = jobs.churn_recalibration(
        spark, input_path, f"{tmp_path}/output"
    ).collect()
    assert (unchanged.triggered, unchanged.adopted) == (False, False)
    assert (
        shifted.triggered,
        shifted.expected_after,
        shifted.brier_after,
        shifted.adopted,
    ) == (True, 1, 0, True)
    scores = read_stage(
        tmp_path / "output", "churn/refreshes/2023-03-01/recalibrated_scores"
    )
    assert set(scores.churn_probability) == {1}


def test_rank_offers_supports_add_on_and_billing_offers(spark):
    feature_exprs = (
        f"{int(name in ('paperless_billing', 'streaming_tv'))} AS {name}"
        for name in CHURN_FEATURES
    )
    risk_expr = (
        "0.5D - 0.2 * online_backup + 0.1 * paperless_billing - 0.01 * num_services"
    )
    stub_model = SimpleNamespace(
        with_probability=lambda accounts, into: accounts.selectExpr(
            "*", f"{risk_expr} AS {into}"
        )
    )
    ranked_df = rank_offers(
        spark.range(1).selectExpr("id AS subscriber_id", *feature_exprs),
        stub_model,
        SERVICE_OFFERS,
    )
    results = {
        row.offer_name: (row.offer_rank, row.changes_account, row.new_probability)
        for row in ranked_df.collect()
    }
    assert results["online_backup"] == (1, True, pytest.approx(0.38))
    assert results["paper_bill"] == (2, True, pytest.approx(0.49))
    assert results["streaming_tv"] == (8, False, pytest.approx(0.59))
