"""Churn jobs. Each reads the tables in ``data_dir`` and returns its result.

Jobs that take an ``output_dir`` persist their stages there and reuse completed ones, so jobs
run with the same directory share one trained model.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from patronage.churn import (
    accounts,
    exploration,
    fairness,
    lookup,
    refreshes,
    retraining,
    review,
    scenarios,
    stacking,
    stages,
    survival,
    tuning,
)
from patronage.churn.accounts import CHURN_FEATURES
from patronage.churn.explanations import build_risk_cards
from patronage.churn.model import split_subscribers
from patronage.churn.oversampling import lookalikes
from patronage.models.logistic import fit_logistic
from patronage.operators.correlation import compute_correlations
from patronage.operators.paging import page_filter, paginate_listings
from patronage.operators.reshaping import fill_missing_labels
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import materialize, repartition_for_compute
from patronage.plans.run import Run
from patronage.scores.cases import TIER_ACTIONS
from patronage.scores.diagnostics import summarize_risk_tiers
from patronage.sources.tables import read_requests, read_table


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.build_churn_feature_table(
        accounts.clean_accounts(_read_subscribers(spark, data_dir))
    )


def churn_clean_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid accounts as a numeric table, and quarantine invalid ones with the rejection reason."""
    return Run(spark, data_dir, output_dir).produce(
        stages.clean_accounts, stages.quarantine
    )


def churn_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 32 features used to train every churn model."""
    return Run(spark, data_dir, output_dir).produce(
        stages.feature_table, stages.quarantine
    )


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid accounts to reproducible, stratified test, calibration and fit splits and five folds."""
    return split_subscribers(
        accounts.clean_accounts(_read_subscribers(spark, data_dir)).select(
            "subscriber_id", "churn"
        )
    )


def churn_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, calibrate and save the churn model; return its scores with the minimum-cost threshold."""
    scores, metadata = Run(spark, data_dir, output_dir).together(
        stages.predictions, stages.metadata
    )
    return scores.selectExpr(
        "*", f"{metadata['threshold']['threshold_pct']} AS threshold_pct"
    )


def churn_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw accounts to churn probabilities, risk tiers and retention actions."""
    run = Run(spark, data_dir, output_dir)
    run.together(stages.feature_table, stages.quarantine)
    return run.produce(stages.scored_accounts, stages.metadata)


def churn_model_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the churn model on held-out accounts before deployment; return metrics per slice.

    Also publishes reports on calibration, class separation, the largest errors and campaign value.
    """
    return Run(spark, data_dir, output_dir).produce(
        review.slice_quality, *review.SUPPLEMENTARY_REPORTS
    )


def churn_tier_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the account count and monthly charges at risk in each of the four risk tiers."""
    return summarize_risk_tiers(
        review.cases(Run(spark, data_dir, output_dir))
    ).withColumnRenamed("cases", "accounts")


def churn_case_studies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explain the scores of a representative high-, medium- and low-risk account to illustrate model behaviour."""
    return review.case_studies(Run(spark, data_dir, output_dir))


def churn_score_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every refresh with the initial churn model to monitor drift, calibration and error over time."""
    return review.refresh_monitors(Run(spark, data_dir, output_dir))


def churn_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with logistic regression as a baseline for more complex models."""
    features = materialize(_load_features(spark, data_dir))
    model = fit_logistic(features, CHURN_FEATURES, "churn")
    return features.selectExpr(
        "subscriber_id", "churn", f"{model.probability()} AS probability"
    )


def churn_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    oversample: bool = False,
) -> DataFrame:
    """Compute four out-of-fold scores per training account, and report each model's AUC per fold.

    With ``oversample``, the main model uses synthetic churners instead of class weights.
    """
    run = Run(spark, data_dir, output_dir)
    balance = "oversampled" if oversample else "weighted"
    stages.fold_report(run, balance=balance)
    return stages.fold_scores(run, balance=balance)


def churn_model_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune depth, learning rate and tree count on the training folds, then refit, test and save the best model."""
    return tuning.run_hyperparameter_search(Run(spark, data_dir, output_dir))


def churn_stacked_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stack the logistic and tree models into one probability, with feature contributions from both."""
    return Run(spark, data_dir, output_dir).produce(
        stacking.stacked_scores, stacking.stack_report
    )


def churn_survival_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each account's survival curve and its churn risk within one, three and six months."""
    return Run(spark, data_dir, output_dir).produce(
        survival.curves, survival.survival_report
    )


def churn_disparate_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit predicted churn and retention actions across gender, age and family groups before deployment."""
    return Run(spark, data_dir, output_dir).produce(
        fairness.audit, fairness.audit_report
    )


def churn_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a class-balanced training set for each fold by oversampling with synthetic churners."""
    return stages.balanced_folds(Run(spark, data_dir, output_dir))


def subscriber_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's five nearest neighbours and their churn labels, as context for retention calls."""
    clean_df = materialize(accounts.clean_accounts(_read_subscribers(spark, data_dir)))
    pairs = lookalikes(clean_df)
    neighbour_labels = clean_df.selectExpr(
        "subscriber_id AS neighbour_id", "churn AS neighbour_churn"
    )
    return join_skewed_dimension(pairs, neighbour_labels, "neighbour_id").select(
        *pairs.columns, "neighbour_churn"
    )


def churn_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute feature contributions for every account, and publish a human-readable feature importance report."""
    run = Run(spark, data_dir, output_dir)
    explainer = run.produce(stages.explainer, stages.importance_report)
    return explainer.contributions(
        repartition_for_compute(stages.split_table(run), "subscriber_id"),
        ["subscriber_id"],
    )


def churn_what_if(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and explain the hypothetical accounts in 'churn' requests, imputing missing values with medians."""
    artifacts = Run(spark, data_dir, output_dir).together(
        stages.median_account, stages.churn_model, stages.explainer
    )
    return scenarios.answer_what_if(read_requests(spark, data_dir, "churn"), *artifacts)


def retention_offer_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how the change proposed in each 'retention' request would affect the account's churn risk."""
    run = Run(spark, data_dir, output_dir)
    return scenarios.score_offer_requests(
        read_requests(spark, data_dir, "retention"),
        stages.split_table(run),
        stages.churn_model(run),
    )


def retention_offer_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the five standard offers for each account by expected revenue saved."""
    run = Run(spark, data_dir, output_dir)
    return scenarios.rank_offers(stages.split_table(run), stages.churn_model(run))


def retention_service_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank add-ons and billing options for each account by churn risk reduction."""
    run = Run(spark, data_dir, output_dir)
    return scenarios.rank_offers(
        stages.split_table(run), stages.churn_model(run), scenarios.SERVICE_OFFERS
    )


def retention_feature_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the sensitivity of each account's churn risk by changing one editable feature at a time."""
    run = Run(spark, data_dir, output_dir)
    return scenarios.compute_feature_sensitivity(
        stages.split_table(run), stages.churn_model(run)
    )


def retention_changes(
    spark: SparkSession,
    data_dir: str,
    proposals: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Score proposals for existing accounts, each with a ``subscriber_id`` and a ``changes`` map of feature values."""
    run = Run(spark, data_dir, output_dir)
    proposals_with_features = join_skewed_dimension(
        proposals, stages.split_table(run), "subscriber_id"
    )
    return scenarios.score_feature_changes(
        proposals_with_features, stages.churn_model(run), "changes"
    ).drop("churn", "split", "fold")


def subscriber_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the user-entered ids in 'subscriber' requests, with suggestions for partial ids."""
    requests = read_requests(spark, data_dir, "subscriber")
    return lookup.look_up_accounts(
        requests, accounts.filter_valid_accounts(_read_subscribers(spark, data_dir))
    )


def subscriber_risk_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the churn risk, recommended action and drivers for each id in 'subscriber' requests."""
    run = Run(spark, data_dir, output_dir)
    requests = read_requests(spark, data_dir, "subscriber").select(
        "request_id", "typed_id"
    )
    return build_risk_cards(
        requests,
        *run.together(stages.split_table, stages.churn_model, stages.explainer),
    )


def churn_directory_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing: str | None = None,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate scored accounts into call lists of 50 per page, overall and per risk tier."""
    page_condition = page_filter(TIER_ACTIONS, listing, page_no)
    scored = stages.scored_accounts(Run(spark, data_dir, output_dir))
    return paginate_listings(
        scored, "subscriber_id", "risk_tier", ["churn_probability"]
    ).filter(page_condition)


def churn_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate correlation with churn."""
    return exploration.correlations_with_churn(_load_features(spark, data_dir))


def churn_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the encoded columns, including gender and the label, to find redundant ones."""
    clean_df = accounts.clean_accounts(_read_subscribers(spark, data_dir)).drop(
        "subscriber_id"
    )
    correlations = compute_correlations(clean_df, clean_df.columns)
    rounded = correlations.selectExpr(
        "measure_a AS feature_a",
        "measure_b AS feature_b",
        "round(correlation, 9) correlation",
    )
    return fill_missing_labels(
        rounded,
        ["feature_a", "feature_b"],
        itertools.combinations(sorted(clean_df.columns), 2),
        [],
    )


def churn_rate_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by contract, product, payment method, tenure and number of services."""
    return exploration.churn_by_slice(_read_subscribers(spark, data_dir))


def churn_contract_internet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate churn rates by the two strongest predictors, contract and internet service."""
    return exploration.churn_by_contract_and_internet(
        accounts.filter_valid_accounts(_read_subscribers(spark, data_dir))
    )


def churn_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned and retained accounts on tenure, charges and number of services."""
    return exploration.summarize_numerics_by_churn(
        accounts.filter_valid_accounts(_read_subscribers(spark, data_dir))
    )


def subscriber_refresh_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all extracts that have not been merged yet into the stored subscriber table."""
    run = Run(spark, data_dir, output_dir)
    return refreshes.merge_refreshes(
        run.read("subscribers"),
        run.read("subscriber_refreshes"),
        run.path("churn/current_subscribers"),
    )


def subscriber_trajectories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish churn features that track changes in each account's charges, services and contract across extracts."""
    return stages.trajectories(Run(spark, data_dir, output_dir))


def subscriber_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each extract to decide whether the churn model needs monitoring, recalibration or retraining."""
    return refreshes.compute_refresh_drift(
        _read_subscribers(spark, data_dir),
        read_table(spark, data_dir, "subscriber_refreshes"),
    )


def churn_retrain_on_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a challenger on each drifted extract, and promote it only if it outperforms the current model."""
    return retraining.retrain_on_drift(Run(spark, data_dir, output_dir))


def churn_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the initial model's calibrator on each extract; adopt it if churn has shifted and it performs better."""
    return retraining.recalibrate_on_shift(Run(spark, data_dir, output_dir))


def churn_recalibrate_on_shift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore every extract, recalibrating whenever the churn rate shifts by more than five percentage points."""
    return retraining.score_refreshes_with_recalibration(
        Run(spark, data_dir, output_dir)
    )
