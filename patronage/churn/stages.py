"""Persisted pipeline stages used by the churn jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from patronage.churn import accounts, cross_validation, model
from patronage.churn.accounts import BASE_FEATURES, CHURN_FEATURES, CLEAN_COLUMNS
from patronage.churn.explanations import describe_feature_importance
from patronage.churn.oversampling import balanced_training_sets
from patronage.churn.trajectories import build_account_trajectories
from patronage.models.boosting import Boosting
from patronage.models.calibration import CalibratedClassifier
from patronage.models.logistic import LogisticModel, fit_logistic
from patronage.models.shapley import Explainer
from patronage.operators.quantiles import collect_medians
from patronage.operators.rules import (
    DataCheckError,
    any_not_binary,
    any_null,
    build_range_rules,
    get_rejected_rows,
)
from patronage.operators.splits import sample_rows
from patronage.plans import stage
from patronage.plans.execution import run_concurrently
from patronage.plans.run import Run
from patronage.scores import decisions, metrics
from patronage.scores.cases import to_cases

BACKGROUND_ROWS = 200


@stage.table("churn/quarantine")
def quarantine(run: Run) -> DataFrame:
    """Return the invalid accounts with the validation rules they fail."""
    return get_rejected_rows(run.read("subscribers"), accounts.ACCOUNT_VALIDATION_RULES)


def _check_account_counts(run: Run, clean: DataFrame) -> None:
    tables = (clean, quarantine(run), run.read("subscribers"))
    clean_count, rejected_count, input_count = run_concurrently(
        run.spark, *(table.count for table in tables)
    )
    if clean_count + rejected_count != input_count:
        raise DataCheckError(
            f"{clean_count} clean and {rejected_count} quarantined accounts are not the {input_count} delivered"
        )


@stage.table(
    "churn/clean",
    rules={
        "complete": any_null(CLEAN_COLUMNS),
        "binary_flags": any_not_binary(accounts.ENCODED_FLAGS),
    },
    columns=CLEAN_COLUMNS,
    check=_check_account_counts,
)
def clean_accounts(run: Run) -> DataFrame:
    """Filter to valid accounts and encode their columns."""
    return accounts.clean_accounts(run.read("subscribers", verify=True))


@stage.table(
    "churn/features",
    rules={"complete": any_null(CHURN_FEATURES)},
    columns=["subscriber_id", *CHURN_FEATURES, "churn"],
)
def feature_table(run: Run) -> DataFrame:
    """Build the feature table from the persisted clean accounts."""
    return accounts.build_churn_feature_table(clean_accounts(run))


@stage.table("churn/trajectories")
def trajectories(run: Run) -> DataFrame:
    """Compute each account's changes between consecutive snapshots."""
    snapshots = run.read("subscribers"), run.read("subscriber_refreshes")
    return build_account_trajectories(*snapshots, run.setting("subscribers.asOf"))


@stage.table("churn/split")
def split_table(run: Run) -> DataFrame:
    """Return every valid account's features, label, split and fold.

    Reuses the feature table if it is already persisted; otherwise computes the features without persisting that table.
    """
    if feature_table.finished(run):
        return model.split_subscribers(feature_table(run))
    return model.split_subscribers(
        accounts.build_churn_feature_table(
            accounts.clean_accounts(run.read("subscribers"))
        )
    )


def _get_training_rows(run: Run) -> DataFrame:
    return split_table(run).filter("split <> 'test'")


@stage.json_stage("churn/median_account")
def median_account(run: Run) -> dict:
    """Compute the median of each encoded feature."""
    return collect_medians(split_table(run), BASE_FEATURES)


@stage.json_stage("churn/boosting", Boosting)
def boosting(run: Run, trial: Callable[[], Boosting] | None = None) -> Boosting:
    """Return the boosting config, with the number of trees tuned on the training rows.

    A model fit may pass its own tuning step as ``trial``.
    """
    train_df = _get_training_rows(run)
    base_config = Boosting.configured(run.setting)
    return trial() if trial else model.sized_for_churn(train_df, base_config)


@stage.model("churn/model", CalibratedClassifier)
def churn_model(run: Run) -> CalibratedClassifier:
    """Train the calibrated churn classifier."""
    config = (
        boosting(run) if boosting.finished(run) else Boosting.configured(run.setting)
    )
    return model.fit_churn_model(
        split_table(run), config, lambda trial: boosting(run, trial=trial)
    )


@stage.table("churn/background")
def background(run: Run) -> DataFrame:
    """Sample training rows as the background dataset for Shapley explanations."""
    return sample_rows(_get_training_rows(run), ["subscriber_id"], BACKGROUND_ROWS)


def explainer(run: Run) -> Explainer:
    """Build an explainer from the churn classifier's trees and the background sample."""
    classifier, background_df = run.together(churn_model, background)
    return Explainer(classifier.trees, background_df)


@stage.report("churn/reports/feature_importance")
def importance_report(run: Run) -> DataFrame:
    """Rank features by mean absolute contribution on the test set, each with a plain-language description."""
    return describe_feature_importance(
        explainer(run).contributions(split_table(run).filter("split = 'test'"), [])
    )


@stage.json_stage("churn/logistic_rival", LogisticModel)
def logistic_rival(run: Run) -> LogisticModel:
    """Fit a logistic regression baseline on the same rows as the classifier."""
    return fit_logistic(_get_training_rows(run), CHURN_FEATURES, "churn")


@stage.table(
    "churn/predictions",
    rules={"complete": "probability IS NULL", **build_range_rules(probability=(0, 1))},
)
def predictions(run: Run) -> DataFrame:
    """Score every account with the classifier."""
    scored = churn_model(run).with_scores(split_table(run))
    return scored.select("subscriber_id", "churn", "split", "raw_score", "probability")


@stage.table("churn/held_out_predictions")
def held_out_predictions(run: Run) -> DataFrame:
    """Score the test accounts with the classifier and the logistic baseline."""
    main_model, baseline_model = run.together(churn_model, logistic_rival)
    scored = main_model.with_probability(split_table(run).filter("split = 'test'"))
    return scored.selectExpr(
        "subscriber_id",
        "churn",
        "probability",
        f"{baseline_model.probability()} AS rival_score",
    )


@stage.json_stage("churn/metadata")
def metadata(run: Run) -> dict:
    """Build the validation report: features, row counts, test metrics, and the lowest-cost threshold with its saving."""
    test_df = held_out_predictions(run)
    cases = to_cases(test_df, "subscriber_id", "probability", "churn")
    score_exprs = {"constant": "0.5D", "logistic": "rival_score", "main": "probability"}
    split_counts, aucs, test_metrics, best_threshold = run_concurrently(
        run.spark,
        lambda: split_table(run).groupBy("split").count().collect(),
        lambda: metrics.compare_models(test_df, "churn", score_exprs)
        .select("model_name", "auc")
        .collect(),
        lambda: metrics.compute_classification_metrics(cases).first(),
        lambda: decisions.compute_threshold_costs(cases, decisions.COST_PAIRS[:1])
        .filter("is_best")
        .first(),
    )
    return {
        "features": CHURN_FEATURES,
        "rows": dict(split_counts),
        "test_auc": dict(aucs),
        "test_metrics": test_metrics.asDict(),
        "threshold": best_threshold.asDict(),
    }


@stage.table(
    "churn/scored_accounts",
    rules={
        "complete": "churn_probability IS NULL",
        **build_range_rules(churn_probability=(0, 1)),
    },
)
def scored_accounts(run: Run) -> DataFrame:
    """Compute every account's probability, risk tier and action using the saved copy of the model."""
    return model.score_accounts(split_table(run), churn_model.saved(run))


@stage.table("churn/balanced_folds", rules={"complete": any_null(CHURN_FEATURES)})
def balanced_folds(run: Run) -> DataFrame:
    """Build the five cross-validation training sets, balanced by oversampling with synthetic churners."""
    return balanced_training_sets(split_table(run))


@stage.table("churn/cross_validation_{balance}")
def fold_scores(run: Run, balance: str) -> DataFrame:
    """Compute out-of-fold scores. ``balance`` sets the main model's class balancing: 'weighted' or 'oversampled'."""
    balanced_df = balanced_folds(run) if balance == "oversampled" else None
    return cross_validation.out_of_fold_scores(
        split_table(run), balanced_df, boosting(run)
    )


@stage.report("churn/reports/cross_validation_{balance}")
def fold_report(run: Run, balance: str) -> DataFrame:
    """Report each model's AUC per fold."""
    return cross_validation.fold_summary(fold_scores(run, balance=balance))
