"""Stacked ensemble of the logistic model and the churn trees, with exact feature contributions.

The meta-model is trained on out-of-fold margins; otherwise it would favour whichever base model overfits more. It is
linear in the two margins, so the stack is a single additive model, and each feature's contribution is the weighted
sum of its contributions in the base models.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame

from patronage.churn import stages
from patronage.churn.accounts import CHURN_FEATURES
from patronage.churn.model import FOLDS, fit_churn_trees
from patronage.functions.sql import named
from patronage.models.additive import AdditiveModel
from patronage.models.logistic import LogisticModel, fit_logistic
from patronage.models.shapley import Explainer
from patronage.operators.rules import DataCheckError, build_range_rules
from patronage.plans import stage
from patronage.plans.execution import run_concurrently, repartition_for_compute
from patronage.plans.run import Run
from patronage.scores.metrics import compare_models

MARGIN_COLUMNS = ["logistic_margin", "main_margin"]


def _to_additive_model(model: LogisticModel) -> AdditiveModel:
    if math.isinf(model.intercept):
        raise DataCheckError("stacking needs churners and others in every training set")
    return AdditiveModel(CHURN_FEATURES, model.intercept, model.weights)


@stage.table("churn/stack/held_margins")
def held_margins(run: Run) -> DataFrame:
    """Compute both base models' out-of-fold margins (log-odds) for every training account."""
    accounts = stages.split_table(run)
    boosting_config = stages.boosting(run)

    def score_fold(fold: int) -> DataFrame:
        train_df = accounts.filter(f"fold <> {fold}")
        trees, logistic = run_concurrently(
            run.spark,
            partial(fit_churn_trees, train_df, boosting=boosting_config),
            partial(fit_logistic, train_df, CHURN_FEATURES, "churn"),
        )
        scored = _to_additive_model(logistic).with_output(
            accounts.filter(f"fold = {fold}"), "logistic_margin"
        )
        return trees.with_output(scored, "main_margin").select(
            "subscriber_id", "churn", *MARGIN_COLUMNS
        )

    return reduce(
        DataFrame.union,
        run_concurrently(run.spark, *(partial(score_fold, fold) for fold in FOLDS)),
    )


@stage.json_stage("churn/stack/blend", LogisticModel)
def blend(run: Run) -> LogisticModel:
    """Fit the logistic meta-model that weights the two margins."""
    return fit_logistic(held_margins(run), MARGIN_COLUMNS, "churn")


@stage.model("churn/stack/model", AdditiveModel)
def stacked_model(run: Run) -> AdditiveModel:
    """Express the stack's log-odds as a single additive model over the features."""
    meta_model, logistic, main_model = run.together(
        blend, stages.logistic_rival, stages.churn_model
    )
    weighted_sum = (
        meta_model.weights["logistic_margin"] * _to_additive_model(logistic)
        + meta_model.weights["main_margin"] * main_model.trees.terms
    )
    return AdditiveModel(CHURN_FEATURES, meta_model.intercept) + weighted_sum


@stage.table("churn/stack/scores", rules=build_range_rules(probability=(0, 1)))
def stacked_scores(run: Run) -> DataFrame:
    """Compute every account's margins, blended probability and feature contributions."""
    explainer = Explainer(*run.together(stacked_model, stages.background))
    oof_margins = (
        held_margins(run)
        .select("subscriber_id", *MARGIN_COLUMNS)
        .toDF("subscriber_id", "held_logistic", "held_main")
    )
    accounts = repartition_for_compute(stages.split_table(run), "subscriber_id").join(
        oof_margins, "subscriber_id", "left"
    )
    scored = _to_additive_model(stages.logistic_rival(run)).with_output(
        accounts, "logistic_margin"
    )
    return explainer.with_contributions(
        stages.churn_model(run).trees.with_output(scored, "main_margin")
    ).select(
        "subscriber_id",
        "churn",
        "fold",
        "held_logistic",
        "held_main",
        *MARGIN_COLUMNS,
        *named(probability=blend(run).probability()),
        "base_value",
        "contributions",
    )


@stage.report("churn/reports/stack")
def stack_report(run: Run) -> DataFrame:
    """Report the test AUC of both base models and their blend."""
    score_columns = {
        "logistic": "logistic_margin",
        "main": "main_margin",
        "blend": "probability",
    }
    return compare_models(
        stacked_scores(run).filter("fold IS NULL"), "churn", score_columns
    ).select("model_name", "cases", "auc")
