"""Tune the CLV model's depth, learning rate and tree count by cross-validation on the training customers.

Configs are scored on the training loss, the squared error of log revenue; errors in currency units would be dominated
by a few wholesale accounts. The test split is evaluated only once, with the best config. Each fold's errors are
persisted as a stage, so an interrupted search resumes from the fold that was in progress.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from patronage.functions.sql import literal, named
from patronage.models.boosting import BoostedTrees, Boosting
from patronage.models.tuning import (
    run_successive_halving,
    build_search_space,
    group_configs_by_fit,
    select_best_config,
)
from patronage.operators.ordering import with_rank
from patronage.operators.rules import DataCheckError
from patronage.plans import stage
from patronage.plans.execution import run_concurrently
from patronage.plans.run import Run
from patronage.value.model import fit_value_model, with_predicted_value
from patronage.value.stages import get_split_rows

FOLDS = (1, 2, 3, 4, 5)


def assign_stratified_folds(customers: DataFrame) -> DataFrame:
    """Assign folds round-robin in ascending revenue order, so large accounts are spread evenly across folds."""
    ranked_df = with_rank(
        customers, ["clv_12m", xxhash64("customer_id"), "customer_id"]
    )
    return ranked_df.selectExpr(
        *customers.columns, f"int(rank % {len(FOLDS)}) + 1 AS fold"
    )


def _check_enough_customers_for_folds(run: Run, customers: DataFrame) -> None:
    if customers.count() < len(FOLDS):
        raise DataCheckError(f"tuning needs at least {len(FOLDS)} training customers")


@stage.table("value/tuning/folds", check=_check_enough_customers_for_folds)
def folds(run: Run) -> DataFrame:
    """Return the training customers with their fold assignments."""
    return assign_stratified_folds(get_split_rows(run, "train"))


@stage.table("value/tuning/fold_{fold}", rules={"complete": "error IS NULL"})
def fold_errors(run: Run, fold: int, numbers: Sequence[int]) -> DataFrame:
    """Compute the mean validation ``error`` on ``fold`` for each remaining config, training on the other folds."""
    customers = folds(run)
    search_space = build_search_space(run.setting)

    def fit_and_score(largest_config: Boosting, config_ids: Sequence[int]) -> DataFrame:
        trees = fit_value_model(
            customers.filter(f"fold <> {fold}"), largest_config
        ).terms

        def compute_errors(config_id: int) -> DataFrame:
            scored_df = trees.first_trees(search_space[config_id].trees).with_output(
                customers.filter(f"fold = {fold}"), "output"
            )
            return scored_df.select(
                *named(
                    setting_no=str(config_id), error="pow(output - log1p(clv_12m), 2)"
                )
            )

        return reduce(DataFrame.union, map(compute_errors, config_ids))

    fit_tasks = (
        partial(fit_and_score, *group)
        for group in group_configs_by_fit(search_space, numbers).items()
    )
    return (
        reduce(DataFrame.union, run_concurrently(run.spark, *fit_tasks))
        .groupBy("setting_no")
        .agg(*named(error="avg(error)"))
    )


@stage.json_stage("value/tuning/search")
def search(run: Run) -> list[dict]:
    """Run successive halving and return each config's errors on its evaluated folds, flagging the best as ``chosen``."""

    def score_configs(
        fold_ids: Sequence[int], config_ids: Sequence[int]
    ) -> list[dict[int, float]]:
        error_dfs = run.together(
            *(partial(fold_errors, fold=fold, numbers=config_ids) for fold in fold_ids)
        )
        return [
            dict(df.selectExpr("setting_no", "-error").collect()) for df in error_dfs
        ]

    search_space = build_search_space(run.setting)
    scores = run_successive_halving(list(search_space), FOLDS, score_configs)
    return [
        {
            "setting_no": config_id,
            "max_depth": config.depth,
            "learning_rate": config.rate,
            "trees": config.trees,
            "fold_errors": [-score for score in scores[config_id]],
            "mean_error": -fmean(scores[config_id]),
            "chosen": config_id == select_best_config(scores),
        }
        for config_id, config in search_space.items()
    ]


def _get_best_params(run: Run) -> Boosting:
    return build_search_space(run.setting)[
        next(entry["setting_no"] for entry in search(run) if entry["chosen"])
    ]


@stage.model("value/tuning/model", BoostedTrees)
def tuned_model(run: Run) -> BoostedTrees:
    """Refit the model on all training customers using the best config."""
    return fit_value_model(folds(run), _get_best_params(run))


@stage.table("value/tuning/held_out", rules={"complete": "predicted_clv IS NULL"})
def held_out_values(run: Run) -> DataFrame:
    """Score the test customers with the tuned model and add its hyperparameters as columns."""
    best_config = _get_best_params(run)
    scored_df = with_predicted_value(get_split_rows(run, "test"), tuned_model(run))
    param_cols = named(
        max_depth=str(best_config.depth),
        learning_rate=literal(best_config.rate),
        trees=str(best_config.trees),
    )
    return scored_df.select("customer_id", "clv_12m", "predicted_clv", *param_cols)
