"""Tune the churn model's tree depth, learning rate and tree count by cross-validation on the stored folds.

The test set is scored only once, by the best config. Each fold's scores are persisted as a stage, so an
interrupted search resumes at the fold it was processing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame

from patronage.churn import stages
from patronage.churn.model import FOLDS, fit_churn_candidates, fit_churn_trees
from patronage.functions.sql import literal, named
from patronage.functions.statistics import sigmoid
from patronage.models.additive import AdditiveModel
from patronage.models.boosting import BoostedTrees, Boosting
from patronage.models.tuning import (
    run_successive_halving,
    build_search_space,
    group_configs_by_fit,
    select_best_config,
)
from patronage.operators.rules import build_range_rules
from patronage.plans import stage
from patronage.plans.execution import run_concurrently
from patronage.plans.run import Run
from patronage.scores.metrics import compute_auc_by_group


def _score_with_setting(
    accounts: DataFrame,
    model: BoostedTrees | AdditiveModel,
    setting_no: int,
    setting: Boosting,
) -> DataFrame:
    return model.with_output(accounts, "log_odds").select(
        *named(setting_no=str(setting_no)),
        "subscriber_id",
        *named(
            max_depth=str(setting.depth),
            learning_rate=literal(setting.rate),
            trees=str(setting.trees),
        ),
        "fold",
        "churn",
        *named(score=sigmoid("log_odds")),
    )


def _compute_auc_by_setting(scores: DataFrame) -> dict[int, float]:
    return dict(
        compute_auc_by_group(
            scores.withColumnRenamed("churn", "outcome"), ["setting_no"]
        )
        .select("setting_no", "auc")
        .dropna()
        .collect()
    )


@stage.table("churn/tuning/fold_{fold}", rules=build_range_rules(score=(0, 1)))
def fold_scores(run: Run, fold: int, numbers: Sequence[int]) -> DataFrame:
    """Score a fold's accounts with each remaining candidate config, trained on the other folds."""
    accounts = stages.split_table(run)
    search_space = build_search_space(run.setting)
    configs_by_fit = group_configs_by_fit(search_space, numbers)
    validation_df = accounts.filter(f"fold = {fold}")

    def score_configs(
        full_model: BoostedTrees, setting_nos: Sequence[int]
    ) -> DataFrame:
        trees = full_model.terms
        return reduce(
            DataFrame.union,
            (
                _score_with_setting(
                    validation_df,
                    trees.first_trees(search_space[n].trees),
                    n,
                    search_space[n],
                )
                for n in setting_nos
            ),
        )

    fitted = zip(
        fit_churn_candidates(accounts.filter(f"fold <> {fold}"), list(configs_by_fit)),
        configs_by_fit.values(),
    )
    return reduce(
        DataFrame.union,
        run_concurrently(run.spark, *(partial(score_configs, *fit) for fit in fitted)),
    )


def _get_fold_aucs(run: Run) -> Mapping[int, list[float]]:
    """Return each config's AUC on the folds it was evaluated on.

    AUC is undefined for a fold that lacks either class, so every config gets 0.5 there.
    """

    def evaluate_fold(
        run_view: Run, fold: int, numbers: Sequence[int]
    ) -> dict[int, float]:
        return dict.fromkeys(numbers, 0.5) | _compute_auc_by_setting(
            fold_scores(run_view, fold=fold, numbers=numbers)
        )

    def search(run_view: Run) -> dict[int, list[float]]:
        def evaluate_folds(
            folds: Sequence[int], numbers: Sequence[int]
        ) -> list[dict[int, float]]:
            return run_view.together(
                *(partial(evaluate_fold, fold=fold, numbers=numbers) for fold in folds)
            )

        return run_successive_halving(
            list(build_search_space(run_view.setting)), FOLDS, evaluate_folds
        )

    return run.once("churn/tuning/grades", search)


def _select_best_setting(run: Run) -> tuple[int, Boosting]:
    setting_no = select_best_config(_get_fold_aucs(run))
    return setting_no, build_search_space(run.setting)[setting_no]


@stage.report("churn/reports/tuning")
def search_report(run: Run) -> DataFrame:
    """Report each config's per-fold and mean AUC over the folds it was evaluated on."""
    fold_aucs = _get_fold_aucs(run)
    search_space = build_search_space(run.setting)
    rows = [
        (
            n,
            s.depth,
            s.rate,
            s.trees,
            fold_aucs[n],
            fmean(fold_aucs[n]),
            n == select_best_config(fold_aucs),
        )
        for n, s in search_space.items()
    ]
    columns = [
        "setting_no",
        "max_depth",
        "learning_rate",
        "trees",
        "fold_aucs",
        "mean_auc",
        "chosen",
    ]
    return run.spark.createDataFrame(rows, columns).coalesce(1)


@stage.model("churn/tuning/model", BoostedTrees)
def tuned_model(run: Run) -> BoostedTrees:
    """Refit the best config on all rows outside the test set."""
    return fit_churn_trees(
        stages.split_table(run).filter("fold IS NOT NULL"),
        boosting=_select_best_setting(run)[1],
    )


@stage.table("churn/tuning/held_out", rules=build_range_rules(score=(0, 1)))
def held_out_scores(run: Run) -> DataFrame:
    """Score the test accounts with the tuned model."""
    return _score_with_setting(
        stages.split_table(run).filter("fold IS NULL"),
        tuned_model(run),
        *_select_best_setting(run),
    )


@stage.json_stage("churn/reports/tuned_model")
def tuned_metadata(run: Run) -> dict:
    """Return the best config with its cross-validation and test AUC."""
    setting_no, setting = _select_best_setting(run)
    aucs = {
        "mean_auc": fmean(_get_fold_aucs(run)[setting_no]),
        "test_auc": _compute_auc_by_setting(held_out_scores(run)).get(setting_no),
    }
    return {"setting_no": setting_no, "setting": asdict(setting), **aucs}


def run_hyperparameter_search(run: Run) -> DataFrame:
    """Tune, refit and test the model; return all validation and test scores, flagging the best config's as ``chosen``."""
    fold_aucs = run.produce(_get_fold_aucs, search_report, tuned_metadata)
    candidates_by_fold = (
        [
            setting_no
            for setting_no in fold_aucs
            if len(fold_aucs[setting_no]) > fold_index
        ]
        for fold_index in range(len(FOLDS))
    )
    score_dfs = [
        fold_scores(run, fold=fold, numbers=numbers)
        for fold, numbers in zip(FOLDS, candidates_by_fold)
    ]
    return reduce(DataFrame.union, score_dfs, held_out_scores(run)).selectExpr(
        "*", f"setting_no = {select_best_config(fold_aucs)} chosen"
    )
