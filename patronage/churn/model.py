"""Data splitting, training and scoring for the calibrated churn classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from operator import call

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from patronage.churn.accounts import CHURN_FEATURES, decode_one_hot
from patronage.functions.sql import case_when, map_lookup, named
from patronage.models.boosting import (
    BoostedTrees,
    Boosting,
    fit_ensembles,
    prepare_training_rows,
)
from patronage.models.calibration import CalibratedClassifier, Calibrator
from patronage.operators.ordering import with_random_rank
from patronage.operators.splits import SEED, percent_of_count
from patronage.plans.execution import run_concurrently
from patronage.scores.cases import TIER_ACTIONS, risk_tier

FOLDS = (1, 2, 3, 4, 5)
CHURNER_WEIGHT = 2.77


def split_subscribers(accounts: DataFrame) -> DataFrame:
    """Add ``split`` and ``fold`` columns, stratified by the churn label.

    Within each class, 20% of rows go to 'test', 20% of the rest to 'calibration' and the remainder
    to 'fit'. Non-test rows are also assigned to one of five folds.
    """
    test_size = percent_of_count("group_size", 20)
    calibration_size = percent_of_count(f"group_size - {test_size}", 20)
    split_expr = case_when(
        {
            "test": f"rank <= {test_size}",
            "calibration": f"rank <= {test_size} + {calibration_size}",
        },
        "fit",
    )
    fold_expr = f"if(rank > {test_size}, int(rank % {len(FOLDS)}) + 1, NULL)"
    return with_random_rank(accounts, "subscriber_id", "churn", SEED).select(
        *accounts.columns, *named(split=split_expr, fold=fold_expr)
    )


def _build_weighted_training_rows(train: DataFrame, churner_weight: float) -> DataFrame:
    return prepare_training_rows(
        train,
        ["subscriber_id"],
        CHURN_FEATURES,
        "churn",
        f"if(churn = 1, {churner_weight}, 1)",
    )


def sized_for_churn(train: DataFrame, boosting: Boosting) -> Boosting:
    """Return the config with the tree count selected, so that fits on similar data can share one trial run."""
    if boosting.tolerance is None:
        return boosting
    return boosting.sized(
        GBTClassifier, _build_weighted_training_rows(train, CHURNER_WEIGHT)
    )


def fit_churn_trees(
    train: DataFrame,
    churner_weight: float = CHURNER_WEIGHT,
    boosting: Boosting = Boosting(),
) -> BoostedTrees:
    """Fit the uncalibrated classifier, weighting churners to compensate for class imbalance."""
    return BoostedTrees(
        boosting.fit(
            GBTClassifier, _build_weighted_training_rows(train, churner_weight)
        ),
        CHURN_FEATURES,
    )


def fit_churn_candidates(
    train: DataFrame, configs: Sequence[Boosting]
) -> list[BoostedTrees]:
    """Fit one uncalibrated classifier per config, preparing the training rows only once."""
    ensembles = fit_ensembles(
        configs, GBTClassifier, _build_weighted_training_rows(train, CHURNER_WEIGHT)
    )
    return [BoostedTrees(ensemble, CHURN_FEATURES) for ensemble in ensembles]


def fit_churn_model(
    accounts: DataFrame, boosting: Boosting = Boosting(), outcome_of: Callable = call
) -> CalibratedClassifier:
    """Fit the calibrated churn classifier on all rows outside the test split.

    In-sample scores are overconfident, so the calibrator is fitted on scores from an auxiliary model
    trained without the calibration rows. ``outcome_of`` is passed to :meth:`Boosting.fit_alike`.
    """
    subsets = (
        accounts.filter(condition) for condition in ("split <> 'test'", "split = 'fit'")
    )
    training_sets = run_concurrently(
        accounts.sparkSession,
        *(
            partial(_build_weighted_training_rows, subset, CHURNER_WEIGHT)
            for subset in subsets
        ),
    )
    ensembles = boosting.fit_alike(GBTClassifier, *training_sets, outcome_of=outcome_of)
    main_model, auxiliary_model = (
        BoostedTrees(ensemble, CHURN_FEATURES) for ensemble in ensembles
    )
    holdout_scores = auxiliary_model.with_probability(
        accounts.filter("split = 'calibration'"), "raw_score"
    )
    return CalibratedClassifier(
        main_model, Calibrator.fit(holdout_scores, "raw_score", "churn")
    )


def score_accounts(features: DataFrame, model: CalibratedClassifier) -> DataFrame:
    """Return each account's churn probability, risk tier and recommended action."""
    scored = model.with_probability(features, "churn_probability").select(
        "subscriber_id",
        "tenure",
        "monthly_charges",
        *named(contract=decode_one_hot("contract")),
        "churn_probability",
        *named(risk_tier=risk_tier("churn_probability")),
    )
    return scored.select(
        "*", *named(recommended_action=map_lookup("risk_tier", TIER_ACTIONS))
    )
