"""Champion/challenger retraining of the churn model when a refresh has drifted.

Each decision depends only on the refreshes up to and including its own. Late-arriving rows therefore invalidate
their refresh and all later decisions, while earlier decisions remain valid.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from patronage.churn import stages
from patronage.churn.accounts import build_churn_feature_table, clean_accounts
from patronage.churn.model import fit_churn_model, score_accounts, split_subscribers
from patronage.churn.refreshes import CHURN_SHIFT_CONDITION, compute_refresh_drift
from patronage.functions.sql import to_column_map, literal, named
from patronage.models.boosting import Boosting
from patronage.models.calibration import CalibratedClassifier, Calibrator
from patronage.operators.rules import build_range_rules
from patronage.plans import stage
from patronage.plans.run import Run
from patronage.scores.metrics import compare_models


@dataclass(frozen=True)
class RetrainingDecision:
    """Retraining outcome for one refresh. ``serving_since`` is the refresh the serving model was trained on, if any."""

    refresh_date: str | None = None
    retrained: bool = False
    champion_auc: float | None = None
    challenger_auc: float | None = None
    promoted: bool = False
    serving_version: int = 1
    serving_since: str | None = None


_DECISION_SCHEMA = (
    "refresh_date string, retrained boolean, champion_auc double, challenger_auc double, "
    "promoted boolean, serving_version int, serving_since string"
)
_SERVED_SCORES_SCHEMA = (
    "refresh_date date, subscriber_id string, churn int, raw_score double, candidate_probability double, "
    "recalibrated boolean, calibrator_date date, churn_probability double, earlier_probability double"
)


def _read_refreshes(run: Run, last: str, **kwargs: str) -> DataFrame:
    return run.read_periods("subscriber_refreshes", "refresh_date", last, **kwargs)


def _load_refresh_features(run: Run, date: str) -> DataFrame:
    return build_churn_feature_table(
        clean_accounts(_read_refreshes(run, date, first=date)).distinct()
    )


def _declare_history_dependencies(run: Run, date: str) -> None:
    """Register the upstream inputs of the drift triggers and earlier decisions, which stages receive as arguments."""
    stages.churn_model(run)
    _read_refreshes(run, date)


@stage.table("churn/refreshes/{date}/split")
def split_table(run: Run, date: str) -> DataFrame:
    """Split a refresh's valid accounts, holding out a stratified 20% test set."""
    return split_subscribers(_load_refresh_features(run, date))


@stage.model("churn/refreshes/{date}/model", CalibratedClassifier)
def challenger(run: Run, date: str) -> CalibratedClassifier:
    """Train a challenger model on a refresh."""
    return fit_churn_model(
        split_table(run, date=date), Boosting.configured(run.setting)
    )


def _get_challenger_or_none(run: Run, date: str) -> CalibratedClassifier | None:
    return None if split_table(run, date=date).isEmpty() else challenger(run, date=date)


def _get_serving_model(run: Run, decided: RetrainingDecision) -> CalibratedClassifier:
    return (
        challenger(run, date=decided.serving_since)
        if decided.serving_since
        else stages.churn_model(run)
    )


@stage.json_stage("churn/refreshes/{date}/decision", RetrainingDecision)
def decision(
    run: Run, date: str, retrain: bool, before: RetrainingDecision
) -> RetrainingDecision:
    """Compare the challenger with the champion on the refresh's test set, and record which model serves next."""
    _declare_history_dependencies(run, date)
    challenger_model = _get_challenger_or_none(run, date) if retrain else None
    aucs = {}
    if challenger_model:
        test_df = split_table(run, date=date).filter("split = 'test'")
        scored = challenger_model.with_probability(
            _get_serving_model(run, before).with_probability(test_df, "old"), "new"
        )
        aucs = dict(
            compare_models(scored, "churn", {"old": "old", "new": "new"})
            .select("model_name", "auc")
            .collect()
        )
    champion_auc = aucs.get("old")
    challenger_auc = aucs.get("new")
    promoted = (
        None not in (champion_auc, challenger_auc) and challenger_auc > champion_auc
    )
    serving_since = date if promoted else before.serving_since
    return RetrainingDecision(
        date,
        retrain,
        champion_auc,
        challenger_auc,
        promoted,
        before.serving_version + promoted,
        serving_since,
    )


@stage.table("churn/refreshes/{decided.refresh_date}/scores")
def scores(run: Run, decided: RetrainingDecision) -> DataFrame:
    """Score a refresh's accounts with the model selected by its retraining decision."""
    _declare_history_dependencies(run, decided.refresh_date)
    scored = score_accounts(
        _load_refresh_features(run, decided.refresh_date),
        _get_serving_model(run, decided),
    )
    return scored.selectExpr("*", f"{decided.serving_version} AS model_version")


def _compute_drift_triggers(run: Run) -> dict[str, bool]:
    """Return whether each refresh triggers retraining.

    Challengers do not depend on any decision, so all pending ones are trained up front.
    """
    drift = compute_refresh_drift(
        run.read("subscribers"), run.read("subscriber_refreshes")
    )
    triggers = dict(
        sorted(drift.selectExpr("string(refresh_date)", "action = 'retrain'").collect())
    )
    pending_dates = [
        date
        for date, retrain in triggers.items()
        if retrain and not decision.finished(run, date=date)
    ]
    run.together(
        *(partial(_get_challenger_or_none, date=date) for date in pending_dates)
    )
    return triggers


def retrain_on_drift(run: Run) -> DataFrame:
    """Select the serving model for each refresh in date order, rescore each refresh, and return the decisions."""
    decisions: list[RetrainingDecision] = []
    for date, retrain in run.produce(_compute_drift_triggers, stages.metadata).items():
        decisions.append(
            decision(
                run,
                date=date,
                retrain=retrain,
                before=decisions[-1] if decisions else RetrainingDecision(),
            )
        )
    run.together(
        *(partial(scores, decided=refresh_decision) for refresh_decision in decisions)
    )
    decisions_df = run.spark.createDataFrame(
        [astuple(refresh_decision) for refresh_decision in decisions], _DECISION_SCHEMA
    )
    return decisions_df.withColumns(
        to_column_map(refresh_date="date(refresh_date)")
    ).drop("serving_since")


@stage.model("churn/refreshes/{date}/recalibrated_model", CalibratedClassifier)
def recalibrated_model(run: Run, date: str) -> CalibratedClassifier:
    """Refit the initial model's calibrator on a refresh's non-test rows, keeping its trees unchanged."""
    initial_model = stages.churn_model(run)
    scored = initial_model.trees.with_probability(
        split_table(run, date=date).filter("split <> 'test'"), "raw_score"
    )
    return replace(
        initial_model, calibrator=Calibrator.fit(scored, "raw_score", "churn")
    )


@stage.json_stage("churn/refreshes/{date}/recalibration")
def recalibration(run: Run, date: str) -> dict:
    """Compute a refresh's test churn rate, and its mean probability and Brier score before and after recalibration."""
    test_df = split_table(run, date=date).filter("split = 'test'")
    baseline_scored = stages.churn_model(run).with_probability(test_df, "before")
    scored = recalibrated_model(run, date=date).with_probability(
        baseline_scored, "after"
    )
    agg_exprs = ["avg(churn) AS churn_rate"]
    for column in ("before", "after"):
        agg_exprs += [
            f"avg({column}) AS expected_{column}",
            f"avg(pow({column} - churn, 2)) AS brier_{column}",
        ]
    metrics_df = scored.selectExpr(*agg_exprs).selectExpr(
        "*", "(brier_after < brier_before) IS TRUE AS is_better"
    )
    return metrics_df.first().asDict()


@stage.table("churn/refreshes/{date}/recalibrated_scores")
def recalibrated_scores(run: Run, date: str) -> DataFrame:
    """Score a refresh's accounts with its recalibrated model."""
    return score_accounts(
        _load_refresh_features(run, date), recalibrated_model(run, date=date)
    )


def _recalibrate(run: Run, date: str, due: bool) -> dict:
    metrics = recalibration(run, date=date)
    adopted = due and metrics["is_better"]
    if adopted:
        recalibrated_scores(run, date=date)
    return {"refresh_date": date, "triggered": due, **metrics, "adopted": adopted}


def recalibrate_on_shift(run: Run) -> DataFrame:
    """Evaluate a new calibrator per refresh, adopting it if the churn rate has shifted and the Brier score improves."""
    drift = compute_refresh_drift(
        run.read("subscribers"), run.read("subscriber_refreshes")
    )
    triggers = sorted(
        drift.selectExpr(
            "string(refresh_date)", f"({CHURN_SHIFT_CONDITION}) IS TRUE"
        ).collect()
    )
    records = run.together(
        *(
            partial(_recalibrate, date=date, due=triggered)
            for date, triggered in triggers
        )
    )
    schema = (
        "refresh_date string, triggered boolean, churn_rate double, expected_before double, "
        "expected_after double, brier_before double, brier_after double, adopted boolean"
    )
    return run.spark.createDataFrame(records, schema).withColumns(
        to_column_map(refresh_date="date(refresh_date)")
    )


@stage.table("churn/refreshes/{date}/raw_scores")
def raw_scores(run: Run, date: str) -> DataFrame:
    """Compute uncalibrated scores for a refresh's valid accounts with the initial model's trees."""
    scored = stages.churn_model(run).trees.with_probability(
        _load_refresh_features(run, date), "raw_score"
    )
    return scored.selectExpr(
        f"DATE'{date}' AS refresh_date", "subscriber_id", "churn", "raw_score"
    )


@stage.model("churn/refreshes/{date}/calibrator", Calibrator)
def candidate_calibrator(run: Run, date: str) -> Calibrator:
    """Fit a calibrator on all valid accounts in a refresh."""
    return Calibrator.fit(raw_scores(run, date=date), "raw_score", "churn")


def _with_calibrated_probability(
    run: Run, scored: DataFrame, calibrator_date: str | None, output_col: str
) -> DataFrame:
    """Add a probability column using the calibrator from ``calibrator_date``, or the initial model's if it is None."""
    calibrator = (
        candidate_calibrator(run, date=calibrator_date)
        if calibrator_date
        else stages.churn_model(run).calibrator
    )
    return (
        scored.withColumn(output_col, scored.raw_score)
        if calibrator.is_empty
        else calibrator.apply(scored, "raw_score", output_col)
    )


@stage.table(
    "churn/refreshes/{date}/served_scores",
    rules=build_range_rules(churn_probability=(0, 1)),
)
def served_scores(
    run: Run, date: str, earlier: str | None, serving: str | None
) -> DataFrame:
    """Score a refresh with its own candidate calibrator, the previous serving calibrator and the current one."""
    _declare_history_dependencies(run, date)
    scored = _with_calibrated_probability(
        run, raw_scores(run, date=date), date, "candidate_probability"
    )
    annotated = scored.select(
        "*",
        *named(
            recalibrated=str(serving == date),
            calibrator_date=f"date({literal(serving)})",
        ),
    )
    return _with_calibrated_probability(
        run,
        _with_calibrated_probability(run, annotated, serving, "churn_probability"),
        earlier,
        "earlier_probability",
    )


def _get_all_served_scores(run: Run) -> DataFrame:
    def build_served_scores(scoped_run: Run) -> DataFrame:
        drift = compute_refresh_drift(
            scoped_run.read("subscribers"), scoped_run.read("subscriber_refreshes")
        )
        triggers = dict(
            sorted(
                drift.selectExpr(
                    "string(refresh_date)", CHURN_SHIFT_CONDITION
                ).collect()
            )
        )
        candidates = scoped_run.together(
            *(partial(candidate_calibrator, date=date) for date in triggers)
        )
        tasks, serving_date = [], None
        for (date, triggered), candidate in zip(triggers.items(), candidates):
            previous_date = serving_date
            serving_date = (
                date if triggered and not candidate.is_empty else serving_date
            )
            tasks.append(
                partial(
                    served_scores,
                    date=date,
                    earlier=previous_date,
                    serving=serving_date,
                )
            )
        return reduce(
            DataFrame.union,
            scoped_run.together(*tasks),
            scoped_run.spark.createDataFrame([], _SERVED_SCORES_SCHEMA).limit(0),
        )

    return run.once("churn/served_scores", build_served_scores)


@stage.report("churn/reports/calibrators")
def calibrator_report(run: Run) -> DataFrame:
    """Report each refresh's serving calibrator, churn rate, and previous and candidate calibrators' Brier scores."""
    brier_exprs = {
        f"{name}_brier": f"avg(pow({name}_probability - churn, 2))"
        for name in ("earlier", "candidate")
    }
    by_refresh = _get_all_served_scores(run).groupBy(
        "refresh_date", "recalibrated", "calibrator_date"
    )
    return by_refresh.agg(
        *named(accounts="count(*)", churn_rate="avg(churn)", **brier_exprs)
    )


def score_refreshes_with_recalibration(run: Run) -> DataFrame:
    """Score every refresh. A churn rate shift replaces the calibrator for that refresh and all later ones."""
    return run.produce(_get_all_served_scores, calibrator_report).drop(
        "earlier_probability"
    )
