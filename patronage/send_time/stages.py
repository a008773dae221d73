"""Persisted pipeline stages for the send-time jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import named
from patronage.functions.statistics import seeded_uniform
from patronage.models.boosting import Boosting
from patronage.models.calibration import CalibratedClassifier
from patronage.models.logistic import LogisticModel, fit_logistic
from patronage.models.shapley import Explainer, feature_importance
from patronage.operators.quantiles import collect_medians
from patronage.operators.rules import (
    any_not_binary,
    any_null,
    build_range_rules,
    require_rows_per_key,
)
from patronage.operators.splits import SEED, sample_rows
from patronage.plans import stage
from patronage.plans.execution import repartition_for_compute
from patronage.plans.run import Run
from patronage.retail.cleaning import DOMESTIC_CLEANING
from patronage.scores import metrics
from patronage.scores.cases import to_cases
from patronage.send_time import evaluation, model, sends, slots
from patronage.send_time.profiles import (
    HAS_ENOUGH_HISTORY,
    PROFILE_FEATURES,
    build_habit_profiles,
    segment_customers,
)
from patronage.send_time.slots import MODEL_FEATURES

BACKGROUND_ROWS = 500


@stage.table("send_time/clean_lines", rules=DOMESTIC_CLEANING.rules)
def clean_lines(run: Run) -> DataFrame:
    """Return the cleaned domestic purchase lines."""
    return DOMESTIC_CLEANING.clean(run.read("retail_lines"))


@stage.report("send_time/reports/dropped_lines")
def dropped_lines_report(run: Run) -> DataFrame:
    """Report the number of lines dropped by each cleaning rule."""
    return DOMESTIC_CLEANING.drop_report(
        run.read("retail_lines"), clean_lines(run).count()
    )


@stage.csv_stage("send_time/clean_lines_csv")
def clean_lines_extract(run: Run) -> DataFrame:
    """Return the cleaned lines, sorted for CSV export."""
    return clean_lines(run).orderBy(
        "customer_id", "invoice_date", "invoice", "stock_code"
    )


@stage.table("send_time/sends", rules=sends.SEND_RULES)
def valid_sends(run: Run) -> DataFrame:
    """Return the deduplicated sends that pass all validation rules."""
    return sends.get_valid_sends(run.read("campaign_sends", verify=True))


@stage.table("send_time/quarantined_sends")
def quarantined_sends(run: Run) -> DataFrame:
    """Return the sends that fail validation, with the rules they violate."""
    return sends.get_invalid_sends(run.read("campaign_sends"))


@stage.report("send_time/reports/send_rules")
def send_rules_report(run: Run) -> DataFrame:
    """Report violation counts per rule and whether the open rate is plausible."""
    return sends.summarize_rule_violations(run.read("campaign_sends"))


@stage.table(
    "send_time/profiles",
    rules={
        "complete": any_null(PROFILE_FEATURES),
        **build_range_rules(purchase_hour_entropy=(0, 1)),
    },
    columns=["customer_id", *PROFILE_FEATURES],
)
def profiles(run: Run) -> DataFrame:
    """Build each customer's habit profile. Reuses ``clean_lines`` if already persisted, but never triggers it."""
    is_persisted = clean_lines.finished(run)
    return build_habit_profiles(
        clean_lines(run)
        if is_persisted
        else DOMESTIC_CLEANING.purchases(run.read("retail_lines"))
    )


@stage.table(
    "send_time/segments", rules=build_range_rules(r_score=(1, 4), f_score=(1, 4))
)
def segments(run: Run) -> DataFrame:
    """Assign a segment to each profiled customer."""
    return segment_customers(profiles(run))


@stage.json_stage("send_time/median_profile")
def median_profile(run: Run) -> dict:
    """Compute the median of each profile feature."""
    return collect_medians(profiles(run), list(PROFILE_FEATURES))


@stage.json_stage("send_time/median_established_profile")
def median_established_profile(run: Run) -> dict:
    """Compute the median of each profile feature over customers with enough purchase history."""
    return collect_medians(
        profiles(run).filter(HAS_ENOUGH_HISTORY), list(PROFILE_FEATURES)
    )


@stage.table(
    "send_time/slot_grid",
    rules={"complete": any_null(MODEL_FEATURES)},
    columns=["customer_id", *MODEL_FEATURES],
    check=lambda _, grid_df: require_rows_per_key(grid_df, "customer_id", slots.SLOTS),
)
def slot_grid(run: Run) -> DataFrame:
    """Expand each profile to one row per weekly send slot."""
    return slots.slot_grid(repartition_for_compute(profiles(run), "customer_id"))


@stage.table(
    "send_time/training_events",
    rules={
        "complete": any_null([*MODEL_FEATURES, "opened"]),
        "binary_label": any_not_binary(["opened"]),
    },
    columns=slots.EVENT_COLUMNS,
)
def training_events(run: Run) -> DataFrame:
    """Return sends with features, label and split. The column check prevents leakage from clicks and purchases."""
    return slots.training_events(*run.together(valid_sends, profiles))


def _get_train_events(run: Run) -> DataFrame:
    return training_events(run).filter("split = 'train'")


def _get_test_events(run: Run) -> DataFrame:
    return training_events(run).filter("split = 'test'")


@stage.model("send_time/model", CalibratedClassifier)
def open_model(run: Run) -> CalibratedClassifier:
    """Fit the calibrated model that predicts email opens."""
    return model.fit_open_model(
        training_events(run), boosting=Boosting.configured(run.setting)
    )


@stage.table("send_time/background")
def background(run: Run) -> DataFrame:
    """Sample training events as the background dataset for Shapley explanations."""
    return sample_rows(_get_train_events(run), ["campaign_id"], BACKGROUND_ROWS)


def explainer(run: Run) -> Explainer:
    """Build an explainer from the open model and its background sample."""
    classifier, background_df = run.together(open_model, background)
    return Explainer(classifier.trees, background_df)


@stage.json_stage("send_time/clock_baseline", LogisticModel)
def clock_baseline(run: Run) -> LogisticModel:
    """Fit a logistic regression baseline on send hour and weekday only."""
    return fit_logistic(_get_train_events(run), ["send_hour", "send_dow"], "opened")


@stage.table("send_time/predictions", rules=build_range_rules(probability=(0, 1)))
def predictions(run: Run) -> DataFrame:
    """Score the validation and test sends with the open model and the baseline."""
    main_model, baseline_model = run.together(open_model, clock_baseline)
    scored_df = main_model.with_scores(
        training_events(run).filter("split IN ('validation', 'test')")
    )
    columns = [
        "campaign_id",
        "customer_id",
        "split",
        "opened",
        "raw_score",
        "probability",
    ]
    return scored_df.select(
        *columns, *named(baseline_score=baseline_model.probability())
    )


def _get_test_cases(run: Run) -> DataFrame:
    return to_cases(
        predictions(run).filter("split = 'test'"),
        "campaign_id",
        "probability",
        "opened",
        "baseline_score",
    )


@stage.report("send_time/reports/model_comparison")
def comparison_report(run: Run) -> DataFrame:
    """Compare the test AUC of a random score, the logistic baseline and the open model."""
    score_exprs = {
        "random": seeded_uniform(SEED, "case_id"),
        "logistic": "baseline_score",
        "main": "score",
    }
    return metrics.compare_models(_get_test_cases(run), "outcome", score_exprs)


@stage.report("send_time/reports/test_metrics")
def metrics_report(run: Run) -> DataFrame:
    """Report the open model's Brier score, confusion matrix counts and ranking metrics."""
    return metrics.compute_classification_metrics(_get_test_cases(run))


@stage.report("send_time/reports/roc_points")
def roc_report(run: Run) -> DataFrame:
    """Report eleven points on the open model's ROC curve."""
    return metrics.roc_points(_get_test_cases(run))


@stage.table("send_time/calibration")
def calibration(run: Run) -> DataFrame:
    """Compare predicted and observed open rates on the test sends."""
    return metrics.compute_calibration_bins(_get_test_cases(run)).withColumnsRenamed(
        {"cases": "sends", "churn_rate": "open_rate"}
    )


@stage.table("send_time/feature_importance")
def importance(run: Run) -> DataFrame:
    """Rank features by mean absolute contribution on the test sends."""
    return feature_importance(explainer(run).contributions(_get_test_events(run), []))


@stage.table(
    "send_time/recommendations",
    rules={"whole_week": "size(heatmap) <> 7 OR size(top_slots) <> 3"},
)
def recommendations(run: Run) -> DataFrame:
    """Compute each customer's heatmap and top slots using the saved copy of the model."""
    return model.recommend_slots(*run.together(profiles, segments, open_model.saved))


@stage.table("send_time/slot_hits")
def slot_hits(run: Run) -> DataFrame:
    """Compare each customer's best slot in the test set with the recommended slots."""
    return evaluation.slot_hits(
        _get_test_events(run), *run.together(profiles, segments, open_model)
    )


@stage.report("send_time/reports/hit_rates")
def hit_rate_report(run: Run) -> DataFrame:
    """Report the hit rate overall and per segment."""
    return evaluation.hit_rates(slot_hits(run))


def scored_events(run: Run) -> DataFrame:
    """Return the training events from all splits with the model's predicted ``probability``."""
    return open_model(run).with_probability(training_events(run))


@stage.table("send_time/ranking_quality")
def ranking_quality(run: Run) -> DataFrame:
    """Compute precision@k and recall@k over each customer's highest-scored sends."""
    return evaluation.ranking_quality(scored_events(run))


@stage.report("send_time/reports/ranking_quality")
def ranking_report(run: Run) -> DataFrame:
    """Report mean precision@k and recall@k across customers."""
    mean_cols = named(
        mean_precision="avg(precision_at_k)", mean_recall="avg(recall_at_k)"
    )
    return ranking_quality(run).groupBy("k").agg(*mean_cols)


CLEAN_LINES_SIDE_OUTPUTS = (dropped_lines_report, clean_lines_extract)
VALID_SENDS_SIDE_OUTPUTS = (quarantined_sends, send_rules_report)
MODEL_SIDE_OUTPUTS = (background, comparison_report, metrics_report, roc_report)
