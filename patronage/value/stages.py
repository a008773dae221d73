"""Persisted pipeline stages for the customer lifetime value (CLV) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import literal, named
from patronage.models.boosting import BoostedTrees, Boosting
from patronage.models.shapley import Explainer, feature_importance
from patronage.operators.quantiles import collect_medians
from patronage.operators.reshaping import unpivot
from patronage.operators.rules import (
    any_null,
    build_range_rules,
    require_empty,
    require_rows_per_key,
)
from patronage.operators.skew import join_skewed_dimension
from patronage.operators.splits import sample_rows
from patronage.plans import stage
from patronage.plans.execution import materialize
from patronage.plans.run import Run
from patronage.retail.cleaning import PAID_CLEANING
from patronage.retail.periods import DateRange, get_value_periods
from patronage.value import backtest, features, model, portfolio
from patronage.value.features import BEHAVIOUR_FEATURES, SCORE_FEATURES, VALUE_FEATURES
from patronage.value.probabilistic import (
    add_probabilistic_value,
    build_repeat_histories,
)

BACKGROUND_ROWS = 500
NUM_TOP_CUSTOMERS = 20
PREDICTION_COLUMNS = ("predicted_clv", "mean_baseline", "probabilistic_baseline")


def _check_periods_disjoint(_: Run, lines: DataFrame) -> None:
    days = lines.groupBy(*named(day="date(invoice_date)")).agg(
        *named(
            shared="bool_or(period_name = 'observation') AND bool_or(period_name = 'prediction')"
        )
    )
    require_empty(days.filter("shared"), "a date lies in both periods")


@stage.table(
    "value/clean_lines",
    rules={**PAID_CLEANING.rules, "no_revenue": "line_total <= 0"},
    check=_check_periods_disjoint,
)
def clean_lines(run: Run) -> DataFrame:
    """Return the cleaned, paid invoice lines tagged with their period."""
    return features.clean_lines(
        run.read("retail_lines"), *get_value_periods(run.setting)
    )


@stage.table("value/observation_lines")
def observation_lines(run: Run) -> DataFrame:
    """Filter the cleaned lines to the observation year."""
    return clean_lines(run).filter("period_name = 'observation'")


@stage.report("value/reports/dropped_lines")
def dropped_lines_report(run: Run) -> DataFrame:
    """Report the number of lines dropped by each cleaning rule."""
    return PAID_CLEANING.drop_report(run.read("retail_lines"), clean_lines(run).count())


def purchases(run: Run) -> DataFrame:
    """Return the persisted clean lines if available, else a materialized projection shared by labels and features."""
    if clean_lines.finished(run):
        return clean_lines(run)

    def materialize_purchases(run_view: Run) -> DataFrame:
        prediction_period = DateRange.named("prediction", run_view.setting)
        return materialize(
            features.get_purchases_until(
                run_view.read("retail_lines"), prediction_period, "country"
            )
        )

    return run.once("value/purchases", materialize_purchases)


@stage.table(
    "value/labels",
    rules={
        "label_range": "clv_12m IS NULL OR clv_12m < 0",
        "cold_start": "is_cold_start <> int(n_obs_purchases < 2)",
    },
    check=lambda _, labels_df: require_rows_per_key(labels_df, "customer_id"),
)
def labels(run: Run) -> DataFrame:
    """Build the CLV label and cold-start flag for each observed customer."""
    observation, prediction = get_value_periods(run.setting)
    return features.build_value_labels(
        features.compute_customer_spend(purchases(run), observation, prediction)
    )


@stage.table(
    "value/features",
    rules={
        "complete": any_null(VALUE_FEATURES),
        **build_range_rules(**BEHAVIOUR_FEATURES, **SCORE_FEATURES),
    },
    columns=["customer_id", *VALUE_FEATURES],
)
def feature_table(run: Run) -> DataFrame:
    """Compute the 22 features for each observed customer."""
    observation = DateRange.named("observation", run.setting)
    behaviour_df = materialize(
        features.compute_behaviour_features(purchases(run), observation)
    )
    return behaviour_df.join(
        features.compute_rfm_scores(behaviour_df, "monetary_total"), "customer_id"
    )


@stage.json_stage("value/median_features")
def median_features(run: Run) -> dict:
    """Compute the median of each feature."""
    return collect_medians(feature_table(run), VALUE_FEATURES)


def _get_repeat_customer_labels(run: Run) -> DataFrame:
    return labels(run).filter("is_cold_start = 0").select("customer_id", "clv_12m")


def _get_split_labels(run: Run) -> DataFrame:
    return model.split_customers(_get_repeat_customer_labels(run))


@stage.table("value/training", rules={"no_cold_start": "frequency < 2"})
def training_table(run: Run) -> DataFrame:
    """Join features and labels for repeat customers, each assigned to the 'train' or 'test' split."""
    features_df, labels_df = run.together(feature_table, _get_split_labels)
    return features_df.join(labels_df, "customer_id")


def get_split_rows(run: Run, split: str) -> DataFrame:
    """Return the features and labels of the customers in the given split."""
    return training_table(run).filter(f"split = {literal(split)}")


@stage.model("value/model", BoostedTrees)
def value_model(run: Run) -> BoostedTrees:
    """Fit the boosted-tree CLV model on the training split."""
    return model.fit_value_model(
        get_split_rows(run, "train"), Boosting.configured(run.setting)
    )


@stage.model("value/lapse_model", BoostedTrees)
def lapse_model(run: Run) -> BoostedTrees:
    """Fit the classifier that predicts which customers will not purchase again."""
    return model.fit_lapse_model(
        get_split_rows(run, "train"), Boosting.configured(run.setting)
    )


@stage.table("value/background")
def background(run: Run) -> DataFrame:
    """Sample the training rows used as the background dataset for Shapley values."""
    return sample_rows(get_split_rows(run, "train"), ["customer_id"], BACKGROUND_ROWS)


def explainer(run: Run) -> Explainer:
    """Build a Shapley explainer from the CLV model and its background sample."""
    return Explainer(*run.together(value_model, background))


@stage.json_stage("value/metadata")
def metadata(run: Run) -> dict:
    """Return the feature names, split sizes, and mean and median training label."""
    split_stats_df = training_table(run).agg(
        *named(
            train_rows="count_if(split = 'train')",
            test_rows="count_if(split = 'test')",
            train_mean="avg(if(split = 'train', clv_12m, NULL))",
        )
    )
    median = collect_medians(get_split_rows(run, "train"), ["clv_12m"])["clv_12m"]
    return {
        "features": VALUE_FEATURES,
        **split_stats_df.first().asDict(),
        "train_median": median,
    }


def _add_probabilistic_baseline(run: Run) -> DataFrame:
    histories = build_repeat_histories(training_table(run))
    return add_probabilistic_value(
        histories.filter("split = 'train'"), histories, "probabilistic_baseline"
    )


@stage.table("value/predictions", rules={"complete": any_null(PREDICTION_COLUMNS)})
def predictions(run: Run) -> DataFrame:
    """Score all repeat customers with the model and both baselines."""
    clv_model, model_metadata, customers = run.together(
        value_model, metadata, _add_probabilistic_baseline
    )
    scored_df = model.with_predicted_value(customers, clv_model).select(
        "*", *named(mean_baseline=literal(model_metadata["train_mean"]))
    )
    return scored_df.select("customer_id", "clv_12m", "split", *PREDICTION_COLUMNS)


def _get_test_predictions(run: Run) -> DataFrame:
    return (
        predictions(run).filter("split = 'test'").withColumnRenamed("clv_12m", "future")
    )


@stage.report("value/reports/test_errors")
def errors_report(run: Run) -> DataFrame:
    """Report error metrics and rank correlation for all three predictors on the test split."""
    forecasts = unpivot(
        _get_test_predictions(run),
        ["future"],
        "predictor",
        "past",
        {name: name for name in PREDICTION_COLUMNS},
    )
    return backtest.compute_forecast_errors(forecasts, ["predictor"])


@stage.report("value/reports/test_deciles")
def deciles_report(run: Run) -> DataFrame:
    """Report lift per predicted CLV decile, using the standard deviation of its errors as the prediction range."""
    deciles = backtest.compute_decile_lift(
        _get_test_predictions(run).withColumnRenamed("predicted_clv", "past"), ["past"]
    )
    column_renames = {"mean_past": "mean_predicted", "error_std": "prediction_range"}
    return deciles.drop("ranked_by").withColumnsRenamed(column_renames)


@stage.report("value/reports/feature_importance")
def importance_report(run: Run) -> DataFrame:
    """Rank features by mean absolute Shapley value on the test split."""
    return feature_importance(
        explainer(run).contributions(get_split_rows(run, "test"), [])
    )


@stage.table(
    "value/portfolio_values",
    rules={"value_range": "predicted_clv IS NULL OR predicted_clv < 0"},
)
def portfolio_values(run: Run) -> DataFrame:
    """Predict CLV for every observed customer using the saved model."""
    clv_model, model_metadata = run.together(value_model.saved, metadata)
    return model.predict_portfolio(
        feature_table(run), labels(run), clv_model, model_metadata["train_median"]
    )


@stage.json_stage("value/segment_cutoffs")
def cutoffs(run: Run) -> list[float]:
    """Compute the lower bounds of the portfolio's CLV segments."""
    return model.segment_cutoffs(portfolio_values(run), "predicted_clv")


def _get_percentile_ranks(run: Run) -> DataFrame:
    return model.percentile_ranks(portfolio_values(run))


@stage.table(
    "value/scored_customers", rules=build_range_rules(percentile_rank=(0, 100))
)
def scored_customers(run: Run) -> DataFrame:
    """Return each customer's predicted CLV, segment and percentile rank."""
    clv_df, segment_cutoffs, ranks_df = run.together(
        portfolio_values, cutoffs, _get_percentile_ranks
    )
    segment = named(clv_segment=model.value_segment("predicted_clv", segment_cutoffs))
    return join_skewed_dimension(clv_df, ranks_df, "predicted_clv").select(
        *clv_df.columns, *segment, "percentile_rank"
    )


@stage.report("value/reports/segments")
def segments_report(run: Run) -> DataFrame:
    """Summarize the five CLV segments with the recommended action for each."""
    return portfolio.summarize_segment_actions(scored_customers(run))


@stage.table(
    "value/explorer", rules={"complete": any_null(["top_driver", "recommended_action"])}
)
def explorer(run: Run) -> DataFrame:
    """Return each customer's predicted CLV, top driver, ranks and recommended action."""
    scored_df, clv_explainer = run.together(scored_customers, explainer)
    drivers_df = clv_explainer.with_drivers(feature_table(run), 1).selectExpr(
        "*", "drivers[0].feature AS top_driver"
    )
    return portfolio.build_explorer_rows(scored_df, drivers_df)


@stage.report("value/reports/top_customers")
def top_customers_report(run: Run) -> DataFrame:
    """Report the customers with the highest predicted CLV."""
    return (
        explorer(run).filter(f"value_rank <= {NUM_TOP_CUSTOMERS}").orderBy("value_rank")
    )


def backtested_customers(run: Run) -> DataFrame:
    """Return the test split with predicted CLV and segment columns."""
    test_df = model.with_predicted_value(get_split_rows(run, "test"), value_model(run))
    return test_df.select(
        "*", *named(clv_segment=model.value_segment("predicted_clv", cutoffs(run)))
    )


CLEAN_LINES_SIDE_OUTPUTS = (observation_lines, dropped_lines_report)
MODEL_SIDE_OUTPUTS = (errors_report, deciles_report)
