"""Customer value jobs. Each reads the tables in ``data_dir`` and returns its result.

Jobs that take an ``output_dir`` persist their stage outputs there and reuse completed stages, so jobs
given the same directory share one trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.correlation import compute_correlations
from patronage.operators.histograms import compute_clipped_histograms
from patronage.operators.paging import page_filter, paginate_listings
from patronage.plans.execution import materialize, repartition_for_compute
from patronage.plans.run import Run
from patronage.retail.cohorts import compute_period_overlap
from patronage.retail.periods import DateRange, get_value_periods
from patronage.settings import get_session_settings
from patronage.sources.tables import read_requests, read_table
from patronage.value import (
    backtest,
    features,
    first_orders,
    model,
    monthly,
    portfolio,
    stages,
    tuning,
)
from patronage.value.features import BEHAVIOUR_FEATURES, VALUE_FEATURES
from patronage.value.probabilistic import (
    PurchaseModel,
    add_probabilistic_value,
    build_repeat_histories,
)


def _spend(spark: SparkSession, data_dir: str, with_future: bool = True) -> DataFrame:
    observation, prediction = get_value_periods(get_session_settings(spark))
    lines = read_table(spark, data_dir, "retail_lines")
    purchases = features.get_purchases_until(
        lines, prediction if with_future else observation
    )
    return materialize(
        features.compute_customer_spend(purchases, observation, prediction)
    )


def _load_repeat_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    observation = DateRange.named("observation", get_session_settings(spark))
    purchases = features.get_purchases_until(
        read_table(spark, data_dir, "retail_lines"), observation, "country"
    )
    histories = build_repeat_histories(
        features.compute_order_features(purchases, observation)
    )
    return materialize(
        histories.select(
            "customer_id", "repeat_orders", "tenure_days", "age_days", "mean_order"
        )
    )


def clv_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish known customers' paid product lines, tagged as observation year, prediction year or neither."""
    return Run(spark, data_dir, output_dir).produce(
        stages.clean_lines, *stages.CLEAN_LINES_SIDE_OUTPUTS
    )


def clv_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the prediction-year spend of each customer seen in the observation year."""
    return stages.labels(Run(spark, data_dir, output_dir))


def clv_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feature and training tables; return each customer's eighteen behaviour features."""
    feature_table = Run(spark, data_dir, output_dir).produce(
        stages.feature_table, stages.training_table
    )
    return feature_table.select("customer_id", *BEHAVIOUR_FEATURES)


def clv_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observed customer from 1 to 5 on recency, frequency and spend."""
    return features.compute_rfm_scores(
        _spend(spark, data_dir, with_future=False), "past"
    )


def clv_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the value model; return its predictions with a constant and a probabilistic baseline."""
    return Run(spark, data_dir, output_dir).produce(
        stages.predictions, *stages.MODEL_SIDE_OUTPUTS
    )


def clv_model_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune tree depth, learning rate and tree count by cross-validation; score the test set with the best model."""
    return tuning.held_out_values(Run(spark, data_dir, output_dir))


def clv_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw invoice lines to each customer's predicted value, segment and percentile."""
    run = Run(spark, data_dir, output_dir)
    stages.clean_lines(run)
    return run.produce(
        stages.scored_customers,
        stages.segments_report,
        *stages.CLEAN_LINES_SIDE_OUTPUTS,
        *stages.MODEL_SIDE_OUTPUTS,
    )


def clv_monthly_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the value model on each month's features, and promote it only if it outperforms the serving model."""
    return monthly.retrain_monthly(Run(spark, data_dir, output_dir))


def clv_segment_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore every customer each month with the saved model, and publish those who change segment or lapse."""
    return Run(spark, data_dir, output_dir).produce(monthly.movements, monthly.alerts)


def clv_first_order_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the value of one-time buyers from their single order, instead of assigning them all the median."""
    return Run(spark, data_dir, output_dir).produce(
        first_orders.predictions, first_orders.errors_report
    )


def clv_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each repeat customer's orders over the next year and their probability of being active (BG/NBD)."""
    histories = _load_repeat_histories(spark, data_dir).drop("mean_order")
    forecasts = PurchaseModel.fit(histories).forecast(histories)
    return forecasts.select(
        *histories.columns, "r", "alpha", "a", "b", "expected_purchases", "p_alive"
    )


def clv_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each repeat customer's value as expected order value (Gamma-Gamma) times expected orders."""
    histories = _load_repeat_histories(spark, data_dir)
    forecasts = add_probabilistic_value(histories, histories, "predicted_clv")
    return forecasts.select(
        "customer_id",
        "repeat_orders",
        "mean_order",
        "p",
        "q",
        "v",
        "expected_order",
        "predicted_clv",
    )


def clv_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute feature contributions to each customer's prediction, and report global feature importance."""
    run = Run(spark, data_dir, output_dir)
    explainer = run.produce(stages.explainer, stages.importance_report)
    return explainer.contributions(
        repartition_for_compute(stages.feature_table(run), "customer_id"),
        ["customer_id"],
    )


def clv_what_if(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score, segment and explain the hypothetical customers described in 'value' requests."""
    model_artifacts = Run(spark, data_dir, output_dir).together(
        stages.median_features, stages.explainer, stages.cutoffs
    )
    return model.answer_what_if(
        read_requests(spark, data_dir, "value"), *model_artifacts
    )


def clv_customer_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the predicted value, prediction interval and drivers for each id in 'customer' requests."""
    run = Run(spark, data_dir, output_dir)
    card_inputs = run.together(
        stages.scored_customers,
        stages.feature_table,
        stages.backtested_customers,
        stages.explainer,
    )
    return portfolio.build_value_cards(
        read_requests(spark, data_dir, "customer"), *card_inputs
    )


def clv_portfolio_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize total predicted value, its concentration, and the value of inactive high-value customers."""
    run = Run(spark, data_dir, output_dir)
    return portfolio.compute_portfolio_kpis(
        stages.scored_customers(run), stages.feature_table(run)
    )


def clv_portfolio_explorer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customers ranked by predicted value, with top driver and recommended action, plus a top-20 report."""
    return Run(spark, data_dir, output_dir).produce(
        stages.explorer, stages.top_customers_report
    )


def clv_directory_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing: str | None = None,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate the scored customers at fifty per page, overall and per value segment."""
    page_predicate = page_filter(model.SEGMENT_ACTIONS, listing, page_no)
    scored = stages.scored_customers(Run(spark, data_dir, output_dir))
    return paginate_listings(
        scored, "customer_id", "clv_segment", ["predicted_clv"]
    ).filter(page_predicate)


def risk_adjusted_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each repeat customer's predicted value into risk-adjusted value and value at risk of lapsing."""
    run = Run(spark, data_dir, output_dir)
    return model.adjust_for_risk(
        *run.together(stages.training_table, stages.value_model, stages.lapse_model)
    )


def clv_feature_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations between the value features and the label for repeat customers."""
    feature_table, labels = Run(spark, data_dir, output_dir).together(
        stages.feature_table, stages.labels
    )
    customers = feature_table.join(labels.filter("is_cold_start = 0"), "customer_id")
    return compute_correlations(
        repartition_for_compute(customers, "customer_id"), [*VALUE_FEATURES, "clv_12m"]
    )


def value_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize last year's spend across the five value segments, with the top customers in each."""
    return backtest.summarize_value_segments(_spend(spark, data_dir))


def value_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of next year's revenue comes from new customers, whom the value model cannot score."""
    observation, prediction = get_value_periods(get_session_settings(spark))
    purchases = features.get_purchases_until(
        read_table(spark, data_dir, "retail_lines"), prediction
    )
    return compute_period_overlap(purchases, observation, prediction)


def value_rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of observed customers' recency, frequency and spend, clipped at the 99th percentile."""
    customers = _spend(spark, data_dir, with_future=False).withColumnRenamed(
        "past", "monetary_total"
    )
    histograms = compute_clipped_histograms(
        customers, ["recency_days", "frequency", "monetary_total"]
    )
    return histograms.withColumnRenamed("count", "customers")


def value_label_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of zeros and the upper tail of next year's revenue for cold-start and repeat customers."""
    return backtest.summarize_label_distribution(_spend(spark, data_dir))


def value_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive baseline that a model must outperform: customers repeat last year's spend."""
    return backtest.compute_forecast_errors(_spend(spark, data_dir))


def value_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report next year's revenue and lift per customer decile, ranked by past and by actual spend."""
    return backtest.compute_decile_lift(_spend(spark, data_dir))


def rfm_value_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate next year's revenue by recency and frequency score."""
    spend = _spend(spark, data_dir)
    return backtest.summarize_value_by_scores(
        spend, features.compute_rfm_scores(spend, "past")
    )


def value_by_purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of next year's revenue by past order count."""
    return backtest.summarize_value_by_order_count(_spend(spark, data_dir))
