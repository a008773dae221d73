"""Send-time jobs. Each reads the tables in ``data_dir`` and returns its result.

Jobs that take an ``output_dir`` persist their stages there and reuse completed ones, so jobs
with the same directory share one trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.paging import page_filter, paginate_listings
from patronage.operators.search import suggest_ids
from patronage.plans.run import Run
from patronage.retail.cleaning import DOMESTIC_CLEANING
from patronage.send_time import engagement, evaluation, scenarios, stages, versions
from patronage.send_time.model import explain_best_slots
from patronage.send_time.profiles import (
    SEGMENTS,
    compute_recency_and_frequency,
    segment_customers,
)
from patronage.send_time.sends import summarize_rule_violations, get_valid_sends
from patronage.sources.tables import read_requests, read_table


def _read_domestic_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOMESTIC_CLEANING.purchases(read_table(spark, data_dir, "retail_lines"))


def _sends(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_sends(read_table(spark, data_dir, "campaign_sends"))


def campaign_sends_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid sends, quarantine invalid ones and report the rule violations."""
    return Run(spark, data_dir, output_dir).produce(
        stages.valid_sends, *stages.VALID_SENDS_SIDE_OUTPUTS
    )


def campaign_sends_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw send log's schema and count the violations of each data quality rule."""
    return summarize_rule_violations(
        read_table(spark, data_dir, "campaign_sends", verify=True)
    )


def send_time_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the product purchases of identified domestic customers, the input to their profiles."""
    return Run(spark, data_dir, output_dir).produce(
        stages.clean_lines, *stages.CLEAN_LINES_SIDE_OUTPUTS
    )


def send_time_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a profile of each domestic customer's purchase timing, regularity and volume."""
    return stages.profiles(Run(spark, data_dir, output_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign domestic customers to five segments by purchase recency and frequency."""
    return segment_customers(
        compute_recency_and_frequency(_read_domestic_purchases(spark, data_dir))
    )


def send_time_slot_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the open-probability model's features for every customer and hour of the week."""
    return stages.slot_grid(Run(spark, data_dir, output_dir))


def send_time_training_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish historical sends with features and label, split chronologically for out-of-time evaluation."""
    return stages.training_events(Run(spark, data_dir, output_dir))


def send_time_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, calibrate and save the model; return its predictions on later sends alongside a time-only baseline."""
    return Run(spark, data_dir, output_dir).produce(
        stages.predictions, *stages.MODEL_SIDE_OUTPUTS
    )


def send_time_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, from raw lines and sends to a weekly heatmap and three recommended slots per customer."""
    run = Run(spark, data_dir, output_dir)
    run.together(stages.clean_lines, stages.valid_sends)
    return run.produce(
        stages.recommendations,
        *stages.CLEAN_LINES_SIDE_OUTPUTS,
        *stages.VALID_SENDS_SIDE_OUTPUTS,
        *stages.MODEL_SIDE_OUTPUTS,
    )


def send_time_hit_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each customer's best slot in the test period was among their recommendations."""
    return Run(spark, data_dir, output_dir).produce(
        stages.slot_hits, stages.hit_rate_report
    )


def send_time_ranking_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report precision and recall of opens among each customer's three and five highest-scored sends."""
    return Run(spark, data_dir, output_dir).produce(
        stages.ranking_quality, stages.ranking_report
    )


def send_time_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the calibration of the open-probability model on held-out sends."""
    return stages.calibration(Run(spark, data_dir, output_dir))


def send_time_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the open-probability model's features by importance, with the direction of each effect."""
    return stages.importance(Run(spark, data_dir, output_dir))


def send_policy_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest fixed, per-segment and personalized send times to estimate the uplift from personalization."""
    run = Run(spark, data_dir, output_dir)
    return evaluation.compare_policies(
        *run.together(stages.scored_events, stages.segments)
    )


def send_time_what_if(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend and explain send slots for the customer profiles in 'send_time' requests."""
    model_artifacts = Run(spark, data_dir, output_dir).together(
        stages.median_profile, stages.open_model, stages.explainer
    )
    return scenarios.answer_what_if(
        read_requests(spark, data_dir, "send_time"), *model_artifacts
    )


def send_time_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's best slot with the five features that contribute most to its score."""
    run = Run(spark, data_dir, output_dir)
    return explain_best_slots(
        *run.together(stages.profiles, stages.open_model, stages.explainer)
    )


def send_time_sensitivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a sensitivity analysis of the model by varying a median customer's recency and regularity."""
    run = Run(spark, data_dir, output_dir)
    return scenarios.compute_sensitivity(
        spark, *run.together(stages.median_established_profile, stages.open_model)
    )


def slot_drift_alert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the open-probability model as of each month, and alert when over 20% of the best slots change.

    Each version is trained on all purchases and sends up to the end of its month. Subsequent runs train only
    the months that are new or affected by late-arriving data.
    """
    return versions.slot_changes(
        versions.monthly_best_slots(Run(spark, data_dir, output_dir))
    )


def send_slot_open_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed open rate per weekly slot, with send counts to identify undersampled slots."""
    return engagement.compute_open_rates_by_slot(_sends(spark, data_dir))


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's send-to-purchase funnel and its priority for send-time optimization."""
    return engagement.compute_funnel_by_segment(
        rfm_segments(spark, data_dir), _sends(spark, data_dir)
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's size, engagement and monthly revenue with and without personalized send times."""
    return engagement.summarize_segments(
        rfm_segments(spark, data_dir), _sends(spark, data_dir)
    )


def segment_fallback_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers with fewer than five purchase dates their segment's best slot as a fallback."""
    return engagement.assign_fallback_slots(
        rfm_segments(spark, data_dir), _sends(spark, data_dir)
    )


def slot_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of customers' best slots over time, which determines the retraining frequency."""
    return engagement.compute_best_slot_stability(_sends(spark, data_dir))


def customer_id_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the ten smallest customer ids that contain the search text of each 'customer' request."""
    customers = read_table(spark, data_dir, "retail_lines").select("customer_id")
    return suggest_ids(read_requests(spark, data_dir, "customer"), customers)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the id in each 'customer' request to a customer profile, or return an error status."""
    requests = read_requests(spark, data_dir, "customer")
    return engagement.look_up_customers(
        requests, rfm_segments(spark, data_dir), _sends(spark, data_dir)
    )


def customer_directory_pages(
    spark: SparkSession,
    data_dir: str,
    listing: str | None = None,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate all customers, and each segment, at 50 per page; optionally filter to one listing or page."""
    page_predicate = page_filter(SEGMENTS, listing, page_no)
    return paginate_listings(
        rfm_segments(spark, data_dir), "customer_id", "rfm_segment"
    ).filter(page_predicate)
