"""Views of the scored customer portfolio, for account managers and for management."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from patronage.functions.sql import case_when, map_lookup, named, safe_divide
from patronage.models.shapley import Explainer
from patronage.operators.ordering import with_rank
from patronage.operators.requests import parse_customer_ids
from patronage.operators.reshaping import fill_missing_labels
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import materialize
from patronage.value.model import SEGMENT_ACTIONS

INACTIVITY_DAYS = 90


def summarize_segment_actions(scored: DataFrame) -> DataFrame:
    """Return the customer count, predicted value and recommended action for all five segments."""
    aggregates = {
        "customers": "count(*)",
        "mean_value": "avg(predicted_clv)",
        "total_value": "sum(predicted_clv)",
    }
    segment_stats = scored.groupBy("clv_segment").agg(*named(**aggregates))
    all_segments = fill_missing_labels(
        segment_stats,
        ["clv_segment"],
        [(name,) for name in SEGMENT_ACTIONS],
        list(aggregates),
    )
    return all_segments.select(
        "*", *named(recommended_action=map_lookup("clv_segment", SEGMENT_ACTIONS))
    )


def compute_portfolio_kpis(scored: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row with total predicted value, the top decile's share, and totals for inactive high-value customers."""
    customers = scored.join(
        features.select("customer_id", "recency_days"), "customer_id"
    )
    is_inactive_high_value = f"clv_segment IN ('Champions', 'High Value') AND recency_days > {INACTIVITY_DAYS}"
    return with_rank(customers, [desc("predicted_clv"), "customer_id"]).agg(
        *named(
            customers="count(*)",
            total_value="sum(predicted_clv)",
            mean_value="avg(predicted_clv)",
            top_tenth_share=safe_divide(
                "sum(if(rank <= (group_size + 9) div 10, predicted_clv, 0))",
                "sum(predicted_clv)",
            ),
            quiet_valuable_customers=f"count_if({is_inactive_high_value})",
            quiet_value=f"sum(if({is_inactive_high_value}, predicted_clv, 0))",
        )
    )


def build_explorer_rows(scored: DataFrame, explained: DataFrame) -> DataFrame:
    """Return each customer's key features, value, segment, ``top_driver``, overall and segment ranks, and action.

    Segments are contiguous value ranges, so the segment rank is the overall rank offset by the segment's first rank.
    """
    profile_cols = ["customer_id", "recency_days", "frequency", "uk_customer"]
    customers = explained.join(scored, "customer_id").select(
        *profile_cols, "is_cold_start", "predicted_clv", "clv_segment", "top_driver"
    )
    ranked = with_rank(materialize(customers), [desc("predicted_clv"), "customer_id"])
    segment_offsets = ranked.groupBy("clv_segment").agg(*named(first_rank="min(rank)"))
    derived_cols = named(
        value_rank="rank",
        segment_rank="rank - first_rank + 1",
        recommended_action=map_lookup("clv_segment", SEGMENT_ACTIONS),
    )
    return ranked.join(broadcast(segment_offsets), "clv_segment").select(
        *customers.columns, *derived_cols
    )


def build_value_cards(
    requests: DataFrame,
    scored: DataFrame,
    features: DataFrame,
    backtested: DataFrame,
    explainer: Explainer,
) -> DataFrame:
    """Return the predicted value, prediction interval, segment, percentile and drivers for each requested id.

    The interval is plus or minus one standard deviation of the errors on ``backtested`` customers in the same
    segment. Cold-start values do not come from the model, so their interval and drivers are null.
    """
    parsed_requests = parse_customer_ids(requests)
    segment_errors = backtested.groupBy("clv_segment").agg(
        *named(error="stddev_samp(clv_12m - predicted_clv)")
    )
    matched = scored.join(
        parsed_requests.select("customer_id").distinct(), "customer_id"
    ).join(features, "customer_id")
    bound_exprs = {
        "value_low": "predicted_clv - least(predicted_clv, error)",
        "value_high": "predicted_clv + error",
    }
    cards = explainer.with_drivers(
        matched.join(broadcast(segment_errors), "clv_segment", "left")
    ).select(
        *scored.columns,
        *named(
            **{
                name: f"if(is_cold_start = 0 AND error IS NOT NULL, {bound}, NULL)"
                for name, bound in bound_exprs.items()
            }
        ),
        *named(drivers="if(is_cold_start = 0, drivers, NULL)"),
    )
    status = case_when(
        {"invalid": "customer_id IS NULL", "not_found": "predicted_clv IS NULL"}, "ok"
    )
    return join_skewed_dimension(parsed_requests, cards, "customer_id", "left").select(
        "request_id", *named(status=status), *cards.columns
    )
