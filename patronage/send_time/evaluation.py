"""Offline evaluation of the open-probability model's recommendations against observed opens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import literal, named
from patronage.models.calibration import CalibratedClassifier
from patronage.operators.ordering import first_per_group, ordered_list, top_per_group
from patronage.send_time.engagement import get_best_segment_slots, aggregate_by_slot
from patronage.send_time.model import weekly_heatmaps

IS_FIXED_BLAST_SLOT = "send_dow = 1 AND send_hour = 10"
_SCORE_ORDER = "probability DESC, campaign_id"


def slot_hits(
    test_events: DataFrame,
    profiles: DataFrame,
    segments: DataFrame,
    model: CalibratedClassifier,
    min_sends: int = 3,
) -> DataFrame:
    """Flag whether each customer's best observed slot is among their top three recommended slots."""
    slots = aggregate_by_slot(test_events, ["customer_id"]).selectExpr(
        "*", "sum(sent) OVER (PARTITION BY customer_id) AS test_sends"
    )
    ground_truth = first_per_group(
        slots.filter(f"test_sends >= {min_sends}"),
        ["customer_id"],
        "opens / sent DESC, send_hour, send_dow",
    )
    customers = (
        ground_truth.selectExpr(
            "customer_id",
            "test_sends",
            "send_dow AS truth_dow",
            "send_hour AS truth_hour",
        )
        .join(profiles, "customer_id")
        .join(segments.select("customer_id", "rfm_segment"), "customer_id")
    )
    recommendations = weekly_heatmaps(
        customers,
        model,
        "customer_id",
        ["rfm_segment", "test_sends", "truth_dow", "truth_hour"],
    )
    hit_expr = "exists(top_slots, slot -> slot.send_dow = truth_dow AND slot.send_hour = truth_hour)"
    return recommendations.drop("heatmap").select("*", *named(hit=hit_expr))


def hit_rates(hits: DataFrame) -> DataFrame:
    """Compute the hit rate per segment, with the overall rate under the segment 'all'."""
    rates = hits.rollup("rfm_segment").agg(
        *named(customers="count(*)", hit_rate="avg(int(hit))")
    )
    return rates.fillna("all", ["rfm_segment"])


def ranking_quality(
    scored_events: DataFrame, k_values: Sequence[int] = (3, 5)
) -> DataFrame:
    """Compute precision@k and recall@k of opens among each customer's highest-scored sends."""
    totals = scored_events.groupBy("customer_id").agg(
        *named(sends="count(*)", opens="sum(opened)")
    )
    top_sends = (
        top_per_group(scored_events, ["customer_id"], _SCORE_ORDER, max(k_values))
        .groupBy("customer_id")
        .agg(
            *named(
                best=ordered_list("struct(campaign_id, probability, opened)", "rank")
            )
        )
    )
    rankings = totals.join(top_sends, "customer_id").selectExpr(
        "*", f"explode({literal(k_values)}) AS k"
    )
    opens_at_k = (
        "aggregate(slice(best.opened, 1, k), 0, (total, opened) -> total + opened)"
    )
    return rankings.select(
        "customer_id",
        "k",
        "sends",
        "opens",
        *named(
            top_campaigns="slice(best.campaign_id, 1, k)",
            top_scores="slice(best.probability, 1, k)",
            precision_at_k=f"{opens_at_k} / least(k, sends)",
            recall_at_k=f"try_divide({opens_at_k}, opens)",
        ),
    )


def compare_policies(scored_events: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row of observed open rates under fixed (Tuesday 10:00), per-segment and personalized send times."""
    customer_best = first_per_group(scored_events, ["customer_id"], _SCORE_ORDER)
    segment_best = get_best_segment_slots(segments, scored_events)
    policy_sends = (
        scored_events.filter(IS_FIXED_BLAST_SLOT)
        .selectExpr("'fixed' AS policy", "1L AS sent", "double(opened) AS rate")
        .union(segment_best.selectExpr("'segment'", "slot_sends", "slot_open_rate"))
        .union(customer_best.selectExpr("'personal'", "1L", "double(opened)"))
    )

    def send_count_expr(policy: str) -> str:
        return f"coalesce(sum(if(policy = '{policy}', sent, 0)), 0)"

    def open_rate_expr(policy: str) -> str:
        return f"try_divide(sum(if(policy = '{policy}', sent * rate, 0)), {send_count_expr(policy)})"

    metric_exprs = {
        "fixed_sends": send_count_expr("fixed"),
        "fixed_rate": open_rate_expr("fixed"),
    }
    for policy in ("segment", "personal"):
        metric_exprs[f"{policy}_sends"], metric_exprs[f"{policy}_rate"] = (
            send_count_expr(policy),
            open_rate_expr(policy),
        )
        metric_exprs[f"{policy}_uplift"] = (
            f"{open_rate_expr(policy)} - {open_rate_expr('fixed')}"
        )
    return policy_sends.agg(*named(**metric_exprs))
