"""Descriptive engagement metrics by segment, customer and slot, computed directly from the send log.

Sends are pre-aggregated per customer before the join to segments, so a customer with many sends does not
skew the join.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from patronage.functions.sql import case_when, literal, named
from patronage.operators.ordering import first_per_group
from patronage.operators.quantiles import collect_medians
from patronage.operators.requests import parse_customer_ids
from patronage.operators.reshaping import fill_missing_labels
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import materialize
from patronage.send_time.profiles import HAS_ENOUGH_HISTORY
from patronage.send_time.sends import (
    build_funnel_count_columns,
    build_funnel_rate_columns,
)
from patronage.send_time.slots import INDUSTRY_OPEN_RATES

SLOT_KEY = ("send_dow", "send_hour")


@dataclass(frozen=True)
class BusinessCase:
    """Assumptions for projecting monthly email revenue with fixed and with personalized send times."""

    sends_per_month: int = 4
    blanket_open_rate: float = 0.232
    personal_open_rate: float = 0.38
    click_rate: float = 0.35
    purchase_rate: float = 0.12
    order_value: float = 35.0

    def revenue_per_customer(self, open_rate: float) -> float:
        """Return the expected monthly revenue per customer at the given open rate."""
        return (
            self.sends_per_month
            * open_rate
            * self.click_rate
            * self.purchase_rate
            * self.order_value
        )


def _compute_customer_funnels(segments: DataFrame, sends: DataFrame) -> DataFrame:
    """Add funnel counts to every segmented customer, defaulting to 0 for customers with no sends."""
    return segments.join(
        sends.groupBy("customer_id").agg(*build_funnel_count_columns()),
        "customer_id",
        "left",
    ).fillna(0)


def aggregate_by_slot(sends: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count sends and opens per group and weekly slot."""
    slot_cols = named(send_dow="int(send_dow)", send_hour="int(send_hour)")
    return sends.groupBy(*group_cols, *slot_cols).agg(
        *named(sent="count(*)", opens="sum(opened)")
    )


def compute_open_rates_by_slot(sends: DataFrame) -> DataFrame:
    """Return all 168 slots with the observed open rate (null if no sends) and the hour's industry benchmark."""
    slots = fill_missing_labels(
        aggregate_by_slot(sends, []),
        SLOT_KEY,
        itertools.product(range(7), range(24)),
        ["sent", "opens"],
    )
    rate_cols = named(
        open_rate="try_divide(opens, sent)",
        industry_open_rate=f"{literal(INDUSTRY_OPEN_RATES)}[send_hour]",
    )
    return slots.select("*", *rate_cols)


def compute_funnel_by_segment(segments: DataFrame, sends: DataFrame) -> DataFrame:
    """Compute funnel metrics for each segment with sends, and a priority score: the expected number of non-openers."""
    sum_exprs = {
        count_col: f"sum({count_col})"
        for count_col in ("sent", "opens", "clicks", "purchases")
    }
    funnels = (
        _compute_customer_funnels(segments, sends)
        .groupBy("rfm_segment")
        .agg(*named(customers="count(*)", **sum_exprs))
    )
    return (
        funnels.filter("sent > 0")
        .select("*", *build_funnel_rate_columns())
        .selectExpr("*", "customers * (1 - open_rate) AS priority_score")
    )


def summarize_segments(
    segments: DataFrame, sends: DataFrame, assumptions: BusinessCase = BusinessCase()
) -> DataFrame:
    """Compute the size, mean open rate, mean recency and projected monthly revenue of each segment."""
    return (
        _compute_customer_funnels(segments, sends)
        .select("*", *build_funnel_rate_columns())
        .groupBy("rfm_segment")
        .agg(
            *named(
                customers="count(*)",
                mean_open_rate="avg(open_rate)",
                mean_recency_days="avg(recency_days)",
                baseline_revenue=f"count(*) * {literal(assumptions.revenue_per_customer(assumptions.blanket_open_rate))}",
                personal_revenue=f"count(*) * {literal(assumptions.revenue_per_customer(assumptions.personal_open_rate))}",
            )
        )
    )


def get_best_segment_slots(segments: DataFrame, sends: DataFrame) -> DataFrame:
    """Return the slot with the highest observed open rate for each segment with sends (at most five rows)."""
    slots = (
        aggregate_by_slot(sends, ["customer_id"])
        .join(segments.select("customer_id", "rfm_segment"), "customer_id")
        .groupBy("rfm_segment", *SLOT_KEY)
        .agg(*named(slot_sends="sum(sent)", slot_open_rate="sum(opens) / sum(sent)"))
    )
    return first_per_group(
        slots, ["rfm_segment"], "slot_open_rate DESC, send_dow, send_hour"
    )


def assign_fallback_slots(segments: DataFrame, sends: DataFrame) -> DataFrame:
    """Assign customers with insufficient history their segment's best slot."""
    cold_start_customers = segments.filter(f"NOT {HAS_ENOUGH_HISTORY}")
    slots = cold_start_customers.join(
        broadcast(get_best_segment_slots(segments, sends)), "rfm_segment", "left"
    )
    return slots.select(
        "customer_id", "rfm_segment", *SLOT_KEY, "slot_sends", "slot_open_rate"
    )


def compute_best_slot_stability(sends: DataFrame) -> DataFrame:
    """Compare each customer's best slot in the first and second half of the log, and add the overall match rate."""
    sends = materialize(
        sends.selectExpr(
            "customer_id", "unix_micros(send_datetime) AS moment", *SLOT_KEY, "opened"
        )
    )
    split_sends = sends.selectExpr(
        "*",
        f"moment <= {literal(collect_medians(sends, ['moment'])['moment'])} AS is_early",
    )
    slots = aggregate_by_slot(split_sends, ["customer_id", "is_early"]).repartition(
        "customer_id"
    )
    pivot_exprs = {
        f"{half}_{slot_field}": f"max(if({condition}, send_{slot_field}, NULL))"
        for half, condition in (("early", "is_early"), ("late", "NOT is_early"))
        for slot_field in ("dow", "hour")
    }
    customers = materialize(
        first_per_group(
            slots, ["customer_id", "is_early"], "opens / sent DESC, send_dow, send_hour"
        )
        .groupBy("customer_id")
        .agg(*named(**pivot_exprs))
        .dropna()
        .selectExpr("*", "early_dow = late_dow AND early_hour = late_hour AS same_slot")
    )
    return customers.withColumn(
        "stability_rate", customers.selectExpr("avg(int(same_slot))").scalar()
    )


def look_up_customers(
    requests: DataFrame, segments: DataFrame, sends: DataFrame
) -> DataFrame:
    """Return a lookup status for each requested customer id, with profile fields if there is enough history."""
    profiles = _compute_customer_funnels(segments, sends).select(
        "*", *build_funnel_rate_columns()
    )
    error_conditions = {
        "invalid": "customer_id IS NULL",
        "not_found": "rfm_segment IS NULL",
        "insufficient_history": f"NOT {HAS_ENOUGH_HISTORY}",
    }
    profile_exprs = {
        name: f"if({HAS_ENOUGH_HISTORY}, {name}, NULL)"
        for name in ("rfm_segment", "recency_days", "frequency", "open_rate")
    }
    joined = join_skewed_dimension(
        parse_customer_ids(requests), profiles, "customer_id", "left"
    )
    return joined.select(
        "request_id",
        *named(status=case_when(error_conditions, "ok")),
        "customer_id",
        *named(**profile_exprs),
    )
