"""Cohort retention and customer reactivation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.calendar import month_number, month_start, whole_days_between
from patronage.functions.money import to_micros, micros_to_rounded_amount
from patronage.functions.sql import array_of, named, safe_divide
from patronage.retail.periods import DateRange


def build_gap_days_expr(first_event_col: str, last_event_col: str) -> str:
    """Build a window expression for the whole days from the previous date's last event to the current date's first.

    Expects one row per customer and ``day``. Events on the same date are less than a day apart, so only
    gaps between dates can exceed 0 and no event-level window is needed.
    """
    return whole_days_between(
        f"lag({last_event_col}) OVER (PARTITION BY customer_id ORDER BY day)",
        first_event_col,
    )


def compute_cohort_retention(purchases_df: DataFrame) -> DataFrame:
    """Compute the retention rate of each monthly cohort by months since first purchase."""
    active_months_df = purchases_df.select(
        "customer_id", *named(month=month_number("invoice_date"))
    ).distinct()
    cohorts_df = (
        active_months_df.selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_id) AS cohort"
        )
        .groupBy("cohort", *named(month_index="month - cohort"))
        .count()
        .groupBy("cohort")
        .agg(
            *named(active="map_from_entries(collect_list(struct(month_index, count)))")
        )
    )
    # The data is now small enough for a single row: one entry per pair of calendar months.
    cohort_matrix_df = cohorts_df.selectExpr(
        "collect_list(struct(cohort, active)) AS cohorts",
        "array_distinct(flatten(collect_list(map_keys(active)))) AS indices",
    )
    cohort_months_df = cohort_matrix_df.selectExpr(
        "inline(cohorts)", "indices"
    ).selectExpr("*", "explode(indices) AS month_index")
    return cohort_months_df.select(
        *named(
            cohort_month=month_start("cohort"),
            month_index="month_index",
            cohort_size="active[0]",
            active_customers="coalesce(active[month_index], 0)",
            retention="coalesce(active[month_index], 0) / active[0]",
        )
    )


def count_reactivations(
    purchases_df: DataFrame, gap_thresholds: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Count the gaps between a customer's consecutive lines that meet each of ``gap_thresholds``, in days."""
    daily_df = purchases_df.groupBy(
        "customer_id", *named(day="date(invoice_date)")
    ).agg(
        *named(
            lines="count(*)", earliest="min(invoice_date)", latest="max(invoice_date)"
        )
    )
    customer_gaps_df = (
        daily_df.selectExpr(
            "customer_id",
            "lines",
            f"{build_gap_days_expr('earliest', 'latest')} AS gap",
        )
        .groupBy("customer_id")
        .agg(
            *named(
                gaps="sum(lines) - 1",
                **{
                    f"over_{min_days}": f"count_if(gap >= {min_days})"
                    for min_days in gap_thresholds
                },
            )
        )
    )
    totals_expr = array_of(
        f"struct({min_days} AS min_days, coalesce(sum(gaps), 0) AS gaps, coalesce(sum(over_{min_days}), 0) AS long_gaps, "
        f"count_if(over_{min_days} > 0) AS customers, try_divide(sum(over_{min_days}), sum(gaps)) AS reactivation_rate)"
        for min_days in gap_thresholds
    )
    return customer_gaps_df.selectExpr(f"{totals_expr} AS totals").selectExpr(
        "inline(totals)"
    )


def compute_period_overlap(
    purchases_df: DataFrame, observation: DateRange, prediction: DateRange
) -> DataFrame:
    """Compute counts and revenue for retained (both periods), lapsed (first only) and new (second only) customers."""
    amount_expr = to_micros("quantity * price")
    customer_revenue_df = (
        purchases_df.filter(f"{observation.holds} OR {prediction.holds}")
        .groupBy("customer_id")
        .agg(
            *named(
                past=f"sum({amount_expr}) FILTER (WHERE {observation.holds})",
                future=f"sum({amount_expr}) FILTER (WHERE {prediction.holds})",
            )
        )
    )

    def build_group_totals_expr(group_name: str, condition: str) -> str:
        past_sum, future_sum = (
            f"sum({period}) FILTER (WHERE {condition})" for period in ("past", "future")
        )
        return (
            f"struct('{group_name}' AS customer_group, count_if({condition}) AS customers, {micros_to_rounded_amount(past_sum)} AS past_revenue, "
            f"{micros_to_rounded_amount(future_sum)} AS future_revenue, {safe_divide(future_sum, 'sum(future)')} AS future_share)"
        )

    group_exprs = [
        build_group_totals_expr("retained", "past IS NOT NULL AND future IS NOT NULL"),
        build_group_totals_expr("lapsed", "future IS NULL"),
        build_group_totals_expr("new", "past IS NULL"),
    ]
    return customer_revenue_df.select(*named(groups=array_of(group_exprs))).selectExpr(
        "inline(groups)"
    )
