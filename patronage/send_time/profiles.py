"""Customer purchase-habit profiles and recency-frequency segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.money import to_micros, micros_to_rounded_amount
from patronage.functions.sql import array_of, case_when, literal, named
from patronage.functions.statistics import (
    count_edges_below,
    equal_frequency_bin,
    argmax,
)
from patronage.operators.ordering import with_rank
from patronage.plans.execution import materialize

PROFILE_FEATURES = {
    "modal_purchase_hour": "int",
    "modal_purchase_dow": "int",
    "purchase_hour_entropy": "double",
    "avg_daily_txn_count": "double",
    "recency_days": "int",
    "frequency": "bigint",
    "monetary_total": "double",
    "tenure_days": "int",
    "country_uk": "int",
    "unique_products": "bigint",
    "cancellation_rate": "double",
}

# Minimum number of distinct purchase dates for a profile to reliably reflect the customer's habits.
HAS_ENOUGH_HISTORY = "frequency >= 5"

# Segment rules by recency and frequency quartile (4 is best). The first matching rule applies.
SEGMENT_RULES = {
    "Champions": "r_score = 4 AND f_score >= 3",
    "Loyal": "r_score >= 2 AND f_score >= 3",
    "At Risk": "r_score <= 2 AND f_score >= 2",
    "Hibernating": "r_score = 1 AND f_score <= 2",
}
SEGMENTS = (*SEGMENT_RULES, "Other")


def _add_recency(customers_df: DataFrame) -> DataFrame:
    """Add ``recency_days``: the days from each customer's ``last_day`` to the maximum across all customers."""
    customers_df = materialize(customers_df)
    (reference_date,) = customers_df.selectExpr("max(last_day)").first()
    return customers_df.selectExpr(
        "*", f"datediff({literal(reference_date)}, last_day) AS recency_days"
    )


def aggregate_hourly_visits(purchases_df: DataFrame) -> DataFrame:
    """Aggregate line count and spend by customer, day and hour.

    This caps each customer at one row per calendar hour, so large wholesale accounts do not skew the final aggregation.
    """
    return purchases_df.groupBy(
        "customer_id", *named(day="date(invoice_date)", hour="hour(invoice_date)")
    ).agg(*named(lines="count(*)", amount=f"sum({to_micros('quantity * price')})"))


def aggregate_purchase_patterns(visits_df: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_hourly_visits` per customer: lines by hour and weekday, purchase dates and spend."""
    return (
        visits_df.selectExpr(
            "*",
            "weekday(day) AS weekday",
            "dense_rank() OVER (PARTITION BY customer_id ORDER BY day) AS day_no",
        )
        .groupBy("customer_id")
        .agg(
            *named(
                by_hour=array_of(
                    f"sum(if(hour = {hour}, lines, 0))" for hour in range(24)
                ),
                by_weekday=array_of(
                    f"sum(if(weekday = {day}, lines, 0))" for day in range(7)
                ),
                lines="sum(lines)",
                frequency="bigint(max(day_no))",
                monetary_total=micros_to_rounded_amount("sum(amount)"),
                tenure_days="datediff(max(day), min(day))",
                last_day="max(day)",
            )
        )
    )


def build_habit_profiles(purchases_df: DataFrame) -> DataFrame:
    """Compute the eleven profile features for each customer."""
    product_counts_df = purchases_df.groupBy("customer_id").agg(
        *named(unique_products="count(DISTINCT stock_code)")
    )
    return build_profiles_from_visits(
        aggregate_hourly_visits(purchases_df), product_counts_df
    )


def build_profiles_from_visits(
    visits_df: DataFrame, product_counts_df: DataFrame
) -> DataFrame:
    """Compute the profile features from :func:`aggregate_hourly_visits` and per-customer ``unique_products`` counts."""
    entropy_expr = "aggregate(filter(by_hour, n -> n > 0), 0D, (total, n) -> total + n / lines * ln(lines / n))"
    profiles_df = (
        aggregate_purchase_patterns(visits_df)
        .join(product_counts_df, "customer_id")
        .select(
            "*",
            *named(
                modal_purchase_hour=argmax("by_hour"),
                modal_purchase_dow=argmax("by_weekday"),
                purchase_hour_entropy=f"least(1D, {entropy_expr} / ln(24))",
                avg_daily_txn_count="lines / greatest(tenure_days, 1)",
                country_uk="1",
                cancellation_rate="0D",
            ),
        )
    )
    return _add_recency(profiles_df.drop("by_hour", "by_weekday", "lines")).select(
        "customer_id", *PROFILE_FEATURES
    )


def compute_recency_and_frequency(purchases_df: DataFrame) -> DataFrame:
    """Compute only recency and frequency, the two profile features needed for segmentation."""
    days_df = purchases_df.selectExpr(
        "customer_id", "date(invoice_date) AS day"
    ).distinct()
    return _add_recency(
        days_df.groupBy("customer_id").agg(
            *named(frequency="count(*)", last_day="max(day)")
        )
    )


def segment_customers(profiles_df: DataFrame) -> DataFrame:
    """Assign quartile scores and a segment to each customer. Scans ``profiles_df`` more than once.

    Recency is binned at its quartile values. Frequency has too many ties for that, so it is split into
    equal-sized bins by rank, with ties broken by customer ID.
    """
    customers_df = profiles_df.select("customer_id", "recency_days", "frequency")
    (quartiles,) = customers_df.selectExpr(
        "percentile(recency_days, array(0.25, 0.5, 0.75))"
    ).first()
    scores_df = with_rank(customers_df, ["frequency", "customer_id"]).select(
        *customers_df.columns,
        *named(
            r_score=f"4 - {count_edges_below('recency_days', quartiles or [], inclusive=False)}",
            f_score=equal_frequency_bin("rank", "group_size", 4),
        ),
    )
    return scores_df.select("*", *named(rfm_segment=case_when(SEGMENT_RULES, "Other")))
