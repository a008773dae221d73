"""Per-customer metrics over rolling windows and calendar periods."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.calendar import month_number, month_start
from patronage.functions.money import to_micros, micros_to_rounded_amount
from patronage.functions.sql import listed, literal, named
from patronage.plans.execution import materialize
from patronage.retail.cleaning import IS_CANCELLED
from patronage.retail.trends import IS_SALE
from patronage.sources.versions import replace_partitions

CATEGORY_PREFIX_LENGTH = 2


def rolling_rfm(purchases_df: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute month-end recency, frequency, spend and distinct products per customer over a rolling window.

    Rolling distinct counts are rewritten as sums: each month in which a customer has a given invoice or
    product contributes to later snapshots only until the next month in which it appears.
    """
    grouping_sets = [
        ["customer_id", "month", *extra_keys]
        for extra_keys in ([], ["invoice"], ["stock_code"])
    ]
    monthly_df = (
        purchases_df.select("*", *named(month=month_number("invoice_date")))
        .groupingSets(grouping_sets, "customer_id", "month", "invoice", "stock_code")
        .agg(
            *named(
                amount=f"sum({to_micros('quantity * price')})",
                latest="max(invoice_date)",
            )
        )
    )
    next_occurrence_expr = "lead(month) OVER (PARTITION BY customer_id, invoice, stock_code ORDER BY month)"
    is_total = "invoice IS NULL AND stock_code IS NULL"
    valid_until_expr = f"least(month + {window_months}, if({is_total}, NULL, {next_occurrence_expr})) - 1"
    intervals_df = materialize(
        monthly_df.select("*", *named(until=valid_until_expr))
        .groupBy("customer_id", "month", "until")
        .agg(
            *named(
                invoices="count(invoice)",
                products="count(stock_code)",
                amount=f"sum(if({is_total}, amount, 0D))",
                latest="max(latest)",
            )
        )
    )
    (last_month,) = intervals_df.selectExpr("max(month)").first()
    as_of_expr = f"last_day({month_start('snapshot')})"
    return (
        intervals_df.repartition("customer_id")
        .selectExpr(
            "*",
            f"explode(sequence(month, least(until, {literal(last_month)}))) AS snapshot",
        )
        .groupBy("snapshot", "customer_id")
        .agg(
            *named(
                as_of=as_of_expr,
                recency_days=f"datediff({as_of_expr}, max(latest))",
                frequency="sum(invoices)",
                monetary_total=micros_to_rounded_amount("sum(amount)"),
                unique_products="sum(products)",
            )
        )
        .select(
            "as_of",
            "customer_id",
            "recency_days",
            "frequency",
            "monetary_total",
            "unique_products",
        )
    )


def write_snapshots(
    snapshots_df: DataFrame, path: str, month_ends: Sequence[datetime.date] = ()
) -> DataFrame:
    """Write snapshots partitioned by ``as_of``, overwriting only ``month_ends`` if given, and return the table."""
    selected_df = (
        snapshots_df.filter(f"as_of IN ({listed(month_ends)})")
        if month_ends
        else snapshots_df
    )
    return replace_partitions(selected_df.hint("rebalance", "as_of"), path, "as_of")


def compute_order_behaviour(lines_df: DataFrame) -> DataFrame:
    """Compute each customer's actual cancellation rate, basket metrics and product diversity from raw lines."""
    lines_df = lines_df.filter("customer_id IS NOT NULL")
    invoice_stats_df = (
        lines_df.select("customer_id", "invoice")
        .distinct()
        .groupBy("customer_id")
        .agg(
            *named(
                invoices="count(*)",
                cancelled_invoices=f"count_if({IS_CANCELLED})",
                cancellation_rate=f"count_if({IS_CANCELLED}) / count(*)",
            )
        )
    )
    basket_stats_df = (
        lines_df.filter(IS_SALE)
        .groupBy("customer_id", "stock_code")
        .agg(
            *named(
                lines="count(*)", units="sum(quantity)", revenue="sum(quantity * price)"
            )
        )
        .groupBy("customer_id")
        .agg(
            *named(
                units="sum(units)",
                mean_line_revenue="sum(revenue) / sum(lines)",
                unique_products="count(*)",
                product_categories=f"count(DISTINCT left(stock_code, {CATEGORY_PREFIX_LENGTH}))",
            )
        )
    )
    return invoice_stats_df.join(basket_stats_df, "customer_id", "left").fillna(
        0, ["units", "unique_products", "product_categories"]
    )


def estimate_spend_percentiles(
    purchases_df: DataFrame, percentiles: Sequence[int] = (10, 40, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of customer spend per calendar year, with at most 0.01% rank error."""
    annual_spend_df = purchases_df.groupBy(
        "customer_id", *named(purchase_year="year(invoice_date)")
    ).agg(
        *named(spend=micros_to_rounded_amount(f"sum({to_micros('quantity * price')})"))
    )
    probabilities_expr = literal([percentile / 100 for percentile in percentiles])
    yearly_df = annual_spend_df.groupBy("purchase_year").agg(
        *named(
            customers="count(*)",
            cutoffs=f"percentile_approx(spend, {probabilities_expr}, 10000)",
        )
    )
    cutoffs_df = yearly_df.selectExpr("*", "posexplode(cutoffs) AS (place, cutoff)")
    return cutoffs_df.selectExpr(
        "purchase_year", f"{literal(percentiles)}[place] AS pct", "customers", "cutoff"
    )
