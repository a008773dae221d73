"""Customer value features from the observation year, and labels from the prediction year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from patronage.functions.money import (
    to_micros,
    micros_to_rounded_amount,
    micros_to_amount,
)
from patronage.functions.sql import flag, literal, named, safe_divide
from patronage.functions.statistics import equal_frequency_bin
from patronage.operators.ordering import with_rank
from patronage.operators.reshaping import unpivot
from patronage.retail.cleaning import HOME_COUNTRY, PAID_CLEANING
from patronage.retail.cohorts import build_gap_days_expr
from patronage.retail.periods import DateRange, period_name

DAYS_PER_MONTH = 30.44
_LINE_AMOUNT_EXPR = to_micros("quantity * price")
_LINE_AGGREGATES = {
    "lines": "count(*)",
    "units": "sum(quantity)",
    "amount": f"sum({_LINE_AMOUNT_EXPR})",
    "at_home": f"count_if(country = '{HOME_COUNTRY}')",
    "in_q4": "count_if(quarter(invoice_date) = 4)",
    "on_weekends": "count_if(weekday(invoice_date) >= 5)",
    "in_evenings": "count_if(hour(invoice_date) >= 17)",
}
_ROLLUP_AGGREGATES = {name: f"sum({name})" for name in _LINE_AGGREGATES} | {
    "earliest": "min(earliest)",
    "latest": "max(latest)",
}

# Valid (min, max) range of each feature; None means no upper bound.
BEHAVIOUR_FEATURES = {
    "recency_days": (0, None),
    "frequency": (1, None),
    "monetary_total": (0, None),
    "monetary_avg": (0, None),
    "monetary_max": (0, None),
    "tenure_days": (0, None),
    "purchase_velocity": (0, None),
    "inter_purchase_days_avg": (0, None),
    "inter_purchase_days_std": (0, None),
    "unique_products": (1, None),
    "cancellation_rate": (0, 1),
    "avg_quantity_per_item": (1, None),
    "uk_customer": (0, 1),
    "acquisition_month": (1, 12),
    "acquisition_quarter": (1, 4),
    "purchased_in_q4": (0, 1),
    "weekend_purchase_ratio": (0, 1),
    "evening_purchase_ratio": (0, 1),
}
SCORE_FEATURES = {
    "rfm_recency_score": (1, 5),
    "rfm_frequency_score": (1, 5),
    "rfm_monetary_score": (1, 5),
    "rfm_combined_score": (3, 15),
}
VALUE_FEATURES = (*BEHAVIOUR_FEATURES, *SCORE_FEATURES)


def clean_lines(
    lines: DataFrame, observation: DateRange, prediction: DateRange
) -> DataFrame:
    """Return paid product lines from all countries, with ``line_total`` and ``period_name`` added."""
    derived_cols = named(
        line_total="quantity * price", period_name=period_name(observation, prediction)
    )
    return PAID_CLEANING.clean(lines).select("*", *derived_cols)


def get_purchases_until(
    lines: DataFrame, period: DateRange, *extra_columns: str
) -> DataFrame:
    """Return paid purchases up to the end of ``period``.

    Deduplication keeps the earliest line, so later lines can be filtered out before cleaning.
    """
    return PAID_CLEANING.purchases(lines.filter(period.not_over), *extra_columns)


def compute_customer_spend(
    purchases: DataFrame, observation: DateRange, prediction: DateRange
) -> DataFrame:
    """Compute each observed customer's recency, invoice count (``frequency``), and ``past`` and ``future`` spend."""
    lines = purchases.select(
        "*", *named(amount=_LINE_AMOUNT_EXPR, latest="invoice_date")
    )
    return compute_spend_from_parts(lines, observation, prediction)


def compute_spend_from_parts(
    invoice_parts: DataFrame, observation: DateRange, prediction: DateRange
) -> DataFrame:
    """Compute the result of :func:`compute_customer_spend` from partial invoice aggregates.

    Each part needs an ``amount`` and its ``latest`` line timestamp, and must not span a period boundary.
    """
    parts_in_periods = invoice_parts.filter(
        f"{observation.holds} OR {prediction.holds}"
    )
    invoices = parts_in_periods.groupBy(
        "customer_id",
        *named(observed_invoice=f"if({observation.holds}, invoice, NULL)"),
    ).agg(*named(amount="sum(amount)", latest="max(latest)"))
    customers = invoices.groupBy("customer_id").agg(
        *named(
            recency_days=observation.days_since(
                "max(nvl2(observed_invoice, latest, NULL))"
            ),
            frequency="count(observed_invoice)",
            past=micros_to_rounded_amount("sum(nvl2(observed_invoice, amount, 0D))"),
            future=micros_to_rounded_amount("sum(nvl2(observed_invoice, 0D, amount))"),
        )
    )
    return customers.filter("frequency > 0")


def build_value_labels(spend: DataFrame) -> DataFrame:
    """Build the revenue label and a cold-start flag for customers with a single invoice."""
    return spend.select(
        "customer_id",
        *named(
            n_obs_purchases="frequency",
            clv_12m="future",
            is_cold_start=flag("frequency < 2"),
        ),
    )


def _aggregate_invoices(purchases: DataFrame, *extra_group_cols: Column) -> DataFrame:
    aggregates = named(
        **_LINE_AGGREGATES, earliest="min(invoice_date)", latest="max(invoice_date)"
    )
    return purchases.groupBy("customer_id", "invoice", *extra_group_cols).agg(
        *aggregates
    )


def aggregate_monthly_invoice_parts(purchases: DataFrame) -> DataFrame:
    """Aggregate lines by invoice and month, with ``invoice_date`` truncated to the first day of the month."""
    invoice_parts = _aggregate_invoices(
        purchases, *named(month="date_trunc('month', invoice_date)")
    )
    return invoice_parts.withColumnRenamed("month", "invoice_date")


def compute_product_count_deltas(purchases: DataFrame) -> DataFrame:
    """Compute the ``change`` per ``month`` in each customer's trailing twelve-month distinct product count.

    A purchase counts until it is twelve months old. To avoid double counting, it only starts to count once
    the previous purchase of the same product has left the window.
    """
    product_months = purchases.select(
        "customer_id", "stock_code", *named(month="trunc(invoice_date, 'month')")
    ).distinct()
    prev_month_expr = (
        "lag(month) OVER (PARTITION BY customer_id, stock_code ORDER BY month)"
    )
    intervals = product_months.select(
        "*", *named(first=f"greatest(month, add_months({prev_month_expr}, 12))")
    )
    deltas = intervals.selectExpr(
        "customer_id",
        "stock_code",
        "stack(2, first, 1, add_months(month, 12), -1) AS (month, step)",
    )
    return deltas.groupBy("customer_id", "month").agg(
        *named(change="sum(nvl2(stock_code, step, 0))")
    )


def _aggregate_customer_orders(invoices: DataFrame) -> DataFrame:
    """Aggregate line totals, invoice totals and inter-purchase gaps per customer.

    Invoices are pre-aggregated by day, so each customer's window partition has at most one row per date.
    """
    return (
        invoices.groupBy("customer_id", *named(day="date(earliest)"))
        .agg(
            *named(
                **_ROLLUP_AGGREGATES,
                invoices="count(*)",
                largest="max(amount)",
                last_placed="max(earliest)",
            )
        )
        .selectExpr("*", f"{build_gap_days_expr('earliest', 'last_placed')} AS gap")
        .groupBy("customer_id")
        .agg(
            *named(
                **_ROLLUP_AGGREGATES,
                frequency="sum(invoices)",
                largest="max(largest)",
                gaps="sum(gap)",
                squared_gaps="sum(gap * gap)",
            )
        )
        .selectExpr("*", "datediff(latest, earliest) AS tenure_days")
    )


def compute_order_features(purchases: DataFrame, observation: DateRange) -> DataFrame:
    """Compute all behaviour features except ``unique_products``."""
    return _compute_features_from_invoices(
        _aggregate_invoices(purchases.filter(observation.holds)), observation
    )


def _compute_features_from_invoices(
    invoices: DataFrame, observation: DateRange
) -> DataFrame:
    customers = _aggregate_customer_orders(invoices)
    gap_variance = safe_divide(
        "squared_gaps * (frequency - 1) - gaps * gaps",
        "(frequency - 1D) * (frequency - 2)",
    )
    return customers.select(
        "customer_id",
        "frequency",
        "tenure_days",
        *named(
            recency_days=observation.days_since("latest"),
            monetary_total=micros_to_amount("amount"),
            monetary_avg=micros_to_amount("amount / frequency"),
            monetary_max=micros_to_amount("largest"),
            purchase_velocity=f"coalesce(try_divide(frequency * {DAYS_PER_MONTH}D, tenure_days), frequency)",
            inter_purchase_days_avg=safe_divide("gaps", "frequency - 1"),
            inter_purchase_days_std=f"sqrt({gap_variance})",
            cancellation_rate="0D",
            avg_quantity_per_item="units / lines",
            uk_customer=flag("at_home > 0"),
            acquisition_month="month(earliest)",
            acquisition_quarter="quarter(earliest)",
            purchased_in_q4=flag("in_q4 > 0"),
            weekend_purchase_ratio="on_weekends / lines",
            evening_purchase_ratio="in_evenings / lines",
        ),
    )


def compute_behaviour_features(
    purchases: DataFrame, observation: DateRange
) -> DataFrame:
    """Compute the eighteen spending, cadence and calendar features for every observed customer."""
    product_counts = (
        purchases.filter(observation.holds)
        .groupBy("customer_id")
        .agg(*named(unique_products="count(DISTINCT stock_code)"))
    )
    return (
        compute_order_features(purchases, observation)
        .join(product_counts, "customer_id")
        .select("customer_id", *BEHAVIOUR_FEATURES)
    )


def compute_behaviour_features_for_year(
    invoice_parts: DataFrame, product_deltas: DataFrame, year: DateRange
) -> DataFrame:
    """Compute the behaviour features for any window of twelve calendar months.

    The inputs come from :func:`aggregate_monthly_invoice_parts` and :func:`compute_product_count_deltas`.
    """
    invoices = (
        invoice_parts.filter(year.holds)
        .groupBy("customer_id", "invoice")
        .agg(*named(**_ROLLUP_AGGREGATES))
    )
    deltas_to_date = product_deltas.filter(
        f"month <= {literal(year.last_day)}"
    ).groupBy("customer_id")
    product_counts = deltas_to_date.agg(*named(unique_products="sum(change)"))
    return (
        _compute_features_from_invoices(invoices, year)
        .join(product_counts, "customer_id")
        .select("customer_id", *BEHAVIOUR_FEATURES)
    )


def compute_rfm_scores(customers: DataFrame, spend_col: str) -> DataFrame:
    """Score ``recency_days``, ``frequency`` and ``spend_col`` by quintile; 5 is best, and ties are broken by customer id."""
    measures = {
        "recency": "double(recency_days)",
        "frequency": "double(frequency)",
        "monetary": f"round({spend_col}, 2)",
    }
    ranked = with_rank(
        unpivot(customers, ["customer_id"], "measure", "value", measures),
        ["value", "customer_id"],
        ["measure"],
    )
    quintile = equal_frequency_bin("rank", "group_size", 5)
    scores = ranked.selectExpr(
        "customer_id",
        "measure",
        f"if(measure = 'recency', 6 - {quintile}, {quintile}) AS score",
    )
    pivot_exprs = {
        f"rfm_{measure}_score": f"max(if(measure = '{measure}', score, NULL))"
        for measure in measures
    }
    return scores.groupBy("customer_id").agg(
        *named(**pivot_exprs, rfm_combined_score="int(sum(score))")
    )
