"""Volume and reach metrics for raw invoice lines by period, country and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronage.functions.money import to_micros, micros_to_rounded_amount
from patronage.functions.sql import named, safe_divide
from patronage.operators.ordering import with_running_totals
from patronage.operators.reshaping import fill_missing_labels, unpivot
from patronage.retail.cleaning import IS_CANCELLED

IS_SALE = f"NOT {IS_CANCELLED} AND quantity > 0 AND price > 0"
_MONTH_EXPR = "trunc(invoice_date, 'month')"
_PERIOD_NAMES_TEMPLATE = (
    "array(date_format({0}, 'yyyy-MM'), date_format({0}, 'yyyy'), 'all')"
)

# Theta sketches with 2^14 entries are exact below that cardinality and have a 0.8% standard error above it.
_SKETCH_SIZE = 14


def _explode_periods(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.selectExpr(
        "*", f"explode({_PERIOD_NAMES_TEMPLATE.format('month')}) AS period_name"
    )


def _aggregate_period_volumes(lines_df: DataFrame) -> DataFrame:
    month_hour_df = lines_df.groupBy("month", *named(hour="hour(invoice_date)")).agg(
        *named(
            lines="count(*)",
            cancelled=f"count_if({IS_CANCELLED})",
            amount=f"sum(if({IS_SALE}, {to_micros('quantity * price')}, 0D))",
            earliest="min(invoice_date)",
            latest="max(invoice_date)",
        )
    )
    return (
        _explode_periods(month_hour_df)
        .repartition("period_name")
        .selectExpr(
            "*", "sum(lines) OVER (PARTITION BY period_name, hour) AS lines_in_hour"
        )
        .groupBy("period_name")
        .agg(
            *named(
                line_count="sum(lines)",
                cancelled_lines="sum(cancelled)",
                cancel_rate="sum(cancelled) / sum(lines)",
                revenue=micros_to_rounded_amount("sum(amount)"),
                first_date="date(min(earliest))",
                last_date="date(max(latest))",
                peak_hour="max_by(hour, lines_in_hour * 24 - hour)",
            )
        )
    )


def _aggregate_period_customers(lines_df: DataFrame) -> DataFrame:
    customer_months_df = (
        lines_df.filter("customer_id IS NOT NULL")
        .select("customer_id", "month")
        .distinct()
    )
    return (
        _explode_periods(
            customer_months_df.selectExpr(
                "*", "month = min(month) OVER (PARTITION BY customer_id) AS is_new"
            )
        )
        .groupBy("customer_id", "period_name")
        .agg(*named(is_new="bool_or(is_new)"))
        .groupBy("period_name")
        .agg(*named(customers="count(*)", new_customers="count_if(is_new)"))
    )


def _count_period_countries(lines_df: DataFrame) -> DataFrame:
    period_countries_df = _explode_periods(
        lines_df.select("month", "country").distinct()
    )
    return period_countries_df.groupBy("period_name").agg(
        *named(countries="count(DISTINCT country)")
    )


def compute_period_trends(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines, cancellations, revenue, customers and countries per month, per year and overall.

    The data is pre-aggregated by month before being exploded into the longer periods.
    """
    lines_df = lines_df.select("*", *named(month=_MONTH_EXPR))
    volume_columns = ("line_count", "cancelled_lines", "cancel_rate", "revenue")
    reach_columns = ("customers", "new_customers", "countries")
    return (
        _aggregate_period_volumes(lines_df)
        .join(_count_period_countries(lines_df), "period_name")
        .join(_aggregate_period_customers(lines_df), "period_name", "left")
        .fillna(0, reach_columns)
        .select(
            "period_name",
            *volume_columns,
            *reach_columns,
            "first_date",
            "last_date",
            "peak_hour",
        )
    )


def get_top_countries(lines_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the countries ranked within ``top_n`` by line count or by distinct customers, with both ranks."""
    country_counts_df = lines_df.groupBy("country").agg(
        *named(lines="count(*)", customers="count(DISTINCT customer_id)")
    )
    unpivoted_df = unpivot(
        country_counts_df,
        ["country", "1 AS place"],
        "measure",
        "size",
        {"lines": "lines", "customers": "customers"},
    )
    ranked_df = with_running_totals(
        unpivoted_df, [desc("size"), "country"], ["place", "size"], ["measure"]
    )
    lines_filter = "FILTER (WHERE measure = 'lines')"
    customers_filter = "FILTER (WHERE measure = 'customers')"
    country_ranks_df = ranked_df.groupBy("country").agg(
        *named(
            line_count=f"max(size) {lines_filter}",
            line_share=f"max(try_divide(size, total_size)) {lines_filter}",
            customers=f"max(size) {customers_filter}",
            line_rank=f"int(max(running_place) {lines_filter})",
            customer_rank=f"int(max(running_place) {customers_filter})",
        )
    )
    return country_ranks_df.filter(f"least(line_rank, customer_rank) <= {top_n}")


def compute_time_distribution(lines_df: DataFrame) -> DataFrame:
    """Count the lines per hour and per weekday, and the customers for whom each is the most frequent."""
    hour_weekday_counts_df = lines_df.groupBy(
        "customer_id",
        *named(hour="hour(invoice_date)", weekday="weekday(invoice_date)"),
    ).count()
    slots_df = unpivot(
        hour_weekday_counts_df,
        ["customer_id", "count"],
        "dimension",
        "slot",
        {"hour": "hour", "weekday": "weekday"},
    )
    slot_rank_expr = "row_number() OVER (PARTITION BY customer_id, dimension ORDER BY lines DESC, slot) AS preference"
    totals_df = (
        slots_df.repartition("customer_id")
        .groupBy("customer_id", "dimension", "slot")
        .agg(*named(lines="sum(count)"))
        .selectExpr("*", slot_rank_expr)
        .groupBy("dimension", "slot")
        .agg(
            *named(
                line_count="sum(lines)",
                modal_customers="count_if(preference = 1 AND customer_id IS NOT NULL)",
            )
        )
    )
    all_slots = [("hour", hour) for hour in range(24)] + [
        ("weekday", day) for day in range(7)
    ]
    share_expr = safe_divide(
        "line_count", "sum(line_count) OVER (PARTITION BY dimension)"
    )
    return fill_missing_labels(
        totals_df, ["dimension", "slot"], all_slots, ["line_count", "modal_customers"]
    ).selectExpr(
        "dimension",
        "slot",
        "line_count",
        f"{share_expr} AS line_share",
        "modal_customers",
    )


def estimate_reach(lines_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and products per country and month, and per country overall.

    Totals are computed by merging the monthly sketches. A theta sketch retains the smallest hashes,
    so neither duplicates nor row order can change an estimate.
    """
    monthly_sketches_df = lines_df.groupBy("country", *named(month=_MONTH_EXPR)).agg(
        *named(
            lines="count(*)",
            customers=f"theta_sketch_agg(customer_id, {_SKETCH_SIZE})",
            products=f"theta_sketch_agg(xxhash64(stock_code), {_SKETCH_SIZE})",
        )
    )
    periods_df = monthly_sketches_df.selectExpr(
        "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period_name"
    )
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_SIZE}))"
        for name in ("customers", "products")
    }
    return periods_df.groupBy("country", "period_name").agg(
        *named(line_count="sum(lines)", **estimate_exprs)
    )
