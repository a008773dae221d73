"""Backtest customer value forecasts against actual revenue.

The operators take one row per ``customer_id`` with the forecast in ``past`` and the actual revenue in
``future``. Last year's spend is the naive baseline forecast; a model's prediction can be used instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import literal, named, safe_divide
from patronage.functions.statistics import equal_frequency_bin, pearson
from patronage.operators.correlation import with_mean_ranks
from patronage.operators.ordering import ordered_list, top_per_group, with_rank
from patronage.operators.quantiles import (
    collect_percentiles,
    compute_grouped_percentiles,
)
from patronage.operators.reshaping import fill_missing_labels, unpivot
from patronage.value.model import SEGMENT_ACTIONS, segment_cutoffs, value_segment

_FUTURE_REVENUE_AGGREGATES = {
    "customers": "count(*)",
    "zero_share": "avg(int(future = 0))",
    "mean_future": "avg(future)",
    "max_future": "max(future)",
    "mean_positive": "avg(if(future > 0, future, NULL))",
}


def compute_forecast_errors(
    customers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and Spearman's rank correlation. The input should be materialized."""
    return (
        with_mean_ranks(customers, ["past", "future"], group_cols)
        .groupBy(*group_cols)
        .agg(
            *named(
                customers="count(*)",
                mae="avg(abs(future - past))",
                rmse="sqrt(avg(pow(future - past, 2)))",
                mape="coalesce(100 * avg(if(future > 0, try_divide(abs(future - past), future), NULL)), 0D)",
                spearman=pearson("past_rank", "future_rank"),
            )
        )
    )


def compute_decile_lift(
    customers: DataFrame, ranking_cols: Sequence[str] = ("past", "future")
) -> DataFrame:
    """Compute future revenue, lift and error standard deviation per decile of each ranking column."""
    unpivoted = unpivot(
        customers,
        ["customer_id", "past", "future"],
        "ranked_by",
        "value",
        {column: column for column in ranking_cols},
    )
    binned = with_rank(unpivoted, ["value", "customer_id"], ["ranked_by"]).select(
        "ranked_by",
        "past",
        "future",
        *named(decile=equal_frequency_bin("rank", "group_size", 10)),
    )
    group_cols = ["ranked_by", "decile"]
    decile_stats = binned.groupBy(*group_cols).agg(
        *named(
            customers="count(*)",
            mean_past="avg(past)",
            mean_future="avg(future)",
            total_future="sum(future)",
            error_std="stddev_samp(future - past)",
        )
    )
    lift_expr = safe_divide(
        "10 * total_future", "sum(total_future) OVER (PARTITION BY ranked_by)"
    )
    return decile_stats.join(
        compute_grouped_percentiles(binned, group_cols, ["future"], [50]), group_cols
    ).selectExpr(
        *group_cols,
        "customers",
        "mean_past",
        "mean_future",
        "percentiles[0] AS median_future",
        "total_future",
        f"{lift_expr} AS lift",
        "error_std",
    )


def summarize_value_segments(customers: DataFrame, top_n: int = 20) -> DataFrame:
    """Summarize all five ``past`` value segments with their shares and top customers. The input should be materialized."""
    segmented = customers.select(
        "*", *named(segment=value_segment("past", segment_cutoffs(customers, "past")))
    )
    aggregates = {
        "customers": "count(*)",
        "mean_past": "avg(past)",
        "mean_future": "avg(future)",
        "value_share": safe_divide("sum(past)", "max(all_past)"),
        "mean_recency_days": "avg(recency_days)",
    }
    segment_stats = (
        segmented.withColumn("all_past", customers.selectExpr("sum(past)").scalar())
        .groupBy("segment")
        .agg(*named(**aggregates))
    )
    top_customers = (
        top_per_group(segmented, ["segment"], "past DESC, customer_id", top_n)
        .groupBy("segment")
        .agg(*named(top_customers=ordered_list("customer_id", "rank")))
    )
    summary = fill_missing_labels(
        segment_stats.join(top_customers, "segment"),
        ["segment"],
        [(name,) for name in SEGMENT_ACTIONS],
        list(aggregates),
    )
    return summary.selectExpr(
        "segment", *aggregates, "coalesce(top_customers, array()) AS top_customers"
    )


def summarize_value_by_scores(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute mean future revenue for all 25 combinations of recency score and frequency score."""
    group_cols = ["rfm_recency_score", "rfm_frequency_score"]
    score_stats = (
        customers.join(scores, "customer_id")
        .groupBy(*group_cols)
        .agg(
            *named(
                customers="count(*)",
                mean_clv="avg(future)",
                zero_share="avg(int(future = 0))",
            )
        )
    )
    return fill_missing_labels(
        score_stats,
        group_cols,
        [(recency, frequency) for recency in range(1, 6) for frequency in range(1, 6)],
        ["customers"],
    )


def summarize_value_by_order_count(customers: DataFrame) -> DataFrame:
    """Summarize future revenue by past invoice count, capped at the 95th percentile. The input should be materialized."""
    (frequency_cap,) = collect_percentiles(customers, ["frequency"], [95])["frequency"]
    binned = customers.select(
        "future",
        *named(
            order_group=f"least(frequency, bigint({literal(frequency_cap)}))",
            log_future="log1p(future)",
        ),
    )
    group_stats = binned.groupBy("order_group").agg(
        *named(**_FUTURE_REVENUE_AGGREGATES)
    )
    quartiles = compute_grouped_percentiles(
        binned, ["order_group"], ["log_future"], [25, 50, 75], many_groups=True
    )
    box_plot_stats = quartiles.select(
        "order_group",
        *named(
            log_q1="percentiles[0]",
            log_median="percentiles[1]",
            log_q3="percentiles[2]",
        ),
    )
    return group_stats.join(box_plot_stats, "order_group")


def summarize_label_distribution(customers: DataFrame) -> DataFrame:
    """Summarize the distribution of future revenue for cold-start customers, repeat customers and all customers."""
    exploded = customers.selectExpr(
        "future",
        "explode(array('all', if(frequency < 2, 'cold_start', 'repeat'))) AS customer_group",
    )
    group_stats = exploded.groupBy("customer_group").agg(
        *named(**_FUTURE_REVENUE_AGGREGATES)
    )
    percentiles = compute_grouped_percentiles(
        exploded, ["customer_group"], ["future"], [50, 99]
    )
    return group_stats.join(
        percentiles.select(
            "customer_group",
            *named(median_future="percentiles[0]", p99_future="percentiles[1]"),
        ),
        "customer_group",
    )
