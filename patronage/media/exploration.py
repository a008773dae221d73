"""Exploratory analysis of the raw weekly series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import named
from patronage.functions.statistics import pearson, is_non_constant
from patronage.media.response import CHANNELS
from patronage.media.series import (
    CHANNEL_KEY,
    IS_TRAINING,
    unpivot_channels,
    with_week_index,
)
from patronage.operators.reshaping import unpivot

SERIES = (
    "revenue",
    *(f"{channel}_spend" for channel in CHANNELS),
    "newsletter_sends",
    "competitor_index",
)


def profile_series(weeks: DataFrame) -> DataFrame:
    """Compute null counts, zero counts and summary statistics per market and series.

    Exact percentiles are safe here because each group holds only one value per calendar week.
    """
    quartiles = "percentile(value, array(0.25, 0.5, 0.75))"
    return (
        unpivot(
            weeks, ["market_id"], "series", "value", {name: name for name in SERIES}
        )
        .groupBy("market_id", "series")
        .agg(
            *named(
                weeks="count(*)",
                null_weeks="count(*) - count(value)",
                zero_weeks="count_if(value = 0)",
                mean_value="avg(value)",
                std_value="stddev_samp(value)",
                min_value="min(value)",
                **{f"q{i + 1}": f"{quartiles}[{i}]" for i in range(3)},
                max_value="max(value)",
            )
        )
    )


def compute_seasonal_means(weeks: DataFrame) -> DataFrame:
    """Compute mean revenue and spend per ISO week and per quarter across all years."""
    periods = unpivot(
        weeks,
        weeks.columns,
        "grain",
        "period_no",
        {"week": "weekofyear(date_week)", "quarter": "quarter(date_week)"},
    )
    mean_spend_exprs = {channel: f"avg({channel}_spend)" for channel in CHANNELS}
    return periods.groupBy("market_id", "grain", "period_no").agg(
        *named(weeks="count(*)", mean_revenue="avg(revenue)", **mean_spend_exprs)
    )


def fit_spend_trend_lines(weeks: DataFrame) -> DataFrame:
    """Fit a least-squares line of revenue on each channel's same-week spend, and compute their correlation."""
    slope = f"if({is_non_constant('spend')}, try_divide(covar_pop(revenue, spend), var_pop(spend)), NULL)"
    return (
        unpivot_channels(weeks, ["revenue"])
        .groupBy(*CHANNEL_KEY)
        .agg(
            *named(
                weeks="count(*)",
                total_spend="sum(spend)",
                slope=slope,
                intercept=f"avg(revenue) - {slope} * avg(spend)",
                correlation=pearson("spend", "revenue"),
            )
        )
    )


def compute_split_drift(weeks: DataFrame) -> DataFrame:
    """Compare each series' distribution between the training and test splits, for markets that have both."""
    split_values = {
        "train": f"if({IS_TRAINING}, value, NULL)",
        "test": f"if({IS_TRAINING}, NULL, value)",
    }
    agg_functions = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    stat_exprs = {
        f"{split}_{name}": f"{function}({value})"
        for split, value in split_values.items()
        for name, function in agg_functions.items()
    }
    return (
        unpivot(
            with_week_index(weeks),
            ["market_id", "week_index"],
            "series",
            "value",
            {name: name for name in SERIES},
        )
        .groupBy("market_id", "series")
        .agg(*named(**stat_exprs, has_test=f"bool_or(NOT {IS_TRAINING})"))
        .filter("has_test")
        .selectExpr(
            "market_id",
            "series",
            *stat_exprs,
            "try_divide(100 * (test_mean - train_mean), train_mean) AS mean_diff_pct",
        )
    )
