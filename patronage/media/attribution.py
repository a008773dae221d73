"""Revenue attribution per channel, averaged over a media model's posterior draws."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, literal, named, safe_divide
from patronage.functions.statistics import argmax
from patronage.media.response import (
    CHANNELS,
    LAGS,
    decayed_mean,
    channel_pivot_aggregates,
    saturation,
)
from patronage.media.series import (
    CHANNEL_KEY,
    build_channel_histories,
    compute_mean_parameters,
    select_training_weeks,
)
from patronage.operators.intervals import (
    compute_narrowest_intervals,
    compute_narrowest_intervals_for_small_groups,
)
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import repartition_for_compute

DRAW_KEY = ["chain_no", "draw_no"]
_CHANNEL_SUM_SQL = " + ".join(CHANNELS)
_MAX_COLLECTED_DRAWS = 20_000

# Process one quarter per row so the downstream aggregation does one key lookup per 13 weeks instead of one per week.
_QUARTER_WEEKS = 13
_SATURATION_COLUMNS = [f"saturated_{week}" for week in range(_QUARTER_WEEKS)]
_QUARTER_SATURATION_SQL = f"({' + '.join(_SATURATION_COLUMNS)})"


def _split_into_quarters(curves: DataFrame) -> DataFrame:
    """Explode each channel history into one row per quarter, with one saturation column per week.

    The input must include ``alpha`` and ``lam``. Quarters are keyed by ``first_week``, and weeks past the end of
    the history have saturation 0. The rows are never materialized: generated code feeds them to a partial aggregate.
    """
    spend_exprs = {
        f"spend_{offset}": f"coalesce(get(scaled, first_week + {offset}), 0D)"
        for offset in range(_QUARTER_WEEKS + LAGS - 1)
    }
    adstock_exprs = {
        f"pressure_{week}": decayed_mean(list(spend_exprs)[week : week + LAGS], "decay")
        for week in range(_QUARTER_WEEKS)
    }
    saturation_exprs = {
        name: f"if({week} < weeks_left, {saturation(adstock_col, 'lam')}, 0D)"
        for week, (name, adstock_col) in enumerate(
            zip(_SATURATION_COLUMNS, adstock_exprs)
        )
    }
    return (
        curves.selectExpr(
            "*", f"explode(sequence(0, weeks - 1, {_QUARTER_WEEKS})) AS first_week"
        )
        .select(
            "*",
            *named(
                **spend_exprs,
                decay="coalesce(alpha, 0D)",
                weeks_left="weeks - first_week",
            ),
        )
        .select("*", *named(**adstock_exprs))
        .select(*curves.columns, "first_week", *named(**saturation_exprs))
    )


def _join_draws_to_quarters(weeks: DataFrame, draws: DataFrame) -> DataFrame:
    """Return one row per draw and quarter of its channel's training weeks. Aggregate the result immediately.

    The join is salted to handle skew: draws are bucketed into blocks of at most 1,024 and the channel history
    is replicated to each block, so a channel with many draws is spread across tasks.
    """
    salted_key = [*CHANNEL_KEY, "chain_block", "draw_block"]
    salted_draws = draws.select(
        "*", *named(chain_block="chain_no div 8", draw_block="draw_no div 128")
    )
    salted_histories = join_skewed_dimension(
        salted_draws.select(*salted_key).distinct(),
        build_channel_histories(weeks),
        CHANNEL_KEY,
    )
    return _split_into_quarters(
        repartition_for_compute(salted_draws, *salted_key).join(
            repartition_for_compute(salted_histories, *salted_key), salted_key
        )
    )


def weekly_contributions(weeks: DataFrame, draws: DataFrame) -> DataFrame:
    """Return each channel's ``contribution`` per training week, averaged over its draws."""
    return (
        _join_draws_to_quarters(weeks, draws)
        .groupBy(*CHANNEL_KEY, "weeks", "first_week")
        .agg(
            *named(
                contributions=array_of(
                    f"sum(beta * {column}) / count(*)" for column in _SATURATION_COLUMNS
                )
            )
        )
        .selectExpr("*", "posexplode(contributions) AS (week, contribution)")
        .filter("first_week + week < weeks")
        .selectExpr(*CHANNEL_KEY, "first_week + week AS week_index", "contribution")
    )


def decompose_weekly_revenue(weeks: DataFrame, contributions: DataFrame) -> DataFrame:
    """Decompose each training week's revenue into five channel contributions and the residual base revenue."""
    pivoted = contributions.groupBy("market_id", "week_index").agg(
        *named(**channel_pivot_aggregates("max", "contribution"))
    )
    joined = select_training_weeks(weeks).join(pivoted, ["market_id", "week_index"])
    return joined.selectExpr(
        "market_id",
        "date_week",
        "revenue",
        f"revenue - ({_CHANNEL_SUM_SQL}) AS base_revenue",
        *CHANNELS,
    )


def compute_revenue_shares(decomposition: DataFrame) -> DataFrame:
    """Aggregate the decomposition per calendar year and overall, adding the media share and the top channel."""
    totals = (
        decomposition.selectExpr(
            "*", "explode(array(string(year(date_week)), 'all')) AS period_name"
        )
        .groupBy("market_id", "period_name")
        .agg(
            *named(
                weeks="count(*)",
                total_revenue="sum(revenue)",
                mean_revenue="avg(revenue)",
                **{name: f"sum({name})" for name in CHANNELS},
            )
        )
    )
    top_channel = f"{literal(CHANNELS)}[{argmax(array_of(CHANNELS))}]"
    return totals.select(
        "*",
        *named(
            media_share=safe_divide(_CHANNEL_SUM_SQL, "total_revenue"),
            top_channel=top_channel,
        ),
    )


def returns_on_spend(weeks: DataFrame, draws: DataFrame) -> DataFrame:
    """Compute each channel's mean ROAS and 94% highest-density interval, and flag each market's best channel."""
    keys = [*CHANNEL_KEY, "total_spend"]

    def sum_contributions_per_draw(quarters: DataFrame) -> DataFrame:
        return quarters.groupBy(*keys, *DRAW_KEY).agg(
            *named(earned=f"sum(beta * {_QUARTER_SATURATION_SQL})")
        )

    if (
        draws.groupBy(*CHANNEL_KEY)
        .count()
        .filter(f"count > {_MAX_COLLECTED_DRAWS}")
        .isEmpty()
    ):
        # Every channel fits in a single task, so all steps can reuse one shuffle of the draws.
        curves = repartition_for_compute(draws, *CHANNEL_KEY).join(
            repartition_for_compute(build_channel_histories(weeks), *CHANNEL_KEY),
            CHANNEL_KEY,
        )
        intervals = compute_narrowest_intervals_for_small_groups(
            sum_contributions_per_draw(_split_into_quarters(curves)), keys, "earned"
        )
    else:
        intervals = compute_narrowest_intervals(
            sum_contributions_per_draw(_join_draws_to_quarters(weeks, draws)),
            keys,
            "earned",
            DRAW_KEY,
        )
    roas = intervals.select(
        *keys,
        *named(
            total_contribution="mean",
            **{
                f"roas_{stat}": safe_divide(stat, "total_spend")
                for stat in ("mean", "low", "high")
            },
        ),
    )
    return roas.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY market_id ORDER BY roas_mean DESC, channel) = 1 AS most_efficient",
    )


def compute_planning_parameters(
    weeks: DataFrame, draws: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Summarize each channel's draws as a single response curve.

    The curve uses the mean ``alpha`` and ``lam``. Its ``calibrated_beta`` is scaled so that its mean
    contribution over the training weeks matches the mean of the weekly ``contributions``.
    """
    mean_contributions = contributions.groupBy(*CHANNEL_KEY).agg(
        *named(mean_contribution="avg(contribution)")
    )
    stat_cols = ("max_spend", "mean_spend", "mean_revenue")
    mean_curves = (
        _split_into_quarters(
            build_channel_histories(weeks).join(
                compute_mean_parameters(draws), CHANNEL_KEY
            )
        )
        .groupBy(*CHANNEL_KEY, "alpha", "lam", *stat_cols)
        .agg(*named(mean_saturation=f"sum({_QUARTER_SATURATION_SQL}) / max(weeks)"))
    )
    calibrated_beta = named(
        calibrated_beta=safe_divide("mean_contribution", "mean_saturation")
    )
    return mean_curves.join(mean_contributions, CHANNEL_KEY).select(
        *CHANNEL_KEY,
        "alpha",
        "lam",
        *calibrated_beta,
        "max_spend",
        "mean_spend",
        "mean_contribution",
        "mean_revenue",
    )
