"""Response curves, spend simulation and budget optimization. Channel parameters have at most five rows per market."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, case_when, named, safe_divide
from patronage.media.response import CHANNELS, saturation, steady_state
from patronage.media.series import (
    CHANNEL_KEY,
    build_channel_histories,
    compute_mean_parameters,
    select_training_weeks,
)
from patronage.operators.reshaping import unpivot
from patronage.operators.skew import join_skewed_dimension

HIGH_SATURATION, MODERATE_SATURATION = 0.8, 0.6
ACTION_MARGIN = 0.05


def response_curves(parameters: DataFrame, num_points: int = 50) -> DataFrame:
    """Compute weekly contribution from zero to twice the maximum spend, flagging the lowest marginal return channel."""
    channels = parameters.selectExpr("*", "lam * max_spend AS half_spend").select(
        "*",
        *named(
            current_slope=safe_divide(
                "calibrated_beta * half_spend", "pow(mean_spend + half_spend, 2)"
            )
        ),
    )
    slope_rank = "row_number() OVER (PARTITION BY market_id ORDER BY max_spend = 0, current_slope, channel)"
    return (
        channels.select(
            "*", *named(most_saturated=f"{slope_rank} = 1 AND max_spend > 0")
        )
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .selectExpr("*", f"2 * max_spend * point_no / {num_points - 1} AS spend")
        .select(
            *CHANNEL_KEY,
            "point_no",
            "spend",
            *named(
                contribution=safe_divide(
                    "calibrated_beta * spend", "spend + half_spend"
                )
            ),
            "current_slope",
            "most_saturated",
        )
    )


def _pivot_market_curves(parameters: DataFrame) -> DataFrame:
    """Pivot to one row per market, with each channel's parameters in a struct column named after the channel."""
    curve_struct = "struct(alpha, lam, max_spend, mean_spend, mean_contribution)"
    pivot_exprs = {
        name: f"first({curve_struct}) FILTER (WHERE channel = '{name}')"
        for name in CHANNELS
    }
    return parameters.groupBy("market_id").agg(
        *named(channels="count(*)", mean_revenue="max(mean_revenue)", **pivot_exprs)
    )


def _level(channel: str, spend: str) -> str:
    """Return SQL for the steady-state saturation of a :func:`_pivot_market_curves` channel at constant weekly spend."""
    return saturation(
        steady_state(safe_divide(spend, f"{channel}.max_spend"), f"{channel}.alpha"),
        f"{channel}.lam",
    )


def _channels_at_level(lower_bound: float, upper_bound: float) -> str:
    name_exprs = (
        f"if({name}_level > {lower_bound} AND {name}_level <= {upper_bound}, '{name}', NULL)"
        for name in sorted(CHANNELS)
    )
    return f"array_compact({array_of(name_exprs)})"


def simulate_plans(requests: DataFrame, parameters: DataFrame) -> DataFrame:
    """Predict weekly revenue for each requested plan, calibrated so that current spend yields current revenue."""
    is_valid = " AND ".join(f"spend.{name} >= 0" for name in CHANNELS)
    status = case_when(
        {"invalid": f"({is_valid}) IS NOT TRUE", "ok": f"channels = {len(CHANNELS)}"},
        "not_found",
    )
    saturation_exprs = {
        f"{name}_level": _level(name, f"abs(spend.{name})") for name in CHANNELS
    }
    contribution_exprs = {
        f"{name}_earned": f"{name}.mean_contribution * "
        + safe_divide(f"{name}_level", _level(name, f"{name}.mean_spend"))
        for name in CHANNELS
    }
    revenue_delta = " + ".join(
        f"({name}_earned - {name}.mean_contribution)" for name in CHANNELS
    )
    output_exprs = {
        **{name: f"{name}_earned" for name in CHANNELS},
        "revenue_delta": revenue_delta,
        "predicted_revenue": f"mean_revenue + {revenue_delta}",
        "high_channels": _channels_at_level(HIGH_SATURATION, 1),
        "moderate_channels": _channels_at_level(MODERATE_SATURATION, HIGH_SATURATION),
    }
    masked_exprs = {
        name: f"if(status = 'ok', {expr}, NULL)" for name, expr in output_exprs.items()
    }
    return (
        join_skewed_dimension(
            requests, _pivot_market_curves(parameters), "market_id", "left"
        )
        .select("*", *named(status=status, **saturation_exprs))
        .select("*", *named(**contribution_exprs))
        .select("request_id", "status", *named(**masked_exprs))
    )


def rebalance_plans(requests: DataFrame, weeks: DataFrame) -> DataFrame:
    """Build one plan per requested channel spend, offsetting the change proportionally across the other channels."""
    current_spend = (
        select_training_weeks(weeks)
        .groupBy("market_id")
        .agg(*named(**{name: f"avg({name}_spend)" for name in CHANNELS}))
    )
    matched_requests = join_skewed_dimension(requests, current_spend, "market_id")
    changes = unpivot(
        matched_requests,
        ["request_id", *CHANNELS],
        "changed_channel",
        "wanted",
        {name: f"spend.{name}" for name in CHANNELS},
    )
    changed_channel_spend = " + ".join(
        f"if(changed_channel = '{name}', {name}, 0D)" for name in CHANNELS
    )
    other_channels_spend = " + ".join(
        f"if(changed_channel = '{name}', 0D, {name})" for name in CHANNELS
    )
    rebalanced_exprs = {
        name: f"round(greatest(0D, {name} - {safe_divide(f'delta * {name}', 'others')}))"
        for name in CHANNELS
    }
    plan_exprs = {
        name: f"if(changed_channel = '{name}', wanted, {rebalanced_exprs[name]})"
        for name in CHANNELS
    }
    deltas = changes.filter("wanted >= 0").select(
        "*",
        *named(
            delta=f"wanted - ({changed_channel_spend})", others=other_channels_spend
        ),
    )
    return deltas.select("request_id", "changed_channel", *named(**plan_exprs))


def optimal_budgets(weeks: DataFrame, draws: DataFrame) -> DataFrame:
    """Compute the exact revenue-maximizing allocation of each market's current budget by water-filling.

    At the optimum all funded channels have the same marginal return. For these curves that means
    ``spend = sqrt(beta * half_spend) * level - half_spend`` for one common level. Channels are ranked
    by their marginal return at zero spend, and the level is the lowest at which some prefix
    of that ranking exhausts the budget.
    """
    market_window = "OVER (PARTITION BY market_id)"
    cumulative_window = "OVER (PARTITION BY market_id ORDER BY try_divide(half_spend, pull) NULLS LAST, channel)"
    prefix_level = f"try_divide(sum(current_spend) {market_window} + sum(half_spend) {cumulative_window}, sum(pull) {cumulative_window})"
    optimal_spend = (
        "if(level IS NULL, current_spend, greatest(0D, pull * level - half_spend))"
    )
    allocations = (
        build_channel_histories(weeks)
        .join(compute_mean_parameters(draws), CHANNEL_KEY)
        .select(
            *CHANNEL_KEY,
            "beta",
            *named(
                current_spend="mean_spend",
                half_spend="lam * max_spend",
                pull="sqrt(beta * lam * max_spend)",
            ),
        )
        .select("*", *named(group_level=prefix_level))
        .select("*", *named(level=f"min(group_level) {market_window}"))
        .select("*", *named(optimal_spend=optimal_spend))
    )
    contribution_exprs = {
        f"{plan}_contribution": safe_divide(
            f"beta * {plan}_spend", f"{plan}_spend + half_spend"
        )
        for plan in ("current", "optimal")
    }
    action_conditions = {
        "increase": f"optimal_spend > current_spend * {1 + ACTION_MARGIN}",
        "decrease": f"optimal_spend < current_spend * {1 - ACTION_MARGIN}",
    }
    return allocations.select(
        *CHANNEL_KEY,
        "current_spend",
        "optimal_spend",
        *named(**contribution_exprs, action=case_when(action_conditions, "maintain")),
    )


def budget_lift(budgets: DataFrame) -> DataFrame:
    """Compute each market's weekly lift from the optimal allocation, also as a percentage of current media revenue.

    ``square_root_lift`` is a cross-check that does not rely on the curves' shape: it scales each
    channel's current contribution with the square root of its spend.
    """
    lift = "sum(optimal_contribution - current_contribution)"
    growth_factor = "coalesce(sqrt(try_divide(optimal_spend, current_spend)), 1D)"
    return budgets.groupBy("market_id").agg(
        *named(
            budget="sum(current_spend)",
            lift=lift,
            lift_pct=safe_divide(f"100 * {lift}", "sum(current_contribution)"),
            square_root_lift=f"sum(current_contribution * ({growth_factor} - 1))",
        )
    )
