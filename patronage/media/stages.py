"""Persisted pipeline stages for the media jobs, and the JSON exports read by planning tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import named, safe_divide
from patronage.media import attribution, chains, fitting, planning, series
from patronage.media.rank_diagnostics import (
    summarise_market_diagnostics,
    rank_diagnostics,
)
from patronage.media.response import CHANNELS
from patronage.operators.ordering import ordered_list
from patronage.operators.rules import build_range_rules
from patronage.plans import stage
from patronage.plans.run import Run

PARAMETER_SCHEMA = (
    "market_id bigint, channel string, alpha double, lam double, calibrated_beta double, "
    "max_spend double, mean_spend double, mean_contribution double, mean_revenue double"
)


def _read_weeks_and_draws(run: Run) -> tuple[DataFrame, DataFrame]:
    return run.read("media_weeks"), run.read("media_draws")


@stage.table(
    "media/design",
    rules=build_range_rules(**{f"{channel}_spend": (0, None) for channel in CHANNELS}),
)
def design(run: Run) -> DataFrame:
    """Build the weekly design table with trend, seasonality and the train/test split."""
    return series.build_design_table(run.read("media_weeks"))


@stage.report("media/reports/short_markets")
def short_markets_report(run: Run) -> DataFrame:
    """Report markets with too few weeks to fit and validate."""
    return fitting.short_markets(design(run))


@stage.table("media/fits")
def fits(run: Run) -> DataFrame:
    """Fit each market that has enough weeks, returning its parameters and fit diagnostics."""
    return fitting.fit_markets(
        fitting.build_model_inputs(design(run)).filter(
            f"market_weeks > {series.TRAIN_WEEKS}"
        )
    )


@stage.table(
    "media/forecasts",
    rules={
        "complete": "predicted IS NULL",
        **build_range_rules(**dict.fromkeys(CHANNELS, (0, None))),
    },
)
def forecasts(run: Run) -> DataFrame:
    """Predict weekly revenue by channel for each fitted market."""
    return fitting.forecast(fitting.build_model_inputs(design(run)), fits(run))


@stage.report("media/reports/test_errors")
def errors_report(run: Run) -> DataFrame:
    """Report each fitted market's forecast errors on its test weeks."""
    return fitting.compute_forecast_errors(forecasts(run))


@stage.table("media/posterior/draws")
def posterior_draws(run: Run) -> DataFrame:
    """Sample each market's posterior."""
    inputs = fitting.build_model_inputs(
        series.build_design_table(run.read("media_weeks"))
    )
    return fitting.sample_markets(inputs, run.setting("posterior.draws"))


@stage.report("media/posterior/convergence")
def convergence_report(run: Run) -> DataFrame:
    """Report convergence diagnostics for the sampled chains."""
    return chains.compute_convergence_diagnostics(posterior_draws(run))


@stage.table("media/rank_diagnostics")
def rank_figures(run: Run) -> DataFrame:
    """Compute rank-normalised diagnostics for the input draws."""
    return rank_diagnostics(run.read("media_draws"))


@stage.report("media/reports/rank_diagnostics")
def rank_report(run: Run) -> DataFrame:
    """Report each market's worst diagnostics and flag markets with unreliable draws."""
    return summarise_market_diagnostics(rank_figures(run))


@stage.table("media/optimal_budgets", rules=build_range_rules(optimal_spend=(0, None)))
def optimal_budgets(run: Run) -> DataFrame:
    """Compute each market's optimal budget allocation."""
    return planning.optimal_budgets(*_read_weeks_and_draws(run))


@stage.report("media/reports/budget_lift")
def lift_report(run: Run) -> DataFrame:
    """Report each market's lift from the optimal budget allocation."""
    return planning.budget_lift(optimal_budgets(run))


@stage.table(
    "media/weekly_contributions", rules=build_range_rules(contribution=(0, None))
)
def contributions(run: Run) -> DataFrame:
    """Compute each channel's weekly contribution, averaged over its draws."""
    return attribution.weekly_contributions(*_read_weeks_and_draws(run))


@stage.report("media/results/parameters")
def parameters_file(run: Run) -> DataFrame:
    """Export each channel's planning parameters."""
    return attribution.compute_planning_parameters(
        *_read_weeks_and_draws(run), contributions(run)
    )


def exported_parameters(run: Run) -> DataFrame:
    """Read the planning parameters back from their JSON export."""
    return run.spark.read.json(parameters_file(run), PARAMETER_SCHEMA, mode="FAILFAST")


@stage.report("media/results/decomposition")
def decomposition_file(run: Run) -> DataFrame:
    """Export each market's revenue decomposition as a list of training weeks, with totals and shares."""
    components = ("base_revenue", *CHANNELS)
    totals = ", ".join(f"'{component}', sum({component})" for component in components)
    shares = ", ".join(
        f"'{component}', {safe_divide(f'sum({component})', 'sum(revenue)')}"
        for component in components
    )
    weekly = ordered_list(
        f"struct(date_week, revenue, {', '.join(components)})", "date_week"
    )
    by_market = attribution.decompose_weekly_revenue(
        run.read("media_weeks"), contributions(run)
    ).groupBy("market_id")
    return by_market.agg(
        *named(weekly=weekly, totals=f"map({totals})", shares=f"map({shares})")
    )


@stage.report("media/results/returns_on_spend")
def returns_file(run: Run) -> DataFrame:
    """Export each channel's return on ad spend (ROAS) with its credible interval."""
    return attribution.returns_on_spend(*_read_weeks_and_draws(run))


@stage.report("media/results/response_curves")
def curves_file(run: Run) -> DataFrame:
    """Export each channel's response curve as a list of points."""
    points = planning.response_curves(exported_parameters(run))
    by_channel = points.groupBy(*series.CHANNEL_KEY, "current_slope", "most_saturated")
    return by_channel.agg(
        *named(curve=ordered_list("struct(spend, contribution)", "point_no"))
    )


@stage.report("media/results/decay")
def decay_file(run: Run) -> DataFrame:
    """Export each channel's adstock decay weights."""
    return chains.compute_decay_profiles(run.read("media_draws"))


@stage.report("media/results/optimal_allocation")
def allocation_file(run: Run) -> DataFrame:
    """Export the optimal budget allocations."""
    return optimal_budgets(run)


PARAMETER_DEPENDENT_STAGES = (
    decomposition_file,
    returns_file,
    curves_file,
    decay_file,
    allocation_file,
)
