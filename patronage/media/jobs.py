"""Media mix jobs. Each reads the tables in ``data_dir`` and returns its result."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql import literal
from patronage.media import (
    attribution,
    chains,
    exploration,
    fitting,
    planning,
    pooling,
    series,
    stages,
    validation,
)
from patronage.operators.correlation import compute_correlations
from patronage.plans.run import Run
from patronage.sources.tables import read_requests, read_table


def _read_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_weeks")


def _read_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_draws")


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitting.build_model_inputs(
        series.build_design_table(_read_weeks(spark, data_dir))
    )


def _load_planning_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    weeks = _read_weeks(spark, data_dir)
    draws = _read_draws(spark, data_dir)
    return attribution.compute_planning_parameters(
        weeks, draws, attribution.weekly_contributions(weeks, draws)
    )


def media_design_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the media model's design table: weekly data with trend, seasonality terms and train/test split."""
    return stages.design(Run(spark, data_dir, output_dir))


def media_mix_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each market on its first three years, predict all weeks by channel, and evaluate on the held-out weeks."""
    return Run(spark, data_dir, output_dir).produce(
        stages.forecasts, stages.short_markets_report, stages.errors_report
    )


def media_pooled_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one hierarchical model to all markets, even with short histories, and evaluate each on its held-out weeks."""
    return Run(spark, data_dir, output_dir).produce(
        pooling.parameters, pooling.errors_report
    )


def media_posterior_sampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish four chains of posterior draws per market in the ``media_draws`` schema, with a convergence report."""
    return Run(spark, data_dir, output_dir).produce(
        stages.posterior_draws, stages.convergence_report
    )


def media_posterior_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each channel's ROAS and credible interval using the built-in sampler, with a convergence flag."""
    draws = media_posterior_sampling(spark, data_dir, output_dir)
    roas = attribution.returns_on_spend(_read_weeks(spark, data_dir), draws)
    return roas.join(chains.check_market_convergence(draws), "market_id")


def media_parameter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the fitting method recovers known parameters from each market's actual spend pattern."""
    return validation.recover_parameters(_load_model_inputs(spark, data_dir))


def media_prior_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before fitting that the priors cover each market's revenue and rarely produce implausible values."""
    return validation.check_priors(_load_model_inputs(spark, data_dir))


def media_results_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export model results as JSON for planning tools and return the per-channel simulation parameters."""
    return Run(spark, data_dir, output_dir, reuse="never").produce(
        stages.exported_parameters, *stages.PARAMETER_DEPENDENT_STAGES
    )


def media_adstock_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the adstock and saturation transforms to each week's spend."""
    return series.compute_advertising_pressure(
        _read_weeks(spark, data_dir), _read_draws(spark, data_dir)
    )


def media_weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each training week's revenue to the five channels and base revenue."""
    weeks = _read_weeks(spark, data_dir)
    return attribution.decompose_weekly_revenue(
        weeks, attribution.weekly_contributions(weeks, _read_draws(spark, data_dir))
    )


def media_revenue_shares(
    spark: SparkSession,
    data_dir: str,
    between: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Compute each market's media-attributed revenue per year and overall, optionally only ``between`` two dates."""
    decomposition = media_weekly_decomposition(spark, data_dir)
    if between:
        decomposition = decomposition.filter(
            "date_week BETWEEN {} AND {}".format(*map(literal, between))
        )
    return attribution.compute_revenue_shares(decomposition)


def media_roas_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's return on ad spend (ROAS) with its credible interval."""
    return attribution.returns_on_spend(
        _read_weeks(spark, data_dir), _read_draws(spark, data_dir)
    )


def media_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's contribution over a range of spend levels to show diminishing returns."""
    return planning.response_curves(_load_planning_parameters(spark, data_dir))


def media_decay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each channel's advertising effect decays over time."""
    return chains.compute_decay_profiles(_read_draws(spark, data_dir))


def media_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag parameters with a high R-hat or a low effective sample size."""
    return chains.compute_convergence_diagnostics(_read_draws(spark, data_dir))


def media_rank_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect chains that drift, differ in scale or undersample the tails, and report the affected markets."""
    return Run(spark, data_dir, output_dir).produce(
        stages.rank_figures, stages.rank_report
    )


def media_spend_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weekly revenue for the plans in 'spend' requests, and flag saturated channels."""
    return planning.simulate_plans(
        read_requests(spark, data_dir, "spend"),
        _load_planning_parameters(spark, data_dir),
    )


def media_budget_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full spend plan for each requested channel spend, holding the market's total budget fixed."""
    return planning.rebalance_plans(
        read_requests(spark, data_dir, "spend"), _read_weeks(spark, data_dir)
    )


def media_budget_optimum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each market's revenue-maximizing budget allocation and report the expected lift."""
    return Run(spark, data_dir, output_dir).produce(
        stages.optimal_budgets, stages.lift_report
    )


def media_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each market's weekly series to find missing values and channels with too little variance to model."""
    return exploration.profile_series(_read_weeks(spark, data_dir))


def media_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the annual seasonality of each market's revenue and spend."""
    return exploration.compute_seasonal_means(_read_weeks(spark, data_dir))


def media_spend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of revenue on each channel's same-week spend."""
    return exploration.fit_spend_trend_lines(_read_weeks(spark, data_dir))


def media_series_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's weekly series to detect collinear channels, whose effects no model can separate."""
    return compute_correlations(
        _read_weeks(spark, data_dir), exploration.SERIES, ["market_id"]
    )


def media_split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training and held-out weeks to check that the test split is representative."""
    return exploration.compute_split_drift(_read_weeks(spark, data_dir))
