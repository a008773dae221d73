"""Hierarchical media model with partial pooling, so markets with short histories borrow strength from the others.

Each market's unconstrained parameters follow a shared normal prior whose means and standard deviations are learned
by empirical Bayes. Each iteration fits all markets in parallel under the current prior, then uses their summed
statistics (a few hundred values) to update the prior towards the maximum of the marginal likelihood. A market whose
data is uninformative about a parameter does not affect that parameter's prior, and its estimate is the shared mean.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from patronage.functions.sql import to_column_map, literal, named
from patronage.media import fitting, series
from patronage.media.posterior import (
    PRIOR_DEVIATION,
    PRIOR_MEAN,
    MarketPosterior,
    unpack_channel_parameters,
)
from patronage.media.response import CHANNELS
from patronage.operators.rules import build_range_rules
from patronage.plans import stage
from patronage.plans.execution import repartition_for_compute
from patronage.plans.run import Run

_TRAIN_WEEKS_SQL = (
    f"least({series.TRAIN_WEEKS}, ceil(0.75 * count(*) OVER (PARTITION BY market_id)))"
)
_MOST_PASSES, _SETTLED = 20, 0.03
_FIT_SCHEMA = (
    "market_id bigint, train_weeks int, total_spend array<double>, alpha array<double>, lam array<double>, "
    "beta array<double>, coefficients array<double>"
)


@dataclass(frozen=True)
class SharedPrior:
    """Cross-market ``mean`` and standard ``deviation`` of each parameter, in the posterior's parameter vector order."""

    mean: list[float]
    deviation: list[float]

    def per_market(
        self, inputs: DataFrame, func: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Return one row per market by applying ``func`` to its training weeks, posterior and posterior mode."""

        def fit_market(weeks: pd.DataFrame) -> pd.DataFrame:
            market = MarketPosterior(
                weeks, np.array(self.mean), np.array(self.deviation)
            )
            return pd.DataFrame([func(weeks, market, market.mode().point)])

        return (
            repartition_for_compute(inputs.where("split = 'train'"), "market_id")
            .groupBy("market_id")
            .applyInPandas(fit_market, schema)
        )

    def improved(self, inputs: DataFrame) -> SharedPrior:
        """Return the updated prior: one Newton step for the means and MacKay's fixed-point update for the deviations.

        The single-market priors count as one extra market, which prevents variance collapse when there are few markets.
        """
        mean = np.array(self.mean)
        precision = np.array(self.deviation) ** -2.0

        def compute_market_stats(
            _: pd.DataFrame, market: MarketPosterior, mode: np.ndarray
        ) -> dict:
            market_information = np.diag(precision) - np.outer(
                precision, precision
            ) * np.linalg.inv(market.curvature(mode))
            return {
                "sums": np.concatenate(
                    [
                        precision * (mode - mean),
                        (mode - mean) ** 2,
                        market_information.ravel(),
                    ]
                )
            }

        market_stats = self.per_market(
            inputs, compute_market_stats, "sums array<double>"
        ).selectExpr("posexplode(sums) AS (place, term)")
        sums = np.zeros((len(mean) + 2, len(mean)))
        for index, total in market_stats.groupBy("place").sum("term").collect():
            sums.flat[index] = total
        gradient = sums[0]
        sum_of_squares = sums[1]
        information = sums[2:]
        hyperprior_precision = PRIOR_DEVIATION**-2.0
        newton_step = np.linalg.solve(
            information + np.diag(hyperprior_precision),
            gradient + hyperprior_precision * (PRIOR_MEAN - mean),
        )
        variance = (sum_of_squares + PRIOR_DEVIATION**2) / (
            np.diag(information) / precision + 1
        )
        # Round off floating-point noise, which depends on the order in which the markets were summed.
        return SharedPrior(
            (mean + newton_step).round(6).tolist(), np.sqrt(variance).round(6).tolist()
        )

    @classmethod
    def learn(cls, inputs: DataFrame) -> SharedPrior:
        """Update the single-market priors until convergence or the iteration limit. Expects materialized ``inputs``."""
        prior = cls(PRIOR_MEAN.tolist(), PRIOR_DEVIATION.tolist())
        for _ in range(_MOST_PASSES):
            previous, prior = prior, prior.improved(inputs)
            if (
                np.abs(
                    np.subtract(
                        [*prior.mean, *prior.deviation],
                        [*previous.mean, *previous.deviation],
                    )
                ).max()
                < _SETTLED
            ):
                break
        return prior


def build_pooled_inputs(weeks: DataFrame) -> DataFrame:
    """Build model inputs that use the first 75% of each market's weeks, capped at 156, for training."""
    # History lengths differ between markets, so scale the trend by a fixed four years rather than by each length.
    return fitting.build_model_inputs(
        series.build_design_table(weeks, _TRAIN_WEEKS_SQL).withColumns(
            to_column_map(t="week_index / 208")
        )
    )


def fit_with_prior(prior: SharedPrior, inputs: DataFrame) -> DataFrame:
    """Return each market's MAP estimates under ``prior``, as arrays indexed by channel."""

    def build_fit_row(
        weeks: pd.DataFrame, market: MarketPosterior, mode: np.ndarray
    ) -> dict:
        alpha, lam, beta = (
            values[:, 0] for values in unpack_channel_parameters(mode[None])
        )
        return {
            "market_id": weeks["market_id"].iloc[0],
            "train_weeks": len(weeks),
            "total_spend": [weeks[f"{channel}_spend"].sum() for channel in CHANNELS],
            "alpha": alpha,
            "lam": lam,
            "beta": beta * market.unit * market.used,
            "coefficients": market.control_coefficients(mode),
        }

    return prior.per_market(inputs, build_fit_row, _FIT_SCHEMA)


@stage.table("media/pooled/inputs")
def inputs(run: Run) -> DataFrame:
    """Build the weekly model inputs for every market."""
    return build_pooled_inputs(run.read("media_weeks"))


@stage.json_stage("media/pooled/shared_prior", SharedPrior)
def shared_prior(run: Run) -> SharedPrior:
    """Learn the shared prior's means and standard deviations across markets."""
    return SharedPrior.learn(inputs(run))


@stage.table("media/pooled/fits")
def fits(run: Run) -> DataFrame:
    """Fit every market's parameters under the shared prior."""
    return fit_with_prior(shared_prior(run), inputs(run))


@stage.table(
    "media/pooled/parameters",
    rules=build_range_rules(alpha=(0, 1), lam=(0, None), beta=(0, None)),
)
def parameters(run: Run) -> DataFrame:
    """Explode the fitted parameters to one row per market and channel, adding the shared ``alpha`` and ``lam``."""
    shared_alphas, shared_lams, _ = (
        values[:, 0].tolist()
        for values in unpack_channel_parameters(np.array([shared_prior(run).mean]))
    )
    channels = fits(run).selectExpr(
        "*", f"posexplode({literal(CHANNELS)}) AS (place, channel)"
    )
    array_exprs = {name: name for name in ("total_spend", "alpha", "lam", "beta")}
    array_exprs |= {
        "shared_alpha": literal(shared_alphas),
        "shared_lam": literal(shared_lams),
    }
    channel_cols = named(
        **{name: f"{expr}[place]" for name, expr in array_exprs.items()}
    )
    return channels.select("market_id", "channel", "train_weeks", *channel_cols)


@stage.report("media/reports/pooled_errors")
def errors_report(run: Run) -> DataFrame:
    """Report forecast errors for every market that has test weeks."""
    return fitting.compute_forecast_errors(fitting.forecast(inputs(run), fits(run)))
