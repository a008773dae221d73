"""Posterior summaries and convergence diagnostics for MCMC draws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, named
from patronage.media.attribution import DRAW_KEY
from patronage.media.response import decay_weights
from patronage.media.series import CHANNEL_KEY
from patronage.operators.intervals import compute_narrowest_intervals

PARAMETERS = ("alpha", "lam", "beta")
RHAT_LIMIT, ESS_LIMIT = 1.05, 100
_PARAMETER_KEY = [*CHANNEL_KEY, "parameter_name"]
_DRAWS_PER_CHUNK = 4096


def compute_decay_profiles(draws: DataFrame) -> DataFrame:
    """Compute each channel's mean adstock decay rate, its 94% highest-density interval and eight weekly lag weights."""
    alpha_intervals = compute_narrowest_intervals(
        draws, CHANNEL_KEY, "alpha", DRAW_KEY, decimals=9
    )
    return alpha_intervals.select(
        *CHANNEL_KEY,
        "draws",
        *named(
            alpha_mean="mean",
            alpha_low="low",
            alpha_high="high",
            decay=decay_weights("mean"),
        ),
    )


def _compute_chain_moments(draws: DataFrame) -> DataFrame:
    """Compute the mean, variance and sum of squared successive differences per parameter and chain.

    Long chains are split across tasks in chunks of 4,096 draws, whose moments are then pooled.
    Each chunk also includes the difference between its first draw and the previous chunk's last draw.
    """
    chunk_window = (
        "OVER (PARTITION BY market_id, channel, chain_no, stretch ORDER BY draw_no)"
    )
    diff_cols = named(
        **{
            f"{name}_step": f"{name} - lag({name}) {chunk_window}"
            for name in PARAMETERS
        }
    )
    parameter_structs = (
        f"struct('{name}' AS parameter_name, {name} AS value, {name}_step AS step)"
        for name in PARAMETERS
    )
    chunk_moments = (
        draws.selectExpr("*", f"draw_no div {_DRAWS_PER_CHUNK} AS stretch")
        .select("*", *diff_cols)
        .selectExpr(
            *CHANNEL_KEY,
            "chain_no",
            "stretch",
            "draw_no",
            f"inline({array_of(parameter_structs)})",
        )
        .groupBy(*_PARAMETER_KEY, "chain_no", "stretch")
        .agg(
            *named(
                size="count(*)",
                mean="avg(value)",
                spread="var_pop(value)",
                opening="min_by(value, draw_no)",
                closing="max_by(value, draw_no)",
                inner_steps="coalesce(sum(step * step), 0)",
            )
        )
    )
    chain_partition = f"PARTITION BY {', '.join(_PARAMETER_KEY)}, chain_no"
    cross_chunk_cols = named(
        centre=f"sum(size * mean) OVER ({chain_partition}) / sum(size) OVER ({chain_partition})",
        all_steps=f"inner_steps + coalesce(pow(opening - lag(closing) OVER ({chain_partition} ORDER BY stretch), 2), 0)",
    )
    return (
        chunk_moments.select("*", *cross_chunk_cols)
        .groupBy(*_PARAMETER_KEY, "chain_no")
        .agg(
            *named(
                draws="sum(size)",
                centre="max(centre)",
                variance="try_divide(sum(size * (spread + pow(mean - centre, 2))), sum(size) - 1)",
                moves="sum(all_steps) > 0",
                steps="sum(size) - 1",
                squared_steps="sum(all_steps)",
            )
        )
    )


def compute_convergence_diagnostics(draws: DataFrame) -> DataFrame:
    """Compute the Gelman-Rubin R-hat and effective sample size (ESS) for every parameter.

    ESS assumes an AR(1) process whose autocorrelation is estimated from the squared differences
    between consecutive draws, relative to the variance pooled over all chains.
    """
    pooled_variance = "(1 - count(*) / sum(draws)) * avg(variance) + var_samp(centre)"
    moment_aggs = named(
        chains="count(*)",
        draws="sum(draws)",
        within="avg(variance)",
        pooled=f"if(min(draws) > 1 AND bool_or(moves), {pooled_variance}, NULL)",
        mean_squared_step="try_divide(sum(squared_steps), sum(steps))",
    )
    parameter_moments = (
        _compute_chain_moments(draws).groupBy(*_PARAMETER_KEY).agg(*moment_aggs)
    )
    autocorrelation = "greatest(0D, 1 - try_divide(mean_squared_step, 2 * pooled))"
    return parameter_moments.selectExpr(
        *_PARAMETER_KEY,
        "chains",
        "draws",
        "sqrt(try_divide(pooled, within)) AS rhat",
        f"coalesce(rhat < {RHAT_LIMIT}, true) AS rhat_ok",
        f"if(rhat IS NULL, NULL, greatest(1D, draws * (1 - {autocorrelation}) / (1 + {autocorrelation}))) AS ess",
        f"coalesce(ess > {ESS_LIMIT}, true) AS ess_ok",
    )


def check_market_convergence(draws: DataFrame) -> DataFrame:
    """Flag each market as ``converged`` if all its parameters pass both the R-hat and ESS checks."""
    return (
        compute_convergence_diagnostics(draws)
        .groupBy("market_id")
        .agg(*named(converged="bool_and(rhat_ok AND ess_ok)"))
    )


def have_chains_converged(samples: np.ndarray) -> bool:
    """Return whether sampling can stop, given samples of shape (parameter, chain, draw).

    Applies the checks of :func:`compute_convergence_diagnostics` with a safety factor of two.
    """
    _, num_chains, num_draws = samples.shape
    within_variance = samples.var(axis=2, ddof=1).mean(axis=1)
    pooled_variance = (1 - 1 / num_draws) * within_variance + samples.mean(axis=2).var(
        axis=1, ddof=1
    )
    autocorrelation = np.maximum(
        0, 1 - (np.diff(samples) ** 2).mean(axis=(1, 2)) / (2 * pooled_variance)
    )
    ess = num_chains * num_draws * (1 - autocorrelation) / (1 + autocorrelation)
    return bool(
        np.all(np.sqrt(pooled_variance / within_variance) < (1 + RHAT_LIMIT) / 2)
        and np.all(ess > 2 * ESS_LIMIT)
    )
