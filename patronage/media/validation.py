"""Validation of the media mix model: prior predictive checks and parameter recovery."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, to_column_map, literal, named
from patronage.functions.statistics import seeded_normal
from patronage.media import posterior
from patronage.media.fitting import baseline, contributions, fit_markets
from patronage.media.response import CHANNELS
from patronage.media.series import IS_TRAINING, TRAIN_WEEKS
from patronage.operators.splits import SEED

# Ground truth for the synthetic revenue: channel parameters in CHANNELS order, then the baseline and noise scale.
KNOWN_PARAMETERS = {
    "alpha": (0.7, 0.5, 0.3, 0.2, 0.1),
    "lam": (0.5, 0.8, 1.0, 0.3, 0.4),
    "beta": (2.5, 1.2, 0.8, 1.8, 2.0),
}
KNOWN_BASE, KNOWN_NOISE = 5.0, 0.05

# Priors are implausible if the share of negative-revenue weeks, or the upper bound over mean revenue, exceeds its limit.
NEGATIVE_SHARE_LIMIT, RANGE_LIMIT = 0.05, 10


def recover_parameters(inputs: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit revenue simulated from known parameters and real spend, and check that the intervals cover the true values.

    If a market's spend varies too little to identify a channel, the interval is wide or misses the true value.
    """
    true_parameters = named(
        **{name: literal(values) for name, values in KNOWN_PARAMETERS.items()}
    )
    noise = f"{literal(KNOWN_NOISE)} * {seeded_normal(seed, 'market_id', 'week_index')}"
    revenue = " + ".join([literal(KNOWN_BASE), noise, *contributions().values()])
    synthetic_inputs = (
        inputs.filter(f"market_weeks >= {TRAIN_WEEKS}")
        .select("*", *true_parameters)
        .withColumns(to_column_map(revenue=revenue))
    )
    result_structs = array_of(
        f"struct('{name}' AS parameter_name, {literal(KNOWN_PARAMETERS[name])}[place] AS true_value, "
        f"{name}[place] AS estimate, {name}_low[place] AS interval_low, {name}_high[place] AS interval_high)"
        for name in ("alpha", "lam")
    )
    return (
        fit_markets(synthetic_inputs)
        .selectExpr("*", f"posexplode({literal(CHANNELS)}) AS (place, channel)")
        .filter("beta[place] > 0")
        .selectExpr("market_id", "channel", f"inline({result_structs})")
        .selectExpr(
            "*", "true_value BETWEEN interval_low AND interval_high AS recovered"
        )
    )


def _prior_draws_sql(num_draws: int, seed: int) -> str:
    """Build a SQL array of prior draws. They are in units of mean revenue, so they apply to every market."""
    rng = np.random.default_rng(seed)
    points = rng.normal(
        posterior.PRIOR_MEAN,
        posterior.PRIOR_DEVIATION,
        (num_draws, len(posterior.PRIOR_MEAN)),
    )
    alpha, lam, beta = posterior.unpack_channel_parameters(points)
    coefficients = rng.normal(
        posterior.CONTROL_MEAN,
        posterior.CONTROL_DEVIATION,
        (num_draws, len(posterior.CONTROL_MEAN)),
    )
    vectors = {
        "alpha": alpha.T,
        "lam": lam.T,
        "beta": beta.T,
        "coefficients": coefficients,
    }
    draws = [
        {
            "draw_no": draw_no,
            "noise": np.exp(points[draw_no, -1]),
            **{name: rows[draw_no].tolist() for name, rows in vectors.items()},
        }
        for draw_no in range(num_draws)
    ]
    fields = ", ".join(f"{name}: array<double>" for name in vectors)
    return f"from_json({literal(json.dumps(draws))}, 'array<struct<draw_no: int, noise: double, {fields}>>')"


def check_priors(
    inputs: DataFrame, num_draws: int = 200, seed: int = SEED
) -> DataFrame:
    """Run a prior predictive check per market, comparing revenue simulated from its spend with observed revenue.

    ``prior_low`` is the 3rd percentile of the per-draw weekly minimums and ``prior_high`` the 97th of
    the maximums. Priors are ``plausible`` if that range covers every week with nonzero revenue, stays
    within ten times the observed mean, and simulated revenue is rarely negative.
    """
    nonzero_revenue = "nullif(revenue, 0D)"
    observed_stats = {
        f"observed_{name}": f"{agg_func}({nonzero_revenue}) OVER (PARTITION BY market_id)"
        for name, agg_func in (("low", "min"), ("mean", "avg"), ("high", "max"))
    }
    noise = f"noise * {seeded_normal(seed, 'draw_no', 'week_index')}"
    simulated_revenue = f"abs(observed_mean) * ({' + '.join([baseline(), *contributions().values(), noise])})"
    draw_stats = (
        inputs.filter(IS_TRAINING)
        .select("*", *named(**observed_stats))
        .selectExpr("*", f"inline({_prior_draws_sql(num_draws, seed)})")
        .select(
            "market_id", *observed_stats, "draw_no", *named(implied=simulated_revenue)
        )
        .groupBy("market_id", *observed_stats, "draw_no")
        .agg(
            *named(
                weeks="count(*)",
                low="min(implied)",
                mean="avg(implied)",
                high="max(implied)",
                negative="avg(int(implied < 0))",
            )
        )
    )
    market_stats = draw_stats.groupBy("market_id", "weeks", *observed_stats).agg(
        *named(
            prior_low="percentile(low, 0.03)",
            prior_median="median(mean)",
            prior_high="percentile(high, 0.97)",
            negative_share="avg(negative)",
        )
    )
    is_plausible = (
        "prior_low <= observed_low AND observed_high <= prior_high "
        f"AND prior_high <= {RANGE_LIMIT} * observed_mean AND negative_share <= {NEGATIVE_SHARE_LIMIT}"
    )
    return market_stats.selectExpr("*", f"coalesce({is_plausible}, false) AS plausible")
