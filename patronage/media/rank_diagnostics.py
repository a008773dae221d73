"""Rank-normalised split R-hat, and bulk and tail effective sample sizes (Vehtari et al., 2021).

The classic diagnostics compare whole chains by mean and variance, so they pass chains that all drift alike, differ
only in width or have heavy tails. Here each chain is split in two, which exposes drift; values are replaced by
the normal scores of their ranks, which tames tails; and the distances from the median are judged too, which
exposes unequal widths. Effective sizes sum the autocorrelations over as many lags as matter.

The draws of an ordinary channel are shuffled once and judged in one task. For a channel with more, ranks come from
range partitions and autocovariances from stretches of the half-chains, so one market may have any number of draws.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.functions.sql import flag, named
from patronage.functions.statistics import normal_quantile, is_non_constant
from patronage.media.chains import ESS_LIMIT, PARAMETERS, RHAT_LIMIT
from patronage.media.series import CHANNEL_KEY
from patronage.operators.ordering import ordered_list, with_rank, with_running_totals
from patronage.operators.reshaping import unpivot
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import (
    materialize,
    run_concurrently,
    repartition_for_compute,
)

_PARAMETER_KEY = [*CHANNEL_KEY, "parameter_name"]
_SERIES_KEY = [*_PARAMETER_KEY, "series"]
_POSITION_COLUMNS = ["half", "place", "n"]
_TAIL_PERCENTS = {"low_tail": 5, "high_tail": 95}
_METRIC_COLUMNS = ("split_rhat", "ess_bulk", "ess_tail")
_MAX_DRAWS_PER_TASK = 2**18


def _half_chains(draws: DataFrame, lengths: DataFrame) -> DataFrame:
    """Every parameter's ``value`` at each ``place``, from 0, of each ``half`` of ``n`` draws."""
    ranked = join_skewed_dimension(
        with_rank(draws, ["draw_no"], [*CHANNEL_KEY, "chain_no"], many_groups=True),
        lengths,
        CHANNEL_KEY,
    )
    halves = ranked.where("rank <= n OR rank > group_size - n").select(
        "*",
        *named(
            half="2L * chain_no + int(rank > n)",
            place="if(rank > n, rank - group_size + n, rank) - 1",
        ),
    )
    return materialize(
        unpivot(
            halves,
            [*CHANNEL_KEY, *_POSITION_COLUMNS],
            "parameter_name",
            "value",
            dict(zip(PARAMETERS, PARAMETERS)),
        )
    )


def _levels(values: DataFrame, column: str, ties: str) -> DataFrame:
    """Each parameter's distinct values of a column, with the draws ``below`` each and its normal ``score``."""
    counts = values.groupBy(*_PARAMETER_KEY, column).agg(*named(ties=ties))
    running = with_running_totals(
        counts, [column], ["ties"], _PARAMETER_KEY, many_groups=True
    )
    shares = running.select(
        "*",
        *named(
            below="running_ties - ties",
            share="(running_ties - (ties - 1) / 2 - 0.375) / (total_ties + 0.25)",
        ),
    )
    return materialize(
        shares.select(
            *counts.columns,
            "below",
            "total_ties",
            *named(score=normal_quantile("share")),
        )
    )


def _build_diagnostic_series(halves: DataFrame) -> DataFrame:
    """Four series of numbers ``x`` for every parameter: its scores, those of its distances, and two tail indicators."""
    levels = _levels(halves, "value", "count(*)")
    middle = levels.where(
        "below <= total_ties div 2 AND below + ties >= total_ties div 2"
    )
    medians = middle.groupBy(*_PARAMETER_KEY).agg(
        *named(median="(min(value) + max(value)) / 2")
    )
    folded = join_skewed_dimension(levels, medians, _PARAMETER_KEY).selectExpr(
        "*", "round(abs(value - median), 9) AS distance"
    )
    distances = _levels(folded, "distance", "sum(ties)").selectExpr(
        *_PARAMETER_KEY, "distance", "score AS folded"
    )
    # An interpolated percentile lies below the next larger value, so the rank before it decides.
    tails = {
        name: flag(f"below <= (total_ties - 1) * {percent} div 100")
        for name, percent in _TAIL_PERCENTS.items()
    }
    scores = folded.join(distances, [*_PARAMETER_KEY, "distance"]).select(
        *_PARAMETER_KEY, "value", "folded", *named(bulk="score", **tails)
    )
    numbers = {name: f"double({name})" for name in ("bulk", "folded", *tails)}
    scored = materialize(
        join_skewed_dimension(halves, scores, [*_PARAMETER_KEY, "value"])
    )
    return unpivot(
        scored, [*_PARAMETER_KEY, *_POSITION_COLUMNS], "series", "x", numbers
    )


def _compute_variances(moments: DataFrame) -> DataFrame:
    """The ``within`` and ``pooled`` variance of each series that moves within any half-chain."""
    figures = named(
        halves="count(*)",
        moves="bool_or(moves)",
        within="avg(variance)",
        pooled="avg(variance) * (max(n) - 1) / max(n) + var_samp(mean)",
    )
    return materialize(
        moments.groupBy(*_SERIES_KEY, "n").agg(*figures).where("moves").drop("moves")
    )


def _sum_lagged_products(
    stretches: DataFrame, first: int, end: int, size: int
) -> DataFrame:
    """Per series and ``lag`` from ``first`` up to ``end`` stretches of ``size``, the summed ``products`` of deviations."""
    half = [*_SERIES_KEY, "half"]
    offsets = stretches.selectExpr(
        "*", f"explode(sequence({first}, {end})) AS offset"
    ).where(f"offset * {size} < n")
    later = stretches.selectExpr(*half, "stretch AS later_stretch", "xs AS later_xs")
    pairs = offsets.selectExpr("*", "stretch + offset AS later_stretch").join(
        later, [*half, "later_stretch"]
    )
    pairs = repartition_for_compute(pairs, *half, "stretch", "offset").selectExpr(
        *_SERIES_KEY,
        f"offset * {size}L - size(xs) + 1 AS least_lag",
        "xs AS products",
        "later_xs",
        "mean",
    )

    def correlate(batches):
        for rows in batches:
            both = zip(rows.pop("later_xs"), rows["products"], rows.pop("mean"))
            products = [
                np.correlate(later - mean, earlier - mean, "full")
                for later, earlier, mean in both
            ]
            yield rows.assign(products=pd.Series(products, rows.index, object))

    correlated = pairs.mapInPandas(
        correlate, pairs.drop("later_xs", "mean").schema.toNullable()
    )
    lags = correlated.selectExpr(
        "*", "posexplode(products) AS (step, product)"
    ).selectExpr("*", "least_lag + step lag")
    wanted = lags.where(f"lag >= {first * size} AND lag < {end * size}")
    return wanted.groupBy(*_SERIES_KEY, "lag").agg(*named(products="sum(product)"))


def _compute_effective_sample_sizes(
    stretches: DataFrame, variances: DataFrame, size: int
) -> DataFrame:
    """Each series' ``ess`` by Geyer's initial monotone sequence.

    The sums of successive pairs of autocorrelations are capped by all earlier ones, and count while positive. Lags
    are taken in windows that double, and only series that have not ended yet go on to the next.
    """
    unfinished = variances.where("series <> 'folded'").selectExpr(
        "*", "double('inf') AS cap", "0D AS total"
    )
    facts = variances.columns
    finished = []
    first = 0
    end = 1
    while not (finished and unfinished.isEmpty()):
        needed = (
            join_skewed_dimension(
                stretches, unfinished.select(*_SERIES_KEY), _SERIES_KEY
            )
            if finished
            else stretches
        )
        lags = join_skewed_dimension(
            _sum_lagged_products(needed, first, end, size), unfinished, _SERIES_KEY
        )
        correlation = "if(lag = 0, 1D, 1 - (within - products / n / halves) / pooled)"
        pairs = lags.groupBy(*unfinished.columns, *named(k="lag div 2")).agg(
            *named(pair=f"sum({correlation})")
        )
        running = f"min(if(2 * k + 1 < n, pair, 0D)) OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY k)"
        capped = pairs.selectExpr("*", f"greatest(least(cap, {running}), 0D) AS capped")
        summed = materialize(
            capped.groupBy(*facts).agg(
                *named(cap="min(capped)", total="max(total) + sum(capped)")
            )
        )
        goes_on = f"cap > 0 AND n > {end * size}"
        finished.append(summed.where(f"NOT ({goes_on})"))
        unfinished = summed.where(goes_on)
        first = end
        end = 2 * end
    ess = "n * halves / greatest(2 * total - 1, 1 / log10(n * halves))"
    return reduce(DataFrame.union, finished).select(*_SERIES_KEY, *named(ess=ess))


def _extreme_or_null(pick: str, figure: str, *series: str) -> str:
    """Aggregate: the least or greatest of a figure of these series, or null if any of them has none."""
    among = f"FILTER (WHERE series IN ({', '.join(map(repr, series))}))"
    return (
        f"if(count({figure}) {among} = {len(series)}, {pick}({figure}) {among}, NULL)"
    )


def _diagnose_in_chunks(
    draws: DataFrame, lengths: DataFrame, stretch_draws: int
) -> DataFrame:
    """The figures of channels of any size."""
    series = _build_diagnostic_series(_half_chains(draws, lengths))

    half = [*_SERIES_KEY, "half", "n"]
    gathered = series.where("series <> 'folded'").groupBy(
        *half, *named(stretch=f"place div {stretch_draws}")
    )
    moments = materialize(
        series.groupBy(*half).agg(
            *named(mean="avg(x)", variance="var_samp(x)", moves=is_non_constant("x"))
        )
    )
    centred = join_skewed_dimension(
        gathered.agg(*named(xs=ordered_list("x", "place"))),
        moments.select(*half, "mean"),
        half,
    )
    stretches, variances = run_concurrently(
        draws.sparkSession,
        lambda: materialize(centred),
        lambda: _compute_variances(moments),
    )

    figures = variances.join(
        _compute_effective_sample_sizes(stretches, variances, stretch_draws),
        _SERIES_KEY,
        "left",
    )
    return figures.groupBy(*_PARAMETER_KEY).agg(
        *named(
            split_rhat=_extreme_or_null(
                "max", "sqrt(pooled / within)", "bulk", "folded"
            ),
            ess_bulk=_extreme_or_null("min", "ess", "bulk"),
            ess_tail=_extreme_or_null("min", "ess", *_TAIL_PERCENTS),
        )
    )


def _build_normal_score_table(size: int) -> np.ndarray:
    return np.array(
        list(
            map(
                NormalDist().inv_cdf,
                (np.arange(2, 2 * size + 1) / 2 - 0.375) / (size + 0.25),
            )
        )
    )


def _rank_normalise(values: np.ndarray, by_half_rank: np.ndarray) -> np.ndarray:
    _, levels, ties = np.unique(values, return_inverse=True, return_counts=True)
    return by_half_rank[2 * np.cumsum(ties) - ties - 1][levels]


def _round_half_up(distances: np.ndarray) -> np.ndarray:
    """Nine decimals as in SQL, which rounds a number's shortest decimal form half up."""
    scaled = distances * 1e9
    rounded = np.rint(scaled) / 1e9
    unclear = ~(np.abs(scaled % 1 - 0.5) > scaled * 1e-15)
    rounded[unclear] = [
        int(Fraction(str(x)) * 10**9 + Fraction(1, 2)) / 10**9
        for x in distances[unclear]
    ]
    return rounded


def _build_diagnostic_arrays(
    values: np.ndarray, by_half_rank: np.ndarray
) -> list[np.ndarray]:
    ordered = np.sort(values)
    median = (ordered[len(values) // 2 - 1] + ordered[len(values) // 2]) / 2
    tails = (
        values <= ordered[(len(values) - 1) * percent // 100]
        for percent in _TAIL_PERCENTS.values()
    )
    return [
        _rank_normalise(values, by_half_rank),
        _rank_normalise(_round_half_up(np.abs(values - median)), by_half_rank),
        *tails,
    ]


def _diagnose_channel(draws: pa.Table) -> pa.Table:
    """The figures of one channel whose half-chains have ``n`` draws, at least two."""
    draws, n = (
        draws.sort_by([("chain_no", "ascending"), ("draw_no", "ascending")]),
        draws["n"][0].as_py(),
    )
    _, starts, sizes = np.unique(
        draws["chain_no"].to_numpy(), return_index=True, return_counts=True
    )
    used = (np.append(starts, starts + sizes - n)[:, None] + np.arange(n)).ravel()
    scores = _build_normal_score_table(len(used))
    series = np.array(
        [
            _build_diagnostic_arrays(draws[name].to_numpy()[used], scores)
            for name in PARAMETERS
        ]
    ).reshape(3, 4, -1, n)

    means = series.mean(axis=3, keepdims=True)
    covariances = (
        np.fft.irfft((np.abs(np.fft.rfft(series - means, 2 * n)) ** 2).mean(axis=2))[
            ..., :n
        ]
        / n
    )
    moves = (series != series[..., :1]).any(axis=(2, 3))[..., None]
    within = np.where(moves, covariances[..., :1] * n / (n - 1), np.nan)
    pooled = within * (n - 1) / n + means.var(axis=2, ddof=1)
    correlations = 1 - (within - covariances) / pooled
    correlations[..., 0] = 1
    pairs = correlations[..., : n - 1 : 2] + correlations[..., 1::2]
    total = np.maximum(np.minimum.accumulate(pairs, axis=2), 0).sum(axis=2)
    ess = len(used) / np.maximum(2 * total - 1, 1 / np.log10(len(used)))

    figures = (
        np.sqrt(pooled / within)[:, :2, 0].max(axis=1),
        ess[:, 0],
        ess[:, 2:].min(axis=1),
    )
    keys = [pa.repeat(draws[key][0], len(PARAMETERS)) for key in CHANNEL_KEY]
    columns = [
        *keys,
        list(PARAMETERS),
        *(pa.array(figure, from_pandas=True) for figure in figures),
    ]
    return pa.table(columns, [*_PARAMETER_KEY, *_METRIC_COLUMNS])


def rank_diagnostics(draws: DataFrame, stretch_draws: int = 1024) -> DataFrame:
    """Every parameter's ``used_draws``, ``split_rhat``, ``ess_bulk`` and ``ess_tail``.

    Each chain gives its first and its last n draws, n being half the length of the channel's shortest chain. A figure
    is null if a series that it needs is constant within every half-chain. No result depends on ``stretch_draws``,
    which sizes the pieces of work: a task takes a whole channel if that is small beside a product of two stretches.
    """
    if stretch_draws < 2 or stretch_draws % 2:
        raise ValueError(
            "lags are summed in pairs, so a stretch must hold an even number of draws"
        )
    keys = [*CHANNEL_KEY, "chain_no", "draw_no"]
    sound = [
        *(f"{key} IS NOT NULL" for key in keys),
        *(f"abs({name}) < double('inf')" for name in PARAMETERS),
    ]
    chains = draws.groupBy(*keys[:-1]).agg(
        *named(count="count(*)", sound=f"count_if({' AND '.join(sound)})")
    )
    fits_task = f"sum(sound) = sum(count) AND sum(count) <= {min(stretch_draws**2 // 4, _MAX_DRAWS_PER_TASK)}"
    shape = named(n="min(count) div 2", chains="count(*)", fits_task=fits_task)
    lengths = materialize(chains.groupBy(*CHANNEL_KEY).agg(*shape))

    ordinary = lengths.where("fits_task AND n > 1").select(*CHANNEL_KEY, "n")
    channels = repartition_for_compute(
        join_skewed_dimension(draws.select(*keys, *PARAMETERS), ordinary, CHANNEL_KEY),
        *CHANNEL_KEY,
    )
    layout = lengths.select(
        *CHANNEL_KEY,
        *named(parameter_name="''", **dict.fromkeys(_METRIC_COLUMNS, "0D")),
    )
    by_parameter = channels.groupBy(*CHANNEL_KEY).applyInArrow(
        _diagnose_channel, layout.schema.toNullable()
    )
    if not (others := lengths.where("NOT fits_task")).isEmpty():
        their_draws = join_skewed_dimension(
            draws, others.select(*CHANNEL_KEY), CHANNEL_KEY
        )
        by_parameter = by_parameter.unionByName(
            _diagnose_in_chunks(their_draws, others, stretch_draws)
        )
    listed = unpivot(
        lengths,
        CHANNEL_KEY,
        "parameter_name",
        "used_draws",
        dict.fromkeys(PARAMETERS, "2 * n * chains"),
    )
    return listed.join(by_parameter, _PARAMETER_KEY, "left")


def summarise_market_diagnostics(diagnostics: DataFrame) -> DataFrame:
    """Each market's worst figures, nulls aside; it is ``flagged`` if they miss the limit of R-hat or of bulk size."""
    worst = named(
        max_split_rhat="max(split_rhat)",
        min_ess_bulk="min(ess_bulk)",
        min_ess_tail="min(ess_tail)",
    )
    flagged = f"(max_split_rhat >= {RHAT_LIMIT} OR min_ess_bulk <= {ESS_LIMIT}) IS TRUE"
    return (
        diagnostics.groupBy("market_id")
        .agg(*worst)
        .select("*", *named(flagged=flagged))
    )
