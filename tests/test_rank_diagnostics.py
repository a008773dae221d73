"""Test the rank-normalised diagnostics against a NumPy reference implementation."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from patronage.functions.statistics import normal_quantile
from patronage.media import jobs
from patronage.media.chains import PARAMETERS, compute_convergence_diagnostics
from patronage.media.rank_diagnostics import (
    summarise_market_diagnostics,
    rank_diagnostics,
)
from tests.support import read_report

KEY = ["market_id", "channel", "parameter_name"]
FIGURES = ["used_draws", "split_rhat", "ess_bulk", "ess_tail"]


def scores(halves):
    ranks = pd.Series(halves.ravel()).rank()
    return np.reshape(
        [NormalDist().inv_cdf((rank - 0.375) / (halves.size + 0.25)) for rank in ranks],
        halves.shape,
    )


def variances(halves):
    within = (
        halves.var(axis=1, ddof=1).mean() if np.ptp(halves, axis=1).any() else np.nan
    )
    return within, within * (1 - 1 / halves.shape[1]) + halves.mean(axis=1).var(ddof=1)


def compute_effective_sample_size(halves):
    (within, pooled), n = variances(halves), halves.shape[1]
    centred = halves - halves.mean(axis=1, keepdims=True)
    rho = [
        1.0,
        *(
            1
            - (within - (centred[:, t:] * centred[:, :-t]).sum() / halves.size) / pooled
            for t in range(1, n)
        ),
    ]
    total, min_pair_sum = 0.0, np.inf
    for even, odd in zip(rho[::2], rho[1::2]):
        if even + odd <= 0:
            break
        min_pair_sum = np.minimum(min_pair_sum, even + odd)
        total += min_pair_sum
    return halves.size / np.maximum(2 * total - 1, 1 / np.log10(halves.size))


def compute_reference_diagnostics(draws):
    rows = []
    for group_key, channel_draws in draws.sort_values("draw_no").groupby(KEY[:2]):
        n = channel_draws.groupby("chain_no").size().min() // 2
        for name in PARAMETERS:
            chains = [
                values.to_numpy()
                for _, values in channel_draws.groupby("chain_no")[name]
            ]
            halves, metrics = (
                np.array([half for c in chains for half in (c[:n], c[len(c) - n :])]),
                [np.nan] * 3,
            )
            if n > 1:
                folded = scores(np.abs(halves - np.median(halves)).round(9))
                rhats = [
                    np.sqrt(pooled / within)
                    for within, pooled in map(variances, (scores(halves), folded))
                ]
                tail_ess = [
                    compute_effective_sample_size(1.0 * (halves <= q))
                    for q in np.percentile(halves, [5, 95])
                ]
                metrics = [
                    np.max(rhats),
                    compute_effective_sample_size(scores(halves)),
                    np.min(tail_ess),
                ]
            rows.append((*group_key, name, halves.size, *metrics))
    return pd.DataFrame(rows, columns=KEY + FIGURES)


def assert_matches_reference(diagnostics, draws):
    actual, expected = (
        pdf.set_index(KEY).sort_index()
        for pdf in (diagnostics, compute_reference_diagnostics(draws))
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-9)


def make_draws(chains_by_market):
    """Build draws from each market's synthetic chains; ``lam`` is rounded to create ties and ``beta`` is constant."""
    return pd.DataFrame(
        [
            (market, "tv", chain_no, 3 * draw_no, value, round(value), 1.0)
            for market, chains in chains_by_market.items()
            for chain_no, chain in enumerate(chains)
            for draw_no, value in enumerate(chain)
        ],
        columns=["market_id", "channel", "chain_no", "draw_no", *PARAMETERS],
    ).astype({"lam": float})


def test_normal_quantiles_are_accurate_to_double_precision(spark):
    probabilities = [1e-11, 1e-5, 0.0749, 0.075, 0.3, 0.5, 0.9, 0.93, 1 - 1e-7]
    actual = (
        spark.createDataFrame(pd.DataFrame({"p": probabilities}))
        .selectExpr(normal_quantile("p"))
        .toPandas()
        .iloc[:, 0]
    )
    np.testing.assert_allclose(
        actual, [NormalDist().inv_cdf(p) for p in probabilities], rtol=1e-14
    )


def test_job_matches_reference_and_reports_worst_diagnostics_per_market(
    spark, data_dir, tmp_path
):
    actual = jobs.media_rank_diagnostics(spark, data_dir, str(tmp_path)).toPandas()
    assert_matches_reference(actual, pd.read_parquet(f"{data_dir}/media_draws.parquet"))
    for row in read_report(tmp_path, "media/reports/rank_diagnostics"):
        market_pdf = actual[actual.market_id == row["market_id"]]
        assert (row["max_split_rhat"], row["min_ess_tail"]) == (
            market_pdf.split_rhat.max(),
            market_pdf.ess_tail.min(),
        )
        assert row["flagged"] == (
            market_pdf.split_rhat.max() >= 1.05 or market_pdf.ess_bulk.min() <= 100
        )


def test_uneven_short_and_autocorrelated_chains_match_reference_when_chunked(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    chain_lengths = {1: (61, 75, 90), 2: (1, 9), 3: (3, 2), 4: (5,), 5: (16, 16)}
    draws = make_draws(
        {
            market: [rng.normal(size=n).cumsum() for n in sizes]
            for market, sizes in chain_lengths.items()
        }
    )
    assert_matches_reference(
        rank_diagnostics(spark.createDataFrame(draws), stretch_draws=8).toPandas(),
        draws,
    )
    assert rank_diagnostics(spark.createDataFrame(draws).limit(0)).count() == 0


def test_flags_drift_and_unequal_variances_missed_by_classic_rhat(spark):
    noise = np.random.default_rng(1).normal(size=(4, 600))
    chains_by_market = {
        1: noise,
        2: noise + np.linspace(0, 3, 600),
        3: noise * [[1], [1], [1], [0.2]],
    }
    draws_df = spark.createDataFrame(make_draws(chains_by_market))
    assert compute_convergence_diagnostics(draws_df).where("NOT rhat_ok").isEmpty()
    summaries = {
        row.market_id: row
        for row in summarise_market_diagnostics(rank_diagnostics(draws_df)).collect()
    }
    assert [summaries[market].flagged for market in chains_by_market] == [
        False,
        True,
        True,
    ]
    assert summaries[1].min_ess_bulk == pytest.approx(noise.size, rel=0.2)


def test_small_channels_match_chunked_results_without_building_rank_table(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    chain_lengths = {1: (7, 6, 9), 2: (1, 9), 3: (3, 2), 4: (5,), 5: (8, 8)}
    chains_by_market = {
        market: [rng.normal(size=n).round(9) for n in sizes]
        for market, sizes in chain_lengths.items()
    }
    draws_df = spark.createDataFrame(make_draws(chains_by_market))
    expected = rank_diagnostics(draws_df, stretch_draws=2).toPandas()
    monkeypatch.delattr("patronage.media.rank_diagnostics._half_chains")
    actual = rank_diagnostics(draws_df).toPandas()
    pd.testing.assert_frame_equal(
        *(pdf.set_index(KEY).sort_index() for pdf in (actual, expected)), rtol=1e-9
    )
