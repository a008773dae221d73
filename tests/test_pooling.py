"""Test the hierarchical media model on synthetic markets with known parameters."""

import numpy as np
import pandas as pd
import pytest

from patronage.media import jobs
from patronage.media.pooling import SharedPrior, fit_with_prior, build_pooled_inputs
from patronage.media.posterior import PRIOR_DEVIATION, PRIOR_MEAN
from patronage.media.response import CHANNELS
from patronage.sources.tables import read_table
from tests.support import read_report, write_tables

CARRY_OVER = 0.75


def make_market(market_id, num_weeks):
    """Generate a TV-only market whose carry-over is much longer than the single-market prior expects."""
    rng = np.random.default_rng(market_id)
    spend = 100 * rng.random(num_weeks) * (rng.random(num_weeks) < 0.6)
    weights = CARRY_OVER ** np.arange(8)
    adstock = np.convolve(spend / 100, weights / weights.sum())[:num_weeks]
    return pd.DataFrame(
        {
            "market_id": market_id,
            "date_week": pd.date_range("2020-01-06", periods=num_weeks, freq="7D").date,
            "revenue": market_id
            * (600 + 900 * adstock / (adstock + 0.5) + rng.normal(0, 25, num_weeks)),
            **{f"{channel}_spend": spend * (channel == "tv") for channel in CHANNELS},
            "competitor_index": 1.0,
            "event_flag": 0,
        }
    )


def test_pooling_improves_estimates_for_markets_with_short_history(spark, tmp_path):
    weeks_by_market = dict(enumerate([208] * 8 + [13] * 8 + [1], 1))
    media_weeks = pd.concat(make_market(*entry) for entry in weeks_by_market.items())
    data_dir = write_tables(
        tmp_path / "data", media_weeks=media_weeks.to_dict("records")
    )
    pooled = (
        jobs.media_pooled_fit(spark, data_dir, f"{tmp_path}/out")
        .toPandas()
        .set_index("market_id")
        .sort_index()
    )
    tv = pooled[pooled.channel == "tv"]
    unused = pooled[pooled.channel != "tv"]
    assert list(tv.train_weeks) == [156] * 8 + [10] * 8 + [1]
    assert tv.total_spend[9] == pytest.approx(make_market(9, 13).tv_spend[:10].sum())
    assert (
        (unused.beta == 0).all()
        and unused.alpha.equals(unused.shared_alpha)
        and unused.lam.equals(unused.shared_lam)
    )
    assert tv.shared_alpha[1] == pytest.approx(CARRY_OVER, abs=0.05)
    assert len(read_report(tmp_path / "out", "media/reports/pooled_errors")) == 16

    default_prior = SharedPrior(PRIOR_MEAN.tolist(), PRIOR_DEVIATION.tolist())
    unpooled_df = fit_with_prior(
        default_prior, build_pooled_inputs(read_table(spark, data_dir, "media_weeks"))
    ).where("train_weeks = 10")
    (unpooled_error,) = unpooled_df.selectExpr(
        f"avg(abs(alpha[0] - {CARRY_OVER}))"
    ).first()
    assert (
        tv.alpha[tv.train_weeks == 10] - CARRY_OVER
    ).abs().mean() < unpooled_error / 2
