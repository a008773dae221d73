"""Weekly time series features per market: week index, seasonality, and spend scaled by its training maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, named, safe_divide
from patronage.media.response import CHANNELS, LAGS, adstock, saturation, steady_state
from patronage.operators.ordering import ordered_list, top_per_group
from patronage.operators.reshaping import unpivot

TRAIN_WEEKS = 156
IS_TRAINING = f"week_index < {TRAIN_WEEKS}"
CHANNEL_KEY = ["market_id", "channel"]
_MARKET_TIME_WINDOW = "OVER (PARTITION BY market_id ORDER BY date_week)"


def with_week_index(weeks: DataFrame) -> DataFrame:
    """Add ``week_index``, the zero-based row number within each market. Missing weeks leave no gap in the index."""
    return weeks.selectExpr(
        "*", f"row_number() {_MARKET_TIME_WINDOW} - 1 AS week_index"
    )


def select_training_weeks(weeks: DataFrame) -> DataFrame:
    """Return each market's first 156 rows with ``week_index``. Later rows are dropped before the shuffle."""
    training_weeks = top_per_group(weeks, ["market_id"], "date_week", TRAIN_WEEKS)
    return training_weeks.selectExpr(*weeks.columns, "rank - 1 AS week_index")


def build_design_table(
    weeks: DataFrame, train_weeks: int | str = TRAIN_WEEKS
) -> DataFrame:
    """Add the week index, a trend from 0 to 1, two yearly harmonics and a train/test split after ``train_weeks``."""
    fourier_terms = {
        f"{func}_{order}": f"round({func}({2 * order} * pi() * week_index / 52), 9)"
        for order in (1, 2)
        for func in ("sin", "cos")
    }
    trend = "week_index / greatest(max(week_index) OVER (PARTITION BY market_id), 1)"
    split = f"if(week_index < {train_weeks}, 'train', 'test')"
    return with_week_index(weeks).select(
        "*", *named(t=trend, **fourier_terms, split=split)
    )


def unpivot_channels(weeks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot the spend columns into one row per week and ``channel`` with its ``spend``."""
    return unpivot(
        weeks,
        ["market_id", *keep],
        "channel",
        "spend",
        {channel: f"{channel}_spend" for channel in CHANNELS},
    )


def with_recent_spend(
    indexed_weeks: DataFrame, is_training: str = IS_TRAINING
) -> DataFrame:
    """Add ``<channel>_recent``: the scaled spend of the last eight rows, oldest first and left-padded with zeros."""
    scaled_exprs = {
        f"{channel}_scaled": safe_divide(
            f"{channel}_spend",
            f"max(if({is_training}, {channel}_spend, 0D)) OVER (PARTITION BY market_id)",
        )
        for channel in CHANNELS
    }
    recent_exprs = {
        f"{channel}_recent": array_of(
            f"lag({channel}_scaled, {lag}, 0D) {_MARKET_TIME_WINDOW}"
            for lag in reversed(range(LAGS))
        )
        for channel in CHANNELS
    }
    return indexed_weeks.select("*", *named(**scaled_exprs)).select(
        *indexed_weeks.columns, *named(**recent_exprs)
    )


def build_channel_histories(weeks: DataFrame) -> DataFrame:
    """Aggregate training weeks per market and channel. ``scaled`` holds the scaled spend after seven leading zeros."""
    training_spend = unpivot_channels(
        select_training_weeks(weeks), ["week_index", "revenue"]
    )
    histories = training_spend.groupBy(*CHANNEL_KEY).agg(
        *named(
            weeks="int(count(*))",
            max_spend="max(spend)",
            mean_spend="avg(spend)",
            total_spend="sum(spend)",
            mean_revenue="avg(revenue)",
            spends=ordered_list("spend", "week_index"),
        )
    )
    scaled = f"concat(array_repeat(0D, {LAGS - 1}), transform(spends, spend -> {safe_divide('spend', 'max_spend')}))"
    return histories.select("*", *named(scaled=scaled)).drop("spends")


def compute_mean_parameters(draws: DataFrame) -> DataFrame:
    """Average ``alpha``, ``lam`` and ``beta`` over each channel's draws."""
    return draws.groupBy(*CHANNEL_KEY).agg(
        *named(alpha="avg(alpha)", lam="avg(lam)", beta="avg(beta)")
    )


def compute_advertising_pressure(weeks: DataFrame, draws: DataFrame) -> DataFrame:
    """Compute weekly adstocked, saturated and steady-state spend using each channel's posterior mean parameters."""
    channel_structs = array_of(
        f"struct('{name}' AS channel, {name}_spend AS spend, {name}_recent AS recent)"
        for name in CHANNELS
    )
    channel_spend = with_recent_spend(with_week_index(weeks)).selectExpr(
        "market_id", "date_week", f"inline({channel_structs})"
    )
    adstocked = channel_spend.join(compute_mean_parameters(draws), CHANNEL_KEY).select(
        "*", *named(adstock=adstock("recent", "alpha"))
    )
    effects = named(
        saturated=saturation("adstock", "lam"),
        steady_state=steady_state(f"recent[{LAGS - 1}]", "alpha"),
    )
    return adstocked.select(
        "market_id", "date_week", "channel", "spend", "adstock", *effects
    )
