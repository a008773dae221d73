"""Per-market fitting, posterior sampling and forecasting for the media model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.sql import array_of, named, safe_divide
from patronage.media.chains import have_chains_converged
from patronage.media.posterior import (
    CONTROL_PRIORS,
    MarketPosterior,
    unpack_channel_parameters,
    sample_market_batch,
)
from patronage.media.response import CHANNELS, adstock, saturation
from patronage.media.series import IS_TRAINING, TRAIN_WEEKS, with_recent_spend
from patronage.operators.splits import SEED
from patronage.plans.execution import repartition_for_compute
from patronage.sources.schemas import TABLE_SCHEMAS, to_ddl

_ESTIMATE_COLUMNS = (
    "alpha",
    "alpha_low",
    "alpha_high",
    "lam",
    "lam_low",
    "lam_high",
    "beta",
)
_WEEK_COLUMNS = [
    "market_id",
    "week_index",
    "revenue",
    "controls",
    *(f"{name}_recent" for name in CHANNELS),
]
_MARKET_BATCH_SIZE = 48
FIT_COLUMNS = {
    "market_id": "bigint",
    **dict.fromkeys(_ESTIMATE_COLUMNS, "array<double>"),
    "coefficients": "array<double>",
    "noise": "double",
    "fitted_weeks": "int",
    "converged": "boolean",
}


def build_model_inputs(design: DataFrame) -> DataFrame:
    """Add recent spend, a ``controls`` array and the market's week count to the design table."""
    return with_recent_spend(
        repartition_for_compute(design, "market_id"), "split = 'train'"
    ).select(
        "*",
        *named(
            controls=array_of(CONTROL_PRIORS),
            market_weeks="count(*) OVER (PARTITION BY market_id)",
        ),
    )


def contributions() -> dict[str, str]:
    """Return SQL for each channel's weekly contribution, given model inputs and ``alpha``, ``lam``, ``beta`` arrays."""
    return {
        name: f"beta[{i}] * {saturation(adstock(f'{name}_recent', f'alpha[{i}]'), f'lam[{i}]')}"
        for i, name in enumerate(CHANNELS)
    }


def baseline() -> str:
    """Return SQL for weekly revenue without advertising, given a ``coefficients`` array."""
    return " + ".join(
        f"coefficients[{i}] * controls[{i}]" for i in range(len(CONTROL_PRIORS))
    )


def _apply_per_market(
    inputs: DataFrame, func: Callable[[int, MarketPosterior], pd.DataFrame], schema: str
) -> DataFrame:
    def apply_to_group(key, weeks):
        return func(int(key[0]), MarketPosterior(weeks)).assign(market_id=key[0])

    return (
        inputs.where(IS_TRAINING)
        .select(*_WEEK_COLUMNS)
        .groupBy("market_id")
        .applyInPandas(apply_to_group, schema)
    )


def _estimate(_: int, market: MarketPosterior) -> pd.DataFrame:
    mode, converged = market.mode()
    margin = 1.96 * np.sqrt(np.diag(np.linalg.inv(market.curvature(mode))))
    alpha, lam, beta = unpack_channel_parameters(
        np.array([mode, mode - margin, mode + margin])
    )
    estimates = dict(
        zip(
            _ESTIMATE_COLUMNS,
            [*alpha.T, *lam.T, beta[:, 0] * market.unit * market.used],
        )
    )
    diagnostics = {
        "noise": np.exp(mode[-1]) * market.unit,
        "fitted_weeks": len(market.target),
        "converged": converged,
    }
    return pd.DataFrame(
        [
            {
                **estimates,
                "coefficients": market.control_coefficients(mode),
                **diagnostics,
            }
        ]
    )


def fit_markets(inputs: DataFrame) -> DataFrame:
    """Return each market's MAP estimates as arrays indexed by channel, with 95% Laplace approximation intervals."""
    return _apply_per_market(inputs, _estimate, to_ddl(FIT_COLUMNS))


def _have_converged(points: np.ndarray) -> bool:
    num_chains, num_draws, _ = points.shape
    return have_chains_converged(
        np.reshape(
            unpack_channel_parameters(points.reshape(num_chains * num_draws, -1)),
            (-1, num_chains, num_draws),
        )
    )


def _iter_market_posteriors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, MarketPosterior]]:
    """Yield each market's ID and posterior from batches of training weeks, which must be sorted by market."""
    chunks = (
        chunk
        for batch in batches
        for chunk in batch.to_pandas().groupby("market_id", dropna=False)
    )
    for market_id, market_chunks in groupby(chunks, lambda chunk: int(chunk[0])):
        yield market_id, MarketPosterior(pd.concat(weeks for _, weeks in market_chunks))


def _to_draws_batch(
    market_id: int, market: MarketPosterior, points: np.ndarray
) -> pa.RecordBatch:
    num_chains, num_draws, _ = points.shape
    alpha, lam, beta = unpack_channel_parameters(
        points.reshape(num_chains * num_draws, -1)
    )
    channel_index, chain_no, draw_no = np.indices(
        (len(CHANNELS), num_chains, num_draws)
    ).reshape(3, -1)
    key_arrays = {
        "market_id": np.full(len(channel_index), market_id),
        "channel": pa.array(CHANNELS).take(channel_index),
    }
    parameters = {
        "alpha": alpha,
        "lam": lam,
        "beta": beta * market.unit * market.used[:, None],
    }
    parameter_arrays = {
        name: pa.array(values.ravel(), from_pandas=True)
        for name, values in parameters.items()
    }
    return pa.record_batch(
        {**key_arrays, "chain_no": chain_no, "draw_no": draw_no, **parameter_arrays}
    )


def sample_markets(
    inputs: DataFrame,
    max_draws: int,
    chains: int = 4,
    warmup: int = 250,
    seed: int = SEED,
) -> DataFrame:
    """Sample each market's posterior until convergence or ``max_draws``, in the ``media_draws`` schema."""
    schema = StructType.fromDDL(to_ddl(TABLE_SCHEMAS["media_draws"]))
    arrow_schema = to_arrow_schema(schema)

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for market_batch in batched(
            _iter_market_posteriors(batches), _MARKET_BATCH_SIZE
        ):
            market_ids, markets = zip(*market_batch)
            rngs = [
                np.random.default_rng([seed, market_id % 2**64])
                for market_id in market_ids
            ]
            with np.errstate(over="ignore", invalid="ignore"):
                points = sample_market_batch(
                    markets, rngs, chains, max_draws, warmup, _have_converged
                )
            yield from (
                draws.select(arrow_schema.names).cast(arrow_schema)
                for draws in map(_to_draws_batch, market_ids, markets, points)
            )

    training_weeks = repartition_for_compute(
        inputs.where(IS_TRAINING).select(*_WEEK_COLUMNS), "market_id"
    )
    return training_weeks.sortWithinPartitions("market_id").mapInArrow(
        sample_partition, schema
    )


def forecast(inputs: DataFrame, fits: DataFrame) -> DataFrame:
    """Predict weekly revenue for the fitted markets as the baseline plus five channel contributions."""
    components = inputs.join(fits, "market_id").select(
        "*", *named(baseline=baseline(), **contributions())
    )
    predicted = " + ".join(["baseline", *CHANNELS])
    return components.selectExpr(
        "market_id",
        "date_week",
        "split",
        "revenue",
        f"{predicted} AS predicted",
        "baseline",
        *CHANNELS,
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute each market's MAE, MAPE (excluding zero-revenue weeks) and R squared on its test weeks."""
    ss_residual = "sum(pow(revenue - predicted, 2))"
    ss_total = "count(*) * var_pop(revenue)"
    return (
        forecasts.where("split = 'test'")
        .groupBy("market_id")
        .agg(
            *named(
                test_weeks="count(*)",
                mae="avg(abs(revenue - predicted))",
                mape="100 * avg(abs(try_divide(revenue - predicted, revenue)))",
                r_squared=safe_divide(f"{ss_total} - {ss_residual}", ss_total),
            )
        )
    )


def short_markets(design: DataFrame) -> DataFrame:
    """Return markets with no weeks after the training period, whose fits cannot be validated."""
    return (
        design.groupBy("market_id")
        .agg(*named(weeks="count(*)"))
        .where(f"weeks <= {TRAIN_WEEKS}")
    )
