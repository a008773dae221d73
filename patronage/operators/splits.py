"""Reproducible splits and samples. Randomness comes from hashing a unique key and never depends on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import case_when, literal, named
from patronage.functions.statistics import seeded_uniform
from patronage.operators.ordering import with_random_rank

SEED = 42


def percent_of_count(count_expr: str, percent: int) -> str:
    """Return SQL for ``percent`` percent of a row count, rounded half up."""
    return f"((({count_expr}) * {percent} + 50) div 100)"


def stratified_holdout(
    df: DataFrame, stratum: str, key: str, percent: int = 20, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``percent`` percent of each stratum, otherwise 'train'."""
    split_expr = (
        f"if(rank <= {percent_of_count('group_size', percent)}, 'test', 'train')"
    )
    return with_random_rank(df, key, stratum, seed).selectExpr(
        *df.columns, f"{split_expr} AS split"
    )


def split_by_time(
    df: DataFrame,
    time_col: str,
    train_months: int,
    total_months: int,
    timestamps_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``split`` based on calendar months since the earliest row.

    The first ``train_months`` are 'train', and rows from ``total_months`` on are 'unused'. The remaining
    rows are 'validation' up to the midpoint of their own time span and 'test' after it. Computing the
    boundaries takes two passes over ``timestamps_df``, a materialized table of just the timestamps,
    or over ``df`` if it is omitted.
    """
    timestamps_df = df if timestamps_df is None else timestamps_df
    train_end, test_end = timestamps_df.selectExpr(
        *(
            f"unix_micros(min({time_col}) + INTERVAL {months} MONTHS)"
            for months in (train_months, total_months)
        )
    ).first()
    epoch_micros = f"unix_micros({time_col})"
    is_train = f"{epoch_micros} < {literal(train_end)}"
    is_unused = f"{epoch_micros} >= {literal(test_end)}"
    holdout_df = timestamps_df.filter(f"NOT ({is_train} OR {is_unused})")
    (midpoint,) = holdout_df.selectExpr(
        f"min({epoch_micros}) + (max({epoch_micros}) - min({epoch_micros})) div 2"
    ).first()
    split_expr = case_when(
        {
            "train": is_train,
            "unused": is_unused,
            "validation": f"{epoch_micros} <= {literal(midpoint)}",
        },
        "test",
    )
    return df.select("*", *named(split=split_expr))


def sample_rows(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return a seeded random sample of ``sample_size`` rows, or all rows if there are fewer.

    Rows are prefiltered to those whose random value could plausibly be among the lowest, so the final task
    receives a small multiple of ``sample_size`` rows in total, rather than that many from every partition.
    """
    cutoff = (3 * sample_size + 100) / max(df.count(), 1)
    randomized_df = df.select("*", *named(_lot=seeded_uniform(seed, "'sample'", *keys)))
    return (
        randomized_df.filter(f"_lot <= {literal(cutoff)}")
        .orderBy("_lot")
        .limit(sample_size)
        .drop("_lot")
    )
