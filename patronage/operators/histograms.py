"""Histograms of long-tailed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import map_lookup, named, safe_divide
from patronage.operators.quantiles import collect_percentiles
from patronage.operators.reshaping import unpivot


def compute_clipped_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 50, clip_percent: int = 99
) -> DataFrame:
    """Return the ``count`` of values in each non-empty bin per ``measure`` (column name), ignoring nulls.

    Equal-width bins span the minimum to the ``clip_percent`` percentile. Larger values are clipped
    into the last bin so that a few outliers do not push all other values into the first.
    The input is scanned more than once and should be materialized.
    """
    bounds_by_column = collect_percentiles(df, columns, [0, clip_percent])
    low, high = (
        map_lookup(
            "measure",
            {column: bounds[i] for column, bounds in bounds_by_column.items()},
        )
        for i in (0, 1)
    )
    scaled_value = safe_divide("least(value, high) - low", "high - low")
    return (
        unpivot(
            df,
            [],
            "measure",
            "value",
            {column: f"double({column})" for column in columns},
        )
        .filter("value IS NOT NULL")
        .select("*", *named(low=f"double({low})", high=f"double({high})"))
        .groupBy(
            "measure",
            "low",
            "high",
            *named(bin_no=f"int(least(floor({scaled_value} * {bins}) + 1, {bins}))"),
        )
        .count()
        .selectExpr(
            "measure",
            "bin_no",
            f"low + (high - low) * (bin_no - 1) / {bins} AS bin_low",
            f"low + (high - low) * bin_no / {bins} AS bin_high",
            "count",
        )
    )
