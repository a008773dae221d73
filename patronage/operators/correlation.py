"""Correlation tables and rank correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, literal, named
from patronage.functions.statistics import pearson
from patronage.operators.ordering import with_running_totals
from patronage.operators.reshaping import unpivot
from patronage.operators.skew import join_skewed_dimension


def compute_correlations(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair, with ``measure_a`` sorting before ``measure_b``.

    Nulls are excluded pairwise. The input is scanned once, and the moments are partially
    aggregated before the shuffle.
    """
    sorted_measures = sorted(measures)
    return (
        df.selectExpr(
            *group_cols,
            f"{array_of(f'double({name})' for name in sorted_measures)} AS numbers",
        )
        .selectExpr(*group_cols, "numbers", "posexplode(numbers) AS (a, x)")
        .selectExpr(*group_cols, "a", "x", "posexplode(numbers) AS (b, y)")
        .filter("a < b AND x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*group_cols, "a", "b")
        .agg(*named(correlation=pearson("x", "y")))
        .select(
            *group_cols,
            *named(
                measure_a=f"{literal(sorted_measures)}[a]",
                measure_b=f"{literal(sorted_measures)}[b]",
            ),
            "correlation",
        )
    )


def with_mean_ranks(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_rank`` for each column, ranking within the group and giving ties their average rank."""
    unpivoted = unpivot(
        df, group_cols, "measure", "value", {column: column for column in columns}
    )
    value_counts = unpivoted.groupBy(*group_cols, "measure", "value").agg(
        *named(ties="count(*)")
    )
    cumulative_counts = with_running_totals(
        value_counts, ["value"], ["ties"], [*group_cols, "measure"]
    )
    for column in columns:
        ranks = cumulative_counts.filter(f"measure = {literal(column)}").selectExpr(
            *group_cols,
            f"value AS {column}",
            f"running_ties - (ties - 1) / 2 AS {column}_rank",
        )
        df = join_skewed_dimension(df, ranks, [*group_cols, column])
    return df
