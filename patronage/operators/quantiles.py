"""Exact, linearly interpolated percentiles for columns of any cardinality.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory, so it is
only used where the calendar or a constant bounds the cardinality. Positions are computed with integer
arithmetic here, so a percentile that falls on a row is exactly that row's value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, literal, named
from patronage.operators.ordering import with_running_totals
from patronage.operators.reshaping import unpivot

_BINS_PER_DOUBLING, _BINS_PER_RANGE = 32, 1024


def _values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    values_df = unpivot(
        df,
        group_cols,
        "measure",
        "value",
        {column: f"double({column})" for column in columns},
    )
    return values_df.filter("value IS NOT NULL AND NOT isnan(value)")


def _interpolated_percentile_sql(percent: int) -> str:
    scaled_position = f"(total_weight - 1) * {percent}"
    lower = f"min(if(running_weight > {scaled_position} div 100, value, NULL))"
    upper = f"min(if(running_weight > ({scaled_position} + 99) div 100, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ((max(total_weight) - 1) * {percent} % 100 / 100)"


def compute_grouped_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    many_groups: bool = False,
) -> DataFrame:
    """Return ``percentiles`` for each group and ``measure`` (the column name), ignoring nulls.

    Counts each distinct value, then looks up the target positions in a distributed running total.
    """
    group_keys = [*group_cols, "measure"]
    value_counts = (
        _values(df, columns, group_cols)
        .groupBy(*group_keys, "value")
        .agg(*named(weight="count(*)"))
    )
    cumulative_counts = with_running_totals(
        value_counts, ["value"], ["weight"], group_keys, many_groups
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        *named(percentiles=array_of(map(_interpolated_percentile_sql, percents)))
    )


class _ValueRange(NamedTuple):
    """A column's values at sorted positions ``first`` to ``last``, with minimum ``low`` and maximum ``high``."""

    column: str
    first: int
    last: int
    low: float
    high: float

    def value_at(self, position: int) -> float | None:
        """Return the value at ``position`` if the range's bounds determine it, otherwise ``None``."""
        if position == self.last:
            return self.high
        return self.low if position == self.first or self.low == self.high else None


def _compute_histogram(
    values_df: DataFrame, bin_exprs: Mapping[str, str]
) -> list[_ValueRange]:
    """Group by ``bin_exprs``, which must include the parent range's ``start``, and return the non-empty bins as ranges."""
    bin_stats = values_df.groupBy("measure", *named(**bin_exprs)).agg(
        *named(low="min(value)", high="max(value)", size="count(*)")
    )
    ranges, next_positions = [], {}
    for column, start, low, high, size in sorted(
        bin_stats.select("measure", "start", "low", "high", "size").collect()
    ):
        first = next_positions.get((column, start), start)
        next_positions[column, start] = first + size
        ranges.append(_ValueRange(column, first, first + size - 1, low, high))
    return ranges


def _subdivide_ranges(
    df: DataFrame, ranges: Sequence[_ValueRange]
) -> list[_ValueRange]:
    range_by_predicate = {
        f"(measure = '{r.column}' AND value BETWEEN {literal(r.low)} AND {literal(r.high)})": r
        for r in ranges
    }
    start_cases = " ".join(
        f"WHEN {predicate} THEN {r.first}L"
        for predicate, r in range_by_predicate.items()
    )
    fraction_cases = " ".join(
        f"WHEN {predicate} THEN (value - {literal(r.low)}) / {literal(r.high - r.low)}"
        for predicate, r in range_by_predicate.items()
    )
    values_df = _values(df, sorted({r.column for r in ranges})).filter(
        " OR ".join(range_by_predicate)
    )
    return _compute_histogram(
        values_df,
        {
            "start": f"CASE {start_cases} END",
            "bin": f"floor({_BINS_PER_RANGE} * CASE {fraction_cases} END)",
        },
    )


def collect_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> dict[str, list]:
    """Collect each column's percentiles to the driver; they are ``None`` for a column with no values.

    Input rows are not shuffled. A logarithmic histogram locates the bins containing the target positions,
    and each further pass splits only those bins about a thousand times finer. This takes two to four
    passes, so the input should be materialized.
    """
    log_bin = f"floor({_BINS_PER_DOUBLING} * log2(abs(value)))"
    ranges = _compute_histogram(
        _values(df, columns), {"start": "0L", "sign": "signum(value)", "bin": log_bin}
    )
    scaled_positions = {
        r.column: [r.last * percent for percent in percents] for r in ranges
    }
    pending = {
        (column, (pos + offset) // 100)
        for column, positions in scaled_positions.items()
        for pos in positions
        for offset in (0, 99)
    }
    resolved = {}
    while pending:
        containing_ranges = {
            (column, pos): r
            for r in ranges
            for column, pos in pending
            if column == r.column and r.first <= pos <= r.last
        }
        resolved |= {
            (column, pos): r.value_at(pos)
            for (column, pos), r in containing_ranges.items()
        }
        pending = {target for target in pending if resolved[target] is None}
        ranges = (
            _subdivide_ranges(
                df, sorted({containing_ranges[target] for target in pending})
            )
            if pending
            else []
        )

    def interpolate(column: str, scaled_position: int) -> float:
        lower = resolved[column, scaled_position // 100]
        upper = resolved[column, (scaled_position + 99) // 100]
        return lower + (upper - lower) * (scaled_position % 100 / 100)

    percentiles = {
        column: [interpolate(column, pos) for pos in positions]
        for column, positions in scaled_positions.items()
    }
    return {
        column: percentiles.get(column, [None] * len(percents)) for column in columns
    }


def collect_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column."""
    return {
        column: values[0]
        for column, values in collect_percentiles(df, columns, [50]).items()
    }
