"""Highest-density intervals (HDIs) for samples of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import named
from patronage.operators.ordering import with_rank


def compute_narrowest_intervals(
    samples: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_cols: Sequence[str],
    percent: int = 94,
    decimals: int | None = None,
) -> DataFrame:
    """Compute each group's ``draws`` count, ``mean`` and narrowest interval (``low``, ``high``) covering ``percent``.

    Ties in width (rounded to ``decimals``, if given) resolve to the lowest interval. ``id_cols`` identify a row
    within its group. Candidate endpoints are paired by rank, so no task has to hold an entire group.
    """
    if not 67 <= percent < 100:
        raise ValueError(
            "an interval must span 67% to 99% of the draws, so that no draw ends two candidates"
        )
    ranked = with_rank(
        samples.select(*group_cols, value_col, *id_cols),
        [value_col, *id_cols],
        group_cols,
        many_groups=True,
    )
    span = f"(group_size * {percent} div 100)"
    is_low = f"rank <= group_size - {span}"
    is_high = f"rank > {span}"
    candidate_id = f"CASE WHEN {is_low} THEN rank WHEN {is_high} THEN rank - {span} END"
    intervals = ranked.groupBy(*group_cols, *named(candidate=candidate_id)).agg(
        *named(
            draws="count(*)",
            total=f"sum({value_col})",
            low=f"min({value_col})",
            high=f"max({value_col})",
        )
    )
    width = "high - low" if decimals is None else f"round(high - low, {decimals})"
    narrowest_expr = (
        f"min(struct({width}, low, high)) FILTER (WHERE candidate IS NOT NULL)"
    )
    groups = intervals.groupBy(*group_cols).agg(
        *named(draws="sum(draws)", mean="sum(total) / sum(draws)", best=narrowest_expr)
    )
    return groups.select(*group_cols, "draws", "mean", "best.low", "best.high")


def compute_narrowest_intervals_for_small_groups(
    samples: DataFrame, group_cols: Sequence[str], value_col: str, percent: int = 94
) -> DataFrame:
    """Single-pass, single-shuffle variant of :func:`compute_narrowest_intervals` for groups known to be small."""
    groups = samples.groupBy(*group_cols).agg(
        *named(
            draws="count(*)",
            mean=f"sum({value_col}) / count(*)",
            xs=f"sort_array(collect_list({value_col}))",
        )
    )
    groups = groups.selectExpr(
        *group_cols,
        "draws",
        "mean",
        "concat(array_repeat(NULL, int(draws) - size(xs)), xs) AS xs",
    )
    span = f"int(draws * {percent} div 100)"
    lower_bounds, upper_bounds = (
        f"slice(xs, {start}, int(draws) - {span})" for start in ("1", f"{span} + 1")
    )
    interval_expr = "struct(greatest(a, b) - least(a, b) AS width, least(a, b) AS low, greatest(a, b) AS high)"
    narrowest = groups.select(
        "*",
        *named(
            best=f"array_min(zip_with({lower_bounds}, {upper_bounds}, (a, b) -> {interval_expr}))"
        ),
    )
    return narrowest.select(*group_cols, "draws", "mean", "best.low", "best.high")
