"""Drift detection using the population stability index (PSI) of a column against a fixed baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, case_when, flag, literal
from patronage.operators.quantiles import collect_percentiles

DECILES = tuple(range(10, 100, 10))
PSI_WARNING, PSI_RETRAIN = 0.1, 0.2
_SMOOTHING = 1e-8


@dataclass(frozen=True)
class Baseline:
    """Ascending bin edges and the fraction of baseline rows per bin. A value on an edge falls in the upper bin."""

    edges: list[float]
    shares: list[float]

    def psi(self, value_expr: str) -> str:
        """Return a SQL aggregate for the PSI of a group's values against this baseline."""
        return self.psi_of_counts(self.counts(value_expr))

    def counts(self, value_expr: str) -> list[str]:
        """Return SQL aggregates, additive across batches, for the total row count and the count at or above each edge."""
        return _cumulative_count_aggregates(value_expr, self.edges)

    def psi_of_counts(self, counts: Sequence[str]) -> str:
        """Return a SQL expression that computes the PSI from the results of :meth:`counts`."""
        term = f"(now - before) * ln((now + {_SMOOTHING}) / (before + {_SMOOTHING}))"
        terms = f"zip_with({_bin_shares(counts)}, {literal(self.shares)}, (now, before) -> {term})"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _cumulative_count_aggregates(value_expr: str, edges: Sequence[float]) -> list[str]:
    return [
        "count(*)",
        *(f"sum({flag(f'{value_expr} >= {literal(edge)}')})" for edge in edges),
    ]


def _bin_shares(counts: Sequence[str]) -> str:
    return array_of(
        f"try_divide({lower} - {upper}, {counts[0]})"
        for lower, upper in zip(counts, [*counts[1:], "0"])
    )


def compute_baselines(
    df: DataFrame,
    numeric_cols: Sequence[str],
    fixed_edges: Mapping[str, list[float]] | None = None,
) -> dict[str, Baseline]:
    """Compute a baseline per column, binning ``numeric_cols`` at their exact deciles and others at ``fixed_edges``."""
    edges_by_column = {
        **collect_percentiles(df, numeric_cols, DECILES),
        **(fixed_edges or {}),
    }
    share_exprs = (
        f"{_bin_shares(_cumulative_count_aggregates(column, edges))} AS {column}"
        for column, edges in edges_by_column.items()
    )
    shares = df.selectExpr(*share_exprs).first()
    return {
        column: Baseline(edges, shares[column])
        for column, edges in edges_by_column.items()
    }


def drift_status(psi: str) -> str:
    """Return a SQL expression that classifies a PSI as 'retrain', 'warning' or 'ok'."""
    return case_when(
        {"retrain": f"{psi} > {PSI_RETRAIN}", "warning": f"{psi} > {PSI_WARNING}"}, "ok"
    )
