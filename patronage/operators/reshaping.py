"""Wide-to-long reshaping and filling of missing labels in reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from patronage.functions.sql import literal
from patronage.sources.tables import create_literal_table


def unpivot(
    df: DataFrame,
    keep: Sequence[str],
    label_col: str,
    value_col: str,
    expressions: Mapping[str, str],
) -> DataFrame:
    """Return one row per input row and labelled expression, with the ``keep`` columns, ``label_col`` and ``value_col``."""
    stack_args = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr(
        *keep, f"stack({len(expressions)}, {stack_args}) AS ({label_col}, {value_col})"
    )


def fill_missing_labels(
    summary_df: DataFrame,
    keys: Sequence[str],
    labels: Iterable[Sequence],
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Return one row per label; missing labels get 0 in ``zero_fill_cols`` and null in the other columns.

    ``summary_df`` must be aggregated to at most one row per label, which bounds its broadcast size.
    """
    labels_df = create_literal_table(summary_df.sparkSession, keys, labels)
    return labels_df.join(broadcast(summary_df), list(keys), "left").fillna(
        0, list(zero_fill_cols)
    )
