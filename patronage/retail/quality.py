"""Data quality checks and column profiling for raw invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from patronage.functions.money import to_micros, micros_to_rounded_amount
from patronage.functions.sql import literal, named, safe_divide
from patronage.operators.quantiles import collect_percentiles
from patronage.retail.cleaning import IS_CANCELLED

ISSUE_CONDITIONS = {
    "null_customer": "customer_id IS NULL",
    "cancellation": IS_CANCELLED,
    "non_product": "stock_code RLIKE '^(?!C[0-9])[A-Za-z]'",
    "bad_price": "price <= 0",
    "bad_quantity": "quantity <= 0",
    "cancelled_bad_quantity": f"{IS_CANCELLED} AND quantity <= 0",
}


def summarize_issues(lines_df: DataFrame) -> DataFrame:
    """Compute the line count and signed revenue affected by each issue. A line can have multiple issues."""
    issue_count_exprs = {
        issue: f"if({condition}, copies, 0)"
        for issue, condition in ISSUE_CONDITIONS.items()
    }
    issue_count_exprs["duplicate"] = "copies - 1"
    distinct_lines_df = lines_df.groupBy(*lines_df.columns).agg(
        *named(copies="count(*)")
    )
    totals_expr = ", ".join(
        f"struct({literal(issue)} AS issue, coalesce(sum({count_expr}), 0) AS line_count, "
        f"sum(({count_expr}) * {to_micros('quantity * price')}) AS amount)"
        for issue, count_expr in issue_count_exprs.items()
    )
    return (
        distinct_lines_df.selectExpr(
            "sum(copies) AS all_lines", f"array({totals_expr}) AS totals"
        )
        .selectExpr("all_lines", "inline(totals)")
        .select(
            "issue",
            "line_count",
            *named(
                line_pct=safe_divide("100 * line_count", "all_lines"),
                revenue=micros_to_rounded_amount("amount"),
            ),
        )
    )


def profile_columns(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Compute null and distinct counts for every column, plus summary statistics for ``numeric_columns``.

    Each column is scanned separately. With a columnar format this reads no more data than one full
    scan, and the distinct values are shuffled as narrow single-column keys.
    """
    quartiles = collect_percentiles(df, numeric_columns, [25, 50, 75])

    def profile_column(column: str) -> DataFrame:
        stat_exprs = named(
            column_name=literal(column),
            null_count=f"count(*) - count({column})",
            null_pct=safe_divide(f"100 * (count(*) - count({column}))", "count(*)"),
            distinct_values=f"count(DISTINCT {column})",
        )
        if column in numeric_columns:
            stat_exprs += named(
                mean_value=f"avg({column})",
                std_value=f"stddev_samp({column})",
                min_value=f"double(min({column}))",
                **{
                    f"q{quartile}": f"double({literal(value)})"
                    for quartile, value in enumerate(quartiles[column], 1)
                },
                max_value=f"double(max({column}))",
            )
        return df.select(*stat_exprs)

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(profile_column, df.columns),
    )
