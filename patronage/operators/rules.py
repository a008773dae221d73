"""Data quality rules. A rule set maps each rule name to a SQL predicate that matches violating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from patronage.functions.sql import array_of, literal, named


class DataCheckError(ValueError):
    """Raised when a table fails validation and must not be used by downstream stages."""


def any_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true if any of the columns is null."""
    return " OR ".join(f"{column} IS NULL" for column in columns)


def any_not_binary(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true if any of the columns holds a value other than 0 or 1."""
    return " OR ".join(f"{column} NOT IN (0, 1)" for column in columns)


def build_range_rules(**bounds: tuple[float, float | None]) -> dict[str, str]:
    """Build one rule per column from its inclusive (min, max) bounds; a max of ``None`` means no upper bound."""
    return {
        f"{column}_range": (
            f"{column} < {low}"
            if high is None
            else f"{column} NOT BETWEEN {low} AND {high}"
        )
        for column, (low, high) in bounds.items()
    }


def valid_rows_filter(rules: Mapping[str, str]) -> str:
    """Return a pushdown-friendly predicate for rows that pass every rule; a rule evaluating to null excludes the row."""
    return " AND ".join(f"NOT ({condition})" for condition in rules.values())


def get_rejected_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that violate any rule, listing all violated rule names in ``broken_rules``."""
    violated_rules = array_of(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    rejected_df = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return rejected_df.selectExpr(
        "*", f"array_compact({violated_rules}) AS broken_rules"
    )


def violation_counters(rules: Mapping[str, str]) -> list[Column]:
    """Return one aggregate per rule that counts violating rows, aliased to the rule name."""
    return named(
        **{
            name: f"count(if({condition}, 1, NULL))"
            for name, condition in rules.items()
        }
    )


def require_no_violations(table_name: str, violation_counts: Mapping[str, int]) -> None:
    """Raise if any rule was violated."""
    violations = {name: count for name, count in violation_counts.items() if count}
    if violations:
        raise DataCheckError(f"{table_name} breaks its rules: {violations}")


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise with an example row if ``invalid_df`` is not empty."""
    examples = invalid_df.limit(1).collect()
    if examples:
        raise DataCheckError(f"{message}, for example {examples[0].asDict()}")


def require_rows_per_key(df: DataFrame, key: str, expected_rows: int = 1) -> None:
    """Raise unless every key has exactly ``expected_rows`` rows."""
    require_empty(
        df.groupBy(key).count().filter(f"count <> {expected_rows}"),
        f"a {key} does not have {expected_rows} row(s)",
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise unless the DataFrame has exactly these columns, in this order."""
    if df.columns != list(columns):
        raise DataCheckError(
            f"expected the columns {list(columns)}, found {df.columns}"
        )
