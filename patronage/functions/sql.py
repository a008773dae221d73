"""Helpers for building Spark SQL expression strings.

Wide projections are written as SQL strings throughout the library: a string reaches the JVM in one
call, whereas the equivalent tree of ``Column`` objects needs several calls per node.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value) -> str:
    """Format a Python value as a SQL literal. Floats become doubles; lists and tuples become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, datetime.date):
        return f"DATE'{value:%Y-%m-%d}'"
    if isinstance(value, (list, tuple)):
        return f"array({listed(value)})"
    return str(value)


def listed(values: Iterable) -> str:
    """Format values as comma-separated SQL literals, e.g. for ``IN (...)``."""
    return ", ".join(map(literal, values))


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Build the mapping for ``withColumns`` from ``name="SQL expression"`` pairs."""
    return {name: expr(expression) for name, expression in expressions.items()}


def flag(condition: str) -> str:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return f"if({condition}, 1, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def case_when(conditions: Mapping[str, str], otherwise: str | None) -> str:
    """Build a CASE expression that returns the first label whose condition is true, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_lookup(key: str, mapping: Mapping) -> str:
    """Build a CASE expression that looks up ``key`` in ``mapping``, returning null if it is missing."""
    branches = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {key} {branches} END"
