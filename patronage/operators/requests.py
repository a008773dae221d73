"""Validation and lookups for request batches that may contain malformed or out-of-range input."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from patronage.functions.sql import case_when, named
from patronage.functions.text import parse_id
from patronage.operators.skew import join_skewed_dimension


def parse_customer_ids(requests: DataFrame) -> DataFrame:
    """Parse each request's ``typed_id`` into a ``customer_id``, which is null unless it is a positive integer."""
    return requests.selectExpr(
        "request_id", f"nullif({parse_id('trim(typed_id)')}, 0) AS customer_id"
    )


def answer_by_id(requests: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Look up each request's ID by ``key``, with status 'ok', 'not_found', or 'invalid' if the ID cannot be parsed."""
    parsed_requests = requests.selectExpr(
        "request_id", f"{parse_id('trim(typed_id)')} AS {key}"
    )
    status = case_when(
        {"invalid": f"{key} IS NULL", "not_found": "_known IS NULL"}, "ok"
    )
    responses = join_skewed_dimension(
        parsed_requests, lookup_df.selectExpr("*", "true AS _known"), key, "left"
    )
    return responses.select("request_id", *named(status=status), *lookup_df.columns)


def answer_valid_requests(
    requests: DataFrame,
    bounds: Iterable[tuple[str, float, float]],
    handler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per request: 'ok' with the handler's result if all fields are in bounds, else 'invalid' with nulls."""
    is_valid = " AND ".join(
        f"{field} BETWEEN {low} AND {high}" for field, low, high in bounds
    )
    rejected_df = requests.filter(f"({is_valid}) IS NOT TRUE").selectExpr(
        "request_id", "'invalid' AS status"
    )
    responses = handler(requests.filter(is_valid)).selectExpr("*", "'ok' AS status")
    return rejected_df.unionByName(responses, allowMissingColumns=True)
