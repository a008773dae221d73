"""Account lookup by user-entered subscriber id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from patronage.functions.sql import case_when, named
from patronage.functions.text import ascii_upper, full_match
from patronage.operators.ordering import first_per_group
from patronage.operators.search import find_substring_matches
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import materialize

_IS_VALID_ID = full_match("normal_id", "[0-9]{4}-[A-Z0-9]{5}")


def _with_normalized_id(df: DataFrame, column: str) -> DataFrame:
    return df.select("*", *named(normal_id=ascii_upper(f"trim({column})")))


def resolve_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a ``status`` to each request, along with the matching account's columns when it is 'ok'.

    Ids are trimmed and matched case-insensitively. If several accounts match, the one with the smallest id is used.
    """
    candidates = _with_normalized_id(accounts, "subscriber_id").filter(_IS_VALID_ID)
    deduplicated = first_per_group(candidates, ["normal_id"], "subscriber_id")
    joined = join_skewed_dimension(
        _with_normalized_id(requests, "typed_id"), deduplicated, "normal_id", "left"
    )
    error_conditions = {
        "invalid": f"{_IS_VALID_ID} IS NOT TRUE",
        "not_found": "subscriber_id IS NULL",
    }
    return joined.select("*", *named(status=case_when(error_conditions, "ok")))


def answer_resolved_requests(
    requests: DataFrame,
    accounts: DataFrame,
    build_response: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per request: the output of ``build_response`` if an account matches, otherwise only the status."""
    resolved = materialize(resolve_accounts(requests, accounts))
    unmatched = resolved.filter("status <> 'ok'").select("request_id", "status")
    return build_response(resolved.filter("status = 'ok'")).unionByName(
        unmatched, allowMissingColumns=True
    )


def look_up_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve user-entered ids; for input that is not a complete id, suggest the first substring matches."""
    fragments = (
        _with_normalized_id(requests, "typed_id")
        .filter(f"NOT {_IS_VALID_ID}")
        .selectExpr("normal_id AS fragment")
    )
    account_ids = _with_normalized_id(accounts, "subscriber_id").selectExpr(
        "subscriber_id AS key", "normal_id AS text"
    )
    suggestions = find_substring_matches(fragments, account_ids).withColumnRenamed(
        "fragment", "normal_id"
    )
    results = join_skewed_dimension(
        resolve_accounts(requests, accounts), suggestions, "normal_id", "left"
    )
    return results.selectExpr(
        "request_id",
        "status",
        "subscriber_id",
        "tenure",
        "monthly_charges",
        "coalesce(keys, array()) AS suggestions",
    )
