"""The e-mail send log and its rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from patronage.functions.sql import array_of, named, safe_divide
from patronage.operators.ordering import first_per_group
from patronage.operators.rules import (
    any_not_binary,
    any_null,
    valid_rows_filter,
    get_rejected_rows,
)

FUNNEL_FLAGS = ("opened", "clicked", "purchased")
PLAUSIBLE_OPEN_RATE_RANGE = (0.22, 0.28)
SEND_RULES = {
    "customer_present": "customer_id IS NULL",
    "flags_present": any_null(FUNNEL_FLAGS),
    "flags_binary": any_not_binary(FUNNEL_FLAGS),
    "click_needs_open": "clicked = 1 AND opened = 0",
    "purchase_needs_click": "purchased = 1 AND clicked = 0",
    "email_channel": "channel <> 'email'",
    "hour_range": "send_hour NOT BETWEEN 0 AND 23",
    "day_range": "send_dow NOT BETWEEN 0 AND 6",
}


def get_valid_sends(log: DataFrame) -> DataFrame:
    """Every send that keeps all rules, once."""
    # Without the one text column, the repeats are removed by hash aggregation rather than by sorting.
    kept = log.filter(valid_rows_filter(SEND_RULES)).drop("channel")
    return kept.dropDuplicates(["campaign_id"]).selectExpr("*", "'email' AS channel")


def get_earliest_valid_sends(log: DataFrame) -> DataFrame:
    """As :func:`valid_sends`, with the earliest of repeated rows, so that later ones never change the past."""
    return first_per_group(
        log.filter(valid_rows_filter(SEND_RULES)),
        ["campaign_id"],
        "send_datetime NULLS LAST",
    )


def get_invalid_sends(log: DataFrame) -> DataFrame:
    """Every other send, once, with the rules it breaks."""
    return get_rejected_rows(log.distinct(), SEND_RULES)


def summarize_rule_violations(log: DataFrame) -> DataFrame:
    """Violations per rule among all rows, repeats included, and whether the open rate is plausible."""
    sends = log.groupBy(*log.columns).agg(*named(copies="count(*)"))
    violations = {
        rule: f"if({broken}, copies, 0)" for rule, broken in SEND_RULES.items()
    }
    violations["unique_campaign"] = "copies - 1"
    open_rate = "try_divide(sum(if(opened = 1, copies, 0)), sum(if(opened IN (0, 1), copies, 0)))"
    plausible = "coalesce({} BETWEEN {} AND {}, false)".format(
        open_rate, *PLAUSIBLE_OPEN_RATE_RANGE
    )
    counts = [
        f"struct('{rule}' AS rule_name, coalesce(sum({rows}), 0) AS bad_rows)"
        for rule, rows in violations.items()
    ]
    counts.append("struct('open_rate' AS rule_name, bigint(NULL) AS bad_rows)")
    rules = sends.select(
        *named(plausible=plausible, rules=array_of(counts))
    ).selectExpr("plausible", "inline(rules)")
    return rules.selectExpr(
        "rule_name", "bad_rows", "coalesce(bad_rows = 0, plausible) AS passed"
    )


def build_funnel_count_columns() -> list[Column]:
    """Aggregates that count sends, opens, clicks and purchases."""
    return named(
        sent="count(*)",
        opens="sum(opened)",
        clicks="sum(clicked)",
        purchases="sum(purchased)",
    )


def build_funnel_rate_columns() -> list[Column]:
    """Each funnel step's share of the step before; 0 where that step is empty."""
    return named(
        open_rate=safe_divide("opens", "sent"),
        click_rate=safe_divide("clicks", "opens"),
        purchase_rate=safe_divide("purchases", "clicks"),
    )
