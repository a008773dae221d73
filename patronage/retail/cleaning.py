"""Cleaning rules that filter and deduplicate invoice lines into valid purchases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronage.functions.sql import case_when, listed, named
from patronage.operators.ordering import first_per_group
from patronage.operators.reshaping import fill_missing_labels
from patronage.operators.rules import valid_rows_filter

HOME_COUNTRY = "United Kingdom"
IS_CANCELLED = "startswith(invoice, 'C')"
LINE_KEY = ("invoice", "stock_code", "customer_id")
_DEDUP_ORDER = ("invoice_date", "quantity", "price", "country", "description")

# Stock codes for postage, fees, discounts and manual adjustments. Each analysis has its own list.
DOMESTIC_NON_PRODUCT_CODES = (
    "POST",
    "D",
    "M",
    "DOT",
    "ADJUST",
    "ADJUST2",
    "BANK CHARGES",
)
PAID_NON_PRODUCT_CODES = (
    "POST",
    "D",
    "M",
    "DOT",
    "S",
    "C2",
    "PADS",
    "AMAZONFEE",
    "BANK CHARGES",
)


@dataclass(frozen=True)
class CleaningRules:
    """Ordered exclusion rules for invoice lines. A dropped line is attributed to the first rule it matches."""

    rules: Mapping[str, str]

    def eligible(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines that match no exclusion rule, without deduplicating them."""
        return lines_df.filter(valid_rows_filter(self.rules))

    def clean(self, lines_df: DataFrame) -> DataFrame:
        """Return the eligible lines with all columns, deduplicated by invoice, product and customer."""
        return deduplicate_lines(self.eligible(lines_df))

    def purchases(self, lines_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Like :meth:`clean`, but prune the text columns that most analyses do not need before the shuffle."""
        return deduplicate_lines(
            self.eligible(lines_df).select(*LINE_KEY, *_DEDUP_ORDER[:3], *extra_columns)
        )

    def drop_report(self, lines_df: DataFrame, clean_row_count: int) -> DataFrame:
        """Count the dropped lines by first matching rule, plus those removed as duplicates."""
        counts_df = lines_df.groupBy(
            *named(rule_name=case_when(self.rules, "repeated_product"))
        ).count()
        dropped_rows_expr = f"count - if(rule_name = 'repeated_product', {clean_row_count}, 0) AS dropped_rows"
        rule_labels = [(name,) for name in (*self.rules, "repeated_product")]
        return fill_missing_labels(
            counts_df.selectExpr("rule_name", dropped_rows_expr),
            ["rule_name"],
            rule_labels,
            ["dropped_rows"],
        )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the first line per invoice, product and customer, ordered by timestamp, quantity, price and text columns."""
    order_by = ", ".join(
        f"{column} NULLS LAST" for column in _DEDUP_ORDER if column in lines_df.columns
    )
    return first_per_group(lines_df, LINE_KEY, order_by)


# Purchase timing analysis needs a single time zone. Free items are kept because they still count as visits.
DOMESTIC_CLEANING = CleaningRules(
    {
        "no_customer": "customer_id IS NULL",
        "cancellation": IS_CANCELLED,
        "negative_quantity": "quantity < 0",
        "not_a_product": f"stock_code IN ({listed(DOMESTIC_NON_PRODUCT_CODES)}) OR startswith(stock_code, 'TEST')",
        "abroad": f"country <> '{HOME_COUNTRY}'",
    }
)

# Customer value analysis includes all countries, but only lines that generate revenue.
PAID_CLEANING = CleaningRules(
    {
        "no_customer": "customer_id IS NULL",
        "cancellation": IS_CANCELLED,
        "not_a_product": f"stock_code IN ({listed(PAID_NON_PRODUCT_CODES)})",
        "no_price": "price <= 0",
        "no_quantity": "quantity <= 0",
    }
)
