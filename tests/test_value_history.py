"""Tests that yearly CLV features derived from monthly aggregates match those computed from invoice lines."""

import datetime

import pytest

from patronage.retail.periods import DateRange
from patronage.value import features


@pytest.mark.parametrize(
    "first, last", [("2010-01-01", "2010-12-31"), ("2010-08-01", "2011-07-31")]
)
def test_monthly_aggregates_reproduce_line_level_features_and_labels(
    spark, first, last
):
    # Covers invoices that span month boundaries, products repurchased after more than a year, and null values.
    purchases = spark.range(1500).selectExpr(
        "id % 23 AS customer_id",
        "nullif(string(id % 11), '3') AS invoice",
        "nullif(string(pmod(hash(id), 29)), '5') AS stock_code",
        "timestamp_seconds(1259625600 + 3600 * nullif(pmod(hash(id, 1), 24000), id)) AS invoice_date",
        "nullif(id % 9, 0) AS quantity",
        "id % 13 / 4 AS price",
        "if(id % 40 = 0, 'United Kingdom', 'France') AS country",
    )
    year = DateRange(*map(datetime.date.fromisoformat, (first, last)))
    next_year = DateRange(
        *(day.replace(year=day.year + 1) for day in (year.first_day, year.last_day))
    )
    invoice_parts = features.aggregate_monthly_invoice_parts(purchases)
    product_deltas = features.compute_product_count_deltas(purchases)
    for actual, expected in (
        (
            features.compute_behaviour_features_for_year(
                invoice_parts, product_deltas, year
            ),
            features.compute_behaviour_features(purchases, year),
        ),
        (
            features.compute_spend_from_parts(invoice_parts, year, next_year),
            features.compute_customer_spend(purchases, year, next_year),
        ),
    ):
        assert actual.dtypes == expected.dtypes and sorted(actual.collect()) == sorted(
            expected.collect()
        )
