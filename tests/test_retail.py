"""Test extract loading, approximate reports and monthly snapshots."""

from datetime import date, datetime

import numpy as np
import pytest

from patronage.retail import jobs
from patronage.retail.cleaning import DOMESTIC_CLEANING, PAID_CLEANING
from patronage.retail.extracts import load_extracts
from patronage.retail.trends import estimate_reach
from patronage.sources.tables import CSV_WRITE_OPTIONS, read_table
from tests.support import (
    run_query,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    get_stage_path,
    write_tables,
)

OLD_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)
NEW_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
VALID_LINE = "001,02,mug,3,2010-01-01 10:00:00,2.5,20001.0,France"


def test_extracts_round_trip_and_reload_is_idempotent(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "retail_lines")
    # Synthetic strings that exercise CSV parser edge cases.
    edge_cases = [
        "a\rb",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "a,",
        "\t",
        "#",
        "x" * 5000,
        "\\N",
    ]
    rows += [
        {
            **rows[0],
            "invoice": text,
            "description": text,
            "country": text,
            "price": 0.1 + 0.2,
        }
        for text in edge_cases
    ]
    data_dir = write_tables(tmp_path / "data", retail_lines=rows)
    lines_df = read_table(spark, data_dir, "retail_lines")
    old_format_df = lines_df.filter("quantity > 1").selectExpr(
        "* EXCEPT (customer_id, country)", "concat(customer_id, '.0')", "country"
    )
    old_format_df.toDF(*OLD_HEADER.split(",")).write.csv(
        f"{tmp_path}/old", **CSV_WRITE_OPTIONS
    )
    lines_df.filter("quantity <= 1").toDF(*NEW_HEADER.split(",")).write.csv(
        f"{tmp_path}/new", **CSV_WRITE_OPTIONS
    )
    for _ in range(2):
        loaded_df = load_extracts(
            spark,
            {"old": f"{tmp_path}/old", "new": f"{tmp_path}/new"},
            f"{tmp_path}/table",
        )
        assert_same_rows(
            connect_duckdb(data_dir), loaded_df.toArrow(), "FROM retail_lines"
        )


@pytest.mark.parametrize(
    "good, bad, message",
    [
        ("20001.0", "20001.5", "not a whole number"),
        (",3,", ",three,", "MALFORMED"),
        (",2.5,", ",NaN,", "unreadable"),
        ("2010-01-01 10:00:00", "soon", "MALFORMED"),
        ("Country", "Region", "exactly one header"),
    ],
)
def test_malformed_extract_publishes_nothing(spark, tmp_path, good, bad, message):
    (tmp_path / "good.csv").write_text(f"{OLD_HEADER}\n{VALID_LINE}\n")
    (tmp_path / "bad.csv").write_text(
        f"{OLD_HEADER}\n{VALID_LINE}\n".replace(good, bad)
    )
    load_extracts(spark, {"first": f"{tmp_path}/good.csv"}, f"{tmp_path}/table")
    with pytest.raises(Exception, match=message):
        load_extracts(
            spark,
            {"first": f"{tmp_path}/bad.csv", "second": f"{tmp_path}/good.csv"},
            f"{tmp_path}/table",
        )
    loaded_df = load_extracts(
        spark, {"third": f"{tmp_path}/good.csv"}, f"{tmp_path}/table"
    )
    assert loaded_df.select("invoice", "customer_id").collect() == [("001", 20001)] * 2


@pytest.mark.parametrize(
    "cleaning", [DOMESTIC_CLEANING, PAID_CLEANING], ids=["domestic", "paid"]
)
def test_cleaning_is_idempotent_and_row_counts_reconcile(spark, awkward_dir, cleaning):
    lines_df = read_table(spark, awkward_dir, "retail_lines")
    clean_df = cleaning.clean(lines_df)
    assert set(cleaning.clean(clean_df).collect()) == set(clean_df.collect())
    drop_counts = dict(cleaning.drop_report(lines_df, clean_df.count()).collect())
    assert (
        min(drop_counts.values()) > 0
        and sum(drop_counts.values()) + clean_df.count() == lines_df.count()
    )


def test_cleaning_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    plan = (
        PAID_CLEANING.purchases(read_table(spark, awkward_dir, "retail_lines"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PushedFilters: [IsNotNull" in plan and "description" not in plan


def test_reach_is_exact_for_small_groups(spark, data_dir, duck):
    exact_query = """
        SELECT country, period_name, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
               count(DISTINCT stock_code) AS products
        FROM (SELECT *, unnest([strftime(invoice_date, '%Y-%m'), 'all']) AS period_name FROM retail_lines)
        GROUP BY ALL"""
    assert_same_rows(
        duck, jobs.approx_customer_reach(spark, data_dir).toArrow(), exact_query
    )


def test_large_reach_is_within_tolerance_and_ignores_order_and_duplicates(spark):
    def collect_estimates(ids_df):
        lines_df = ids_df.selectExpr(
            "id % 150000 AS customer_id",
            "'' AS stock_code",
            "'A' AS country",
            "TIMESTAMP'2010-01-01' AS invoice_date",
        )
        return set(estimate_reach(lines_df).select("customers", "products").collect())

    ((customers, products),) = collect_estimates(
        spark.range(150_000, numPartitions=1)
    ) | collect_estimates(spark.range(400_000, 0, -1, 7))
    assert products == 1 and customers == pytest.approx(150_000, rel=0.03)


def test_spend_cutoffs_are_within_rank_error_bound(spark, data_dir, duck):
    spends = run_query(
        duck,
        "SELECT year(invoice_date) AS year, round(sum(line_total), 2) AS spend "
        "FROM ${clv_clean_lines} GROUP BY customer_id, 1",
    )
    cutoffs = jobs.approx_spend_cutoffs(spark, data_dir).collect()
    assert len(cutoffs) == 5 * spends.year.nunique()
    for row in cutoffs:
        sorted_spends = np.sort(spends[spends.year == row.purchase_year].spend)
        ranks = np.flatnonzero(sorted_spends == row.cutoff) + 1
        assert row.customers == len(sorted_spends)
        assert (
            np.abs(ranks - len(sorted_spends) * row.pct / 100).min()
            <= 0.001 * len(sorted_spends) + 1
        )


def test_rerunning_a_month_replaces_only_that_month(spark, tmp_path):
    def run_job(price, month_ends=()):
        line = {
            "stock_code": "10",
            "quantity": 1,
            "price": price,
            "customer_id": 1,
            "country": "France",
        }
        lines = [
            {**line, "invoice": str(month), "invoice_date": datetime(2010, month, 5)}
            for month in (1, 2)
        ]
        data_dir = write_tables(tmp_path / "data", retail_lines=lines)
        snapshots_df = jobs.rolling_customer_rfm(
            spark, data_dir, f"{tmp_path}/output", month_ends
        )
        return dict(snapshots_df.select("as_of", "monetary_total").collect())

    assert run_job(1.0) == {date(2010, 1, 31): 1, date(2010, 2, 28): 2}
    assert run_job(5.0, [date(2010, 2, 28)]) == {
        date(2010, 1, 31): 1,
        date(2010, 2, 28): 10,
    }
    assert (
        len(list(get_stage_path(tmp_path, "output/retail/rolling_rfm").glob("part=*")))
        == 1
    )
