"""Tests for monthly CLV retraining and alerts, with purchase history truncated to limit the number of months."""

from datetime import date, datetime

import pandas as pd
import pytest

from patronage.value import jobs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_document,
    read_rows,
    read_stage,
    get_stage_path,
    write_tables,
)

REPEAT_CUSTOMERS_SQL = """
    SELECT cutoff, customer_id, count(DISTINCT invoice) FILTER (ahead BETWEEN -11 AND 0) AS frequency,
           round(coalesce(sum(line_total) FILTER (ahead BETWEEN 1 AND 12), 0), 2) AS clv_12m
    FROM (SELECT *, date_diff('month', cutoff, invoice_date) AS ahead FROM ${clv_clean_lines}, unnest(%s) AS t(cutoff))
    GROUP BY ALL HAVING frequency >= 2"""


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.patronage.boosting.trees", "2")
    return session


def read_lines_between(data_dir, start, end):
    return [
        row
        for row in read_rows(data_dir, "retail_lines")
        if start <= row["invoice_date"] < end
    ]


def test_retraining_is_incremental_and_promotes_challenger_on_lower_test_mae(
    session, data_dir, tmp_path
):
    def retrain(end):
        input_dir = write_tables(
            tmp_path / "data",
            retail_lines=read_lines_between(data_dir, datetime(2010, 1, 28), end),
        )
        return jobs.clv_monthly_retrain(session, input_dir, f"{tmp_path}/out").toArrow()

    previous_rows = retrain(datetime(2011, 4, 10)).to_pandas()
    actual = retrain(datetime(2011, 5, 10))
    rows = actual.to_pandas()
    cutoffs = sorted(set(rows.cutoff))
    assert date(2010, 1, 31) < cutoffs[0] < cutoffs[-1] == date(2010, 4, 30)
    cutoffs_sql = f"{[str(cutoff) for cutoff in cutoffs]}::DATE[]"
    assert_same_rows(
        connect_duckdb(tmp_path / "data"),
        actual.select(range(4)),
        REPEAT_CUSTOMERS_SQL % cutoffs_sql,
    )
    assert (
        len(previous_rows.merge(rows)) == len(previous_rows)
        and (rows.groupby("customer_id").split.nunique() == 1).all()
    )
    assert (
        get_stage_path(tmp_path / "out", f"value/months/{cutoffs[0]}/model").name
        == "v1"
    )
    for cutoff, test in rows[rows.split == "test"].groupby("cutoff"):
        challenger_mae, champion_mae = (
            (test[f"{role}_clv"] - test.clv_12m).abs().mean()
            for role in ("challenger", "champion")
        )
        assert set(test.promoted) == {
            cutoff == cutoffs[0] or challenger_mae < champion_mae
        } and pd.isna(champion_mae) == (cutoff == cutoffs[0])
    serving_cutoff = rows.cutoff[rows.promoted].max()
    assert read_document(tmp_path / "out", "value/months/2010-04-30/decision")[
        "serving"
    ] == str(serving_cutoff)
    assert set(read_stage(tmp_path / "out", "value/current_values").model_cutoff) == {
        serving_cutoff
    }


def test_first_month_of_segment_alerts_matches_portfolio(session, data_dir, tmp_path):
    lines = read_lines_between(data_dir, datetime.min, datetime(2011, 1, 20))
    dirs = write_tables(tmp_path / "data", retail_lines=lines), f"{tmp_path}/out"
    rows = jobs.clv_segment_alerts(session, *dirs).toPandas()
    november, december = (month_rows for _, month_rows in rows.groupby("month_end"))
    portfolio = (
        jobs.clv_directory_pages(session, *dirs)
        .toPandas()[["customer_id", "predicted_clv"]]
        .drop_duplicates()
    )
    assert len(november) == len(portfolio) == len(november.merge(portfolio)) and set(
        november.movement
    ) == {"new"}
    assert (
        len(read_stage(dirs[1], "value/alerts"))
        == december.movement.isin(["up", "down", "lapsed"]).sum()
        > 0
    )
