"""Tests that each job with a reference SQL query matches it on typical and edge-case data, using a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.plans.catalog import discover_batch_jobs
from patronage.plans.statements import load_sql, find_sql_files
from patronage.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_same_rows, connect_duckdb, write_tables

JOBS = {
    name: job for name, job in discover_batch_jobs().items() if name in find_sql_files()
}

# Row counts on empty input. These reports always emit a fixed set of labels; all other jobs return no rows.
EXPECTED_ROW_COUNTS = {
    "retail_quality_report": 7,
    "retail_column_profile": 8,
    "purchase_time_distribution": 31,
    "purchase_reactivation": 3,
    "campaign_sends_checks": 10,
    "send_slot_open_rates": 168,
    "value_segment_summary": 5,
    "value_period_overlap": 3,
    "value_backtest_metrics": 1,
    "rfm_value_grid": 25,
    "churn_contract_internet_grid": 3,
    "churn_correlation_matrix": 351,
    "score_metrics": 1,
    "score_class_separation": 1,
    "score_roc_points": 11,
    "score_histogram": 40,
    "cost_threshold_sweep": 324,
    "contact_rate_curve": 100,
    "risk_tier_summary": 4,
    "bestseller_baseline_metrics": 1,
}


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
    return {"ordinary": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a (rows, executed plan) future per selected case. Small jobs are mostly idle, so they run concurrently."""

    def run_job(job_name, dataset):
        df = JOBS[job_name](spark, folders[dataset])
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["ordinary", "awkward"])
def test_job_matches_reference_sql(results, folders, name, data):
    rows, _ = results[name, data].result()
    assert len(rows) > 0
    assert_same_rows(connect_duckdb(folders[data]), rows, load_sql(name))


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty"])
def test_job_handles_empty_tables(results, name, data):
    rows, _ = results[name, data].result()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["ordinary"])
def test_plan_has_no_cross_join_or_python_udf(results, name, data):
    _, plan = results[name, data].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
