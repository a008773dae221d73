"""Tests for the command-line interface."""

import shutil

import pytest

from patronage.cli import main
from patronage.plans import stage
from patronage.plans.catalog import discover_batch_jobs
from patronage.plans.run import Run
from patronage.retail.jobs import retail_country_ranking
from tests.support import run_query, connect_duckdb, read_stage

HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
)


def test_list_prints_all_batch_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_batch_jobs()
    )


def test_run_publishes_stages_and_results(spark, awkward_dir, tmp_path, capsys, caplog):
    main(
        [
            "run",
            "risk_tier_summary",
            "media_design_table",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/results/risk_tier_summary/v1").count() == 4
    assert Run(spark, awkward_dir, str(tmp_path)).has("media/design")
    assert "media/design: published version 1" in caplog.text

    capsys.readouterr()
    main(["status", "--output", str(tmp_path)])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [line[0] for line in lines] == [
        "media/design",
        "results/media_design_table",
        "results/risk_tier_summary",
    ]
    assert lines[0][-2:] == [str(len(read_stage(tmp_path, "media/design"))), "rows"]


def test_config_override_is_scoped_to_one_command(spark, awkward_dir, tmp_path):
    dir_args = ["--data", awkward_dir, "--output", str(tmp_path)]
    main(["run", "clv_labels", *dir_args, "--set", "observation.firstDay=2010-11-01"])
    one_month_purchases = read_stage(tmp_path, "value/labels").n_obs_purchases.sum()
    main(["run", "clv_labels", *dir_args])
    assert (
        one_month_purchases < read_stage(tmp_path, "value/labels").n_obs_purchases.sum()
    )


@pytest.mark.parametrize(
    "setting",
    ["boosting.tree=5", "boosting.trees=0", "boosting.rowShare=2", "boosting.trees"],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(SystemExit):
        main(["run", "churn_train", "--data", "anywhere", "--set", setting])


def test_load_writes_input_table_and_overwrites_extracts_by_name(spark, tmp_path):
    def load_extract(name, country):
        # Write a single synthetic invoice line.
        (tmp_path / f"{country}.csv").write_text(
            f"{HEADER}1,A,Mug,2,2010-01-05 10:00:00,1.5,7.0,{country}\n"
        )
        main(
            [
                "load",
                f"{name}={tmp_path}/{country}.csv",
                "--table",
                f"{tmp_path}/data/retail_lines",
            ]
        )

    load_extract("first", "Spain")
    load_extract("second", "Italy")
    load_extract("first", "France")
    assert {
        row.country
        for row in retail_country_ranking(spark, f"{tmp_path}/data").collect()
    } == {"France", "Italy"}


def test_score_drift_stream_requires_stored_baseline(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/risk_log.parquet", tmp_path / "inbox")
    stream_args = [
        "stream",
        "score_drift",
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/output",
    ]
    with pytest.raises(FileNotFoundError, match="score_stability_index"):
        main(stream_args)
    main(
        [
            "run",
            "score_stability_index",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/output",
        ]
    )
    main(stream_args)
    weeks = run_query(
        connect_duckdb(awkward_dir),
        "SELECT DISTINCT date_trunc('week', scored_at) FROM ${scored_cases}",
    )
    assert f"score_drift holds {len(weeks)} rows" in capsys.readouterr().out


def test_reports_are_printed_as_markdown(spark, tmp_path, capsys):
    run = Run(spark, str(tmp_path), str(tmp_path))
    stage.json_stage("churn/metadata")(
        lambda _: {"features": ["a", "b"], "test_auc": {"main": 0.81234}}
    )(run)
    stage.report("churn/reports/per_slice")(
        lambda _: spark.range(101).selectExpr("id", "'a|b' AS slice")
    )(run)
    main(["report", "churn", "--output", str(tmp_path)])
    lines = capsys.readouterr().out.splitlines()
    assert {
        "| features | a, b |",
        "| test_auc.main | 0.8123 |",
        "## Per slice",
        "| 99 | a\\|b |",
    } <= set(lines)
    assert lines[-1].startswith("These are the first 100 rows")
    with pytest.raises(FileNotFoundError, match="no reports"):
        main(["report", "value", "--output", str(tmp_path)])
