"""Tests for stage caching, table storage and CSV ingestion."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from patronage.operators.rules import DataCheckError
from patronage.plans import stage
from patronage.plans.execution import materialize, new_scratch_path, get_shared_dir
from patronage.plans.run import Run
from patronage.sources.tables import CSV_WRITE_OPTIONS, read_table
from patronage.sources.versions import VersionStore
from tests.support import assert_same_rows, connect_duckdb, write_tables


@pytest.fixture
def folders(tmp_path):
    return write_tables(tmp_path / "data", category_tree=[{"category_id": 1}]), str(
        tmp_path / "output"
    )


def numbers(num_rows):
    """Return a table stage with a fixed name, whose row count identifies the build that produced it."""

    @stage.table("numbers", rules={"large": "id > 5", "negative": "id < 0"})
    def numbers_stage(run):
        return (
            run.read("category_tree")
            .limit(1)
            .selectExpr(f"explode(sequence(0, {num_rows - 1})) AS id")
        )

    return numbers_stage


def test_completed_stages_are_reused(spark, folders):
    built_years = []

    @stage.json_stage("facts/{year}")
    def facts_stage(run, year):
        built_years.append(year)
        return {"rows": numbers(3)(run).count()}

    assert [
        facts_stage(Run(spark, *folders), year=year) for year in (2010, 2011, 2010)
    ] == [{"rows": 3}] * 3
    assert built_years == [2010, 2011]
    assert numbers(4)(Run(spark, *folders)).count() == 3


def test_stage_failing_data_checks_raises_and_is_not_committed(spark, folders):
    with pytest.raises(DataCheckError, match="{'large': 2}"):
        numbers(8)(Run(spark, *folders))
    assert numbers(3)(Run(spark, *folders)).count() == 3


def test_changed_input_rebuilds_stage_unless_reuse_is_always(spark, folders):
    numbers(3)(Run(spark, *folders))
    write_tables(folders[0], risk_log=[])
    assert numbers(4)(Run(spark, *folders)).count() == 3
    write_tables(folders[0], category_tree=[{"category_id": 2}])
    assert numbers(4)(Run(spark, *folders, reuse="always")).count() == 3
    assert numbers(4)(Run(spark, *folders)).count() == 4


def test_stage_inherits_inputs_of_cached_upstream_stages(spark, folders):
    def make_size_stage(num_rows):
        return stage.json_stage("size")(lambda run: numbers(num_rows)(run).count())

    numbers(3)(Run(spark, *folders))
    assert make_size_stage(4)(Run(spark, *folders)) == 3
    write_tables(folders[0], category_tree=[{"category_id": 2}])
    assert make_size_stage(4)(Run(spark, *folders)) == 4


def test_stage_does_not_inherit_inputs_of_its_caller(spark, folders):
    @stage.json_stage("comparison")
    def comparison_stage(run):
        return [run.read("risk_log").count(), numbers(3)(run).count()]

    write_tables(folders[0], risk_log=[])
    assert comparison_stage(Run(spark, *folders)) == [0, 3]
    write_tables(folders[0], risk_log=[{"case_id": 1}])
    assert numbers(4)(Run(spark, *folders)).count() == 3
    assert comparison_stage(Run(spark, *folders)) == [1, 3]


def test_failed_rebuild_preserves_published_version(spark, folders):
    numbers(3)(Run(spark, *folders))
    rerun = Run(spark, *folders, reuse="never")
    with pytest.raises(DataCheckError):
        numbers(9)(rerun)
    assert (
        spark.read.parquet(VersionStore(spark, rerun.path("numbers")).current).count()
        == 3
    )


def test_concurrently_requested_stage_is_built_once(spark, folders):
    tables = Run(spark, *folders, reuse="never").together(
        numbers(1), numbers(2), numbers(3)
    )
    assert len({table.count() for table in tables}) == 1


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert (
        list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
        and materialized_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name", ["campaign_sends", "subscribers", "media_weeks", "item_properties"]
)
def test_tables_round_trip_through_csv_part_files(spark, awkward_dir, tmp_path, name):
    df = read_table(spark, awkward_dir, name)
    df.select(*reversed(df.columns)).repartition(2).write.csv(
        f"{tmp_path}/{name}.csv", **CSV_WRITE_OPTIONS
    )
    session = spark.newSession()
    # Some subscriber IDs in the edge-case dataset contain line breaks.
    session.conf.set(
        "spark.patronage.csv.freeTextTables", "subscribers,item_properties"
    )
    assert_same_rows(
        connect_duckdb(awkward_dir),
        read_table(session, str(tmp_path), name).toArrow(),
        f"FROM {name}",
    )


def test_source_system_csv_headers_are_mapped_to_schema(spark, tmp_path):
    (tmp_path / "visitor_events.csv").write_text(
        "timestamp,visitorid,event,itemid,transactionid\r\n5,6,view,7,\r\n"
    )
    assert read_table(spark, str(tmp_path), "visitor_events").collect() == [
        (5, 6, "view", 7, None)
    ]


def test_table_with_schema_mismatch_is_rejected(spark, tmp_path):
    spark.range(1).toDF("category_id").write.parquet(
        f"{tmp_path}/category_tree.parquet"
    )
    with pytest.raises(DataCheckError, match="parent_id"):
        read_table(spark, str(tmp_path), "category_tree", verify=True)


def test_large_csv_without_free_text_is_split_into_partitions(
    spark, data_dir, tmp_path
):
    sends_df = read_table(spark, data_dir, "campaign_sends")
    sends_df.coalesce(1).write.csv(
        f"{tmp_path}/campaign_sends.csv", **CSV_WRITE_OPTIONS
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    csv_df = read_table(session, str(tmp_path), "campaign_sends")
    assert (
        csv_df.selectExpr("spark_partition_id()").distinct().count() > 3
        and csv_df.count() == sends_df.count()
    )
