"""Test that results are unchanged by mid-task failures and the loss of an executor's shuffle files."""

from pyspark import TaskContext

from patronage.operators.ordering import with_rank, with_running_totals
from patronage.operators.splits import stratified_holdout
from patronage.plans import stage
from patronage.plans.run import Run
from patronage.sources.versions import VersionStore

NUM_ROWS = 3000


def make_skewed_df(spark):
    return spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, 0, id * 7919 % 101) AS value"
    )


def inject_first_attempt_failure(df):
    """Return the same rows, but make each task's first attempt fail after emitting partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("failure made up for the test")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(fail_first_attempt, df.schema)


def lose_shuffle_files(spark):
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )


def test_ranks_and_running_totals_are_unchanged_by_retries_and_shuffle_loss(
    spark, many_partitions
):
    df = make_skewed_df(spark)
    sorted_ids = [
        row.id for row in sorted(df.collect(), key=lambda row: (row.value, row.id))
    ]
    ranked_df = with_rank(inject_first_attempt_failure(df), ["value", "id"])
    totals_df = with_running_totals(
        inject_first_attempt_failure(df).selectExpr("*", "1 AS one"),
        ["value", "id"],
        ["one"],
    )
    lose_shuffle_files(spark)
    expected = {row_id: rank for rank, row_id in enumerate(sorted_ids, 1)}
    assert (
        dict(inject_first_attempt_failure(ranked_df.select("id", "rank")).collect())
        == expected
    )
    assert dict(totals_df.select("id", "running_one").collect()) == expected


def test_stratified_holdout_is_unchanged_by_retries(spark):
    df = make_skewed_df(spark)
    expected = stratified_holdout(df, "value = 0", "id").collect()
    assert sorted(
        stratified_holdout(
            inject_first_attempt_failure(df), "value = 0", "id"
        ).collect()
    ) == sorted(expected)


def test_stage_writes_and_counts_each_row_exactly_once(spark, tmp_path):
    run = Run(spark, str(tmp_path), str(tmp_path))
    stored_df = stage.table("rows")(
        lambda _: inject_first_attempt_failure(make_skewed_df(spark))
    )(run)
    assert sorted(row.id for row in stored_df.collect()) == list(range(NUM_ROWS))
    assert VersionStore(spark, run.path("rows")).receipt["rows"] == NUM_ROWS
