"""Test that ID filtering stays exact at any filter saturation and shuffles few unmatched rows."""

import pytest

from patronage.llm import sieve
from patronage.llm.corpus import with_ids, without_ids
from tests.llm.support import documents, sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "broadcast_bytes, blocks", [(2**26, 2**20), (-1, 2**20), (-1, 1)]
)
def test_semi_and_anti_joins_on_ids_are_exact(
    spark, monkeypatch, broadcast_bytes, blocks
):
    monkeypatch.setattr(sieve, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sieve, "_BLOCKS", blocks)
    rows = [(n, str(n)) for n in range(-300, 300)] + [
        (None, "no id"),
        (3, None),
        (3, None),
        (4, ""),
        (2**40, "far"),
    ]
    docs = documents(
        spark, rows, clashing=["row", "key", "hash", "block", "listed", "lane_0"]
    )
    ids_df = spark.range(-150, 150).selectExpr(
        "explode(array(int(id - pmod(id, 3)), NULL)) AS doc_id"
    )
    lookup_ids = set(range(-150, 150, 3))
    for filter_fn, keep_matches in ((with_ids, True), (without_ids, False)):
        filtered_df = filter_fn(docs, ids_df)
        assert filtered_df.columns == docs.columns
        assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
            row for row in rows if (row[0] in lookup_ids) == keep_matches
        )


def test_filter_handles_empty_inputs(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BROADCAST_BYTES", -1)
    docs = documents(spark, [(1, "a")])
    empty_df = documents(spark, [])
    assert [
        filter_fn(docs, empty_df.select("doc_id")).count()
        for filter_fn in (with_ids, without_ids)
    ] == [0, 1]
    assert [
        filter_fn(empty_df, docs.select("doc_id")).count()
        for filter_fn in (with_ids, without_ids)
    ] == [0, 0]


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("pick, expected", [(with_ids, 100), (without_ids, 49_900)])
def test_most_unmatched_rows_skip_the_shuffle(spark, monkeypatch, pick, expected):
    monkeypatch.setattr(sieve, "BROADCAST_BYTES", -1)
    filtered_df = pick(
        spark.range(50_000).toDF("doc_id"), spark.range(0, 50_000, 500).toDF("doc_id")
    )
    assert len(filtered_df.toArrow()) == expected
    assert (
        100
        <= count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan())
        < 500
    )
