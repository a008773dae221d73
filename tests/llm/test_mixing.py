"""Tests for balanced sampling of sources to their token targets."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from patronage.llm import jobs
from patronage.llm.cube import (
    MAX_LANDING_DOCUMENTS,
    run_flight_phase,
    run_landing_phase,
    fractional_indices,
)
from patronage.llm.mixing import (
    sample_mix,
    measure_documents,
    replicate_documents,
    compute_source_targets,
    assign_cyclic_weights,
)
from patronage.llm.statements import SOURCE_TARGETS_SQL
from tests.llm.support import sort_rows, prose, collect_sorted_rows
from tests.support import assert_same_rows
from tests.test_recovery import inject_first_attempt_failure, lose_shuffle_files

DOCUMENT_DDL = "doc_id long, source string, text string"


def generate_descending_sizes(count, seed=0):
    return np.sort(
        np.random.default_rng(seed).lognormal(5, 1.2, count).astype(np.int64)
    )[::-1]


def weighted(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


@pytest.mark.parametrize(
    "sizes",
    [generate_descending_sizes(3000), np.full(500, 7), np.repeat([9, 0], 100)],
    ids=len,
)
def test_flight_phase_preserves_totals_and_leaves_few_fractional_documents(sizes):
    probs = np.full(len(sizes), 0.37)
    updated_probs = run_flight_phase(probs, sizes, np.arange(len(sizes)))
    assert (
        len(fractional_indices(updated_probs)) <= MAX_LANDING_DOCUMENTS
        and updated_probs.min() >= 0
        and updated_probs.max() <= 1
    )
    np.testing.assert_allclose(
        [updated_probs.sum(), updated_probs @ sizes],
        [probs.sum(), probs @ sizes],
        rtol=1e-9,
    )


def test_flight_phase_preserves_inclusion_probabilities():
    sizes = generate_descending_sizes(60)
    probs = np.linspace(0.05, 0.95, 60)
    num_draws = 1500
    mean = np.mean(
        [
            run_flight_phase(probs, sizes, np.arange(60) + 60 * draw)
            for draw in range(num_draws)
        ],
        axis=0,
    )
    assert (np.abs(mean - probs) < 4 * np.sqrt(probs * (1 - probs) / num_draws)).all()


def test_landing_phase_minimises_token_error_then_document_count_error():
    # The first document alone and the next two together both give the expected ten tokens; the expected document count (about two) breaks the tie.
    assert run_landing_phase(
        np.array([0.2, 0.8, 0.8, 1.0]), np.array([10, 6, 4, 3])
    ).tolist() == [0, 1, 1, 1]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    docs = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 100), (3, "c", 890), (4, "d", 0)],
        ["doc_id", "source", "n"],
    )
    measured = measure_documents(docs.selectExpr("*", "'' AS text"), "n")
    weights = weighted(spark, a=5, b=2, c=1, d=9)

    def get_targets(*args):
        return dict(
            collect_sorted_rows(
                compute_source_targets(measured, *args), "source", "target"
            )
        )

    assert get_targets(weights) == {"a": 30, "b": 300, "c": 670, "d": 0}
    assert get_targets(weights, 5.0, 2) == {"a": 20, "b": 200, "c": 1780, "d": 0}
    assert get_targets(weighted(spark, b=1, c=3, d=-1, absent=7), 0.5) == {
        "a": 0,
        "b": 125,
        "c": 375,
        "d": 0,
    }


def test_sharded_sampling_of_skewed_source_meets_totals_regardless_of_partitioning(
    spark,
):
    sizes_pdf = pd.DataFrame(
        {
            "doc_id": range(6000),
            "n": np.random.default_rng(1).permutation(generate_descending_sizes(6000)),
        }
    )
    docs = spark.createDataFrame(
        sizes_pdf.assign(source=np.where(sizes_pdf.doc_id % 4, "hot", "rare"), text="")
    )
    measured = measure_documents(inject_first_attempt_failure(docs), "n")
    targets = compute_source_targets(measured, weighted(spark, hot=2, rare=3))
    mix = sample_mix(measured, targets, shard_documents=200)
    lose_shuffle_files(spark)
    for _, rows in mix.toPandas().groupby("source"):
        rate = rows.target.max() / rows.source_size.max()
        assert set(rows.copies) == {np.floor(rate), np.ceil(rate)}
        assert abs(rows.copies.sum() - rate * len(rows)) <= 5
        bernoulli_std = np.sqrt(rate % 1 * (1 - rate % 1) * (rows["size"] ** 2).sum())
        assert abs(rows.taken.sum() - rows.target.max()) < bernoulli_std / 20
    assert collect_sorted_rows(
        sample_mix(measured.repartition(5), targets, shard_documents=200)
    ) == collect_sorted_rows(mix)
    assert collect_sorted_rows(
        sample_mix(measured, targets, seed=7, shard_documents=200)
    ) != collect_sorted_rows(mix)


def test_edge_case_rows_are_sampled_and_replicated_by_copy_count(spark):
    rows = [
        (1, "é", prose(90_000, 1)),
        (2, None, prose(50, 2)),
        (3, None, None),
        (None, "Z", "no id"),
        (5, "a", ""),
    ]
    rows += [
        (6, "Z", "twice\tthe\nsame"),
        (6, "Z", "twice\tthe\nsame"),
        (6, "Z", "same id, other text"),
    ]
    conflicting_columns = [
        f"'mine' AS {name}"
        for name in ("size", "fingerprint", "row", "key", "copies", "copy")
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_DDL).selectExpr(
        "*", *conflicting_columns
    )
    measured = measure_documents(docs)
    weights = assign_cyclic_weights(measured, [5, 2, 1])
    assert dict(collect_sorted_rows(weights)) == {"Z": 5, "a": 2, "é": 1, None: 5}
    mix = sample_mix(measured, compute_source_targets(measured, weights))
    expected = [
        (1, 90_000, 1),
        (2, 50, 3),
        (3, 0, 3),
        (None, 2, 3),
        (5, 0, 0),
        (6, 3, 3),
        (6, 4, 3),
    ]
    assert collect_sorted_rows(mix, "doc_id", "size", "copies") == sort_rows(expected)
    replicated = replicate_documents(docs, mix)
    expected_copies = [
        (*row, "mine", copy + 1)
        for row, (*_, n) in zip(dict.fromkeys(rows), expected)
        for copy in range(n)
    ]
    assert replicated.columns == docs.columns
    assert collect_sorted_rows(
        replicated, "doc_id", "source", "text", "key", "copy"
    ) == sort_rows(expected_copies)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert jobs.mixed_corpus(spark, str(tmp_path)).count() == 0


def test_job_targets_match_reference_sql_and_are_met_within_tolerance(spark, data_dir):
    conn = duckdb.connect()
    mix = jobs.source_mix(spark, data_dir).toArrow()
    conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_same_rows(
        conn,
        mix.select(["doc_id", "size", "source_size", "target"]),
        SOURCE_TARGETS_SQL,
    )
    for _, rows in mix.to_pandas().groupby("source"):
        assert (
            rows.copies.max() <= 3
            and abs(rows.taken.sum() - rows.target.max()) <= rows["size"].max() / 2
        )
