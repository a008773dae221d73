"""End-to-end tests for the corpus jobs and pipeline."""

import html
import re
import zlib

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from patronage.llm import jobs, statements
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows
from tests.llm.test_near_duplicates import cluster_brute_force
from tests.support import assert_same_rows, auc

BENCHMARK_ITEM = "\n".join(
    prose(10, part) for part in ("question", "choices", "answer")
)


@pytest.fixture(scope="module")
def corpus(data_dir):
    conn = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark"):
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def get_held_out_labels(corpus):
    labels = corpus.sql("FROM labels").df()
    return labels[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.url_verdicts, statements.URL_VERDICTS_SQL),
    ],
    ids=["exact duplicates", "urls"],
)
def test_job_matches_reference_sql(spark, data_dir, corpus, job, sql):
    assert_same_rows(corpus, job(spark, data_dir).toArrow(), sql)


def test_near_duplicate_groups_match_brute_force(spark, data_dir, corpus):
    expected = cluster_brute_force(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert collect_sorted_rows(jobs.near_duplicate_groups(spark, data_dir)) == expected


def test_packed_sequence_count_is_near_lower_bound(spark, data_dir):
    pieces = jobs.packed_sequences(spark, data_dir)
    num_sequences, num_tokens = pieces.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert 0 <= num_sequences - num_tokens / 1024 < 3


def test_flags_all_verbatim_leaks(spark, data_dir, corpus):
    verbatim = corpus.sql(
        "SELECT DISTINCT doc_id FROM documents AS d, benchmark AS b WHERE contains(d.text, b.text)"
    )
    flagged = jobs.benchmark_contamination(spark, data_dir).where(
        "contaminated AND similarity = 1"
    )
    assert collect_sorted_rows(flagged, "doc_id") == sort_rows(verbatim.fetchall())


def test_page_texts_match_article_blocks(spark, data_dir, corpus):
    text_by_page = dict(
        collect_sorted_rows(jobs.page_texts(spark, data_dir), "page_id", "text")
    )
    for page_id, markup in corpus.sql("SELECT page_id, html FROM pages").fetchall():
        blocks = re.search("(?s)<article>(.*)</article>", markup)[1].split("<p>")
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert text_by_page[page_id] == "\n\n".join(filter(None, block_texts))


def test_quality_scores_are_accurate_on_held_out_labels(spark, data_dir, corpus):
    scored = (
        jobs.quality_scores(spark, data_dir)
        .toPandas()
        .merge(get_held_out_labels(corpus))
    )
    assert (scored.kept == (scored.quality == 1)).mean() >= 0.97 and auc(
        scored.quality, scored.score
    ) >= 0.98


def test_toxicity_scores_are_accurate_on_held_out_labels_without_leakage(
    spark, data_dir, corpus, tmp_path
):
    scores = jobs.toxicity_scores(spark, data_dir).toPandas()
    scored = scores.merge(get_held_out_labels(corpus))
    assert scored.held_out.all() and (scored.predicted == scored.toxic).mean() >= 0.93
    true_positives = (scored.predicted & scored.toxic).sum()
    assert (
        true_positives >= 0.6 * scored.toxic.sum()
        and true_positives >= 0.8 * scored.predicted.sum()
    )
    labels = corpus.sql("FROM labels").df()
    labels.loc[labels.doc_id.isin(scored.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    pd.testing.assert_frame_equal(
        jobs.toxicity_scores(spark, str(tmp_path)).toPandas(), scores
    )


@pytest.fixture
def side_tables(tmp_path):
    """Write labels marking the first 10 of 100 documents as toxic and a one-item benchmark; return their directory."""
    pd.DataFrame({"doc_id": range(100), "toxic": [1] * 10 + [0] * 90}).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.DataFrame({"item_id": [1], "text": [BENCHMARK_ITEM]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_pipeline_stage_drops_only_expected_documents(spark, side_tables):
    # "zorgl" is a made-up toxic term.
    rows = [(n, prose(40, n) + " zorgl" * 3 * (n < 10)) for n in range(100)]
    rows += [
        (100, rows[50][1]),
        (101, f"{prose(30, 'own')}\n{rows[51][1]}."),
        (102, prose(42, 52)),
    ]
    rows += [
        (103, f"{prose(30, 'host')} {BENCHMARK_ITEM} end"),
        (104, None),
        (105, ""),
        (106, prose(20_000, "long")),
    ]
    rows += [
        (107, f"{prose(9, 'before')} {BENCHMARK_ITEM} {prose(9, 'after')}"),
        (None, "nameless"),
        rows[60],
    ]
    docs = documents(spark, rows, clashing=["score", "doc", "lines_removed"])
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{side_tables}/documents.parquet")
    remaining_ids = [doc_id for doc_id, _ in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(10), [100], [60, 102], [103, 107]]
    ):
        stage(spark, docs, side_tables).write.parquet(f"{side_tables}/{name}")
        output_df = spark.read.parquet(f"{side_tables}/{name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert output_df.dtypes == docs.dtypes and collect_sorted_rows(
            output_df, "doc_id"
        ) == sort_rows(zip(remaining_ids))
        assert output_df.where(
            "NOT n_chars <=> length(text) OR lines_removed != 'mine'"
        ).isEmpty()
        docs = output_df
    assert docs.where("doc_id = 101").first().text == prose(30, "own")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, side_tables)
    assert collect_sorted_rows(pieces.where("piece = 0"), "doc_id") == sort_rows(
        zip(remaining_ids)
    )


def test_drops_near_duplicates_that_diverge_after_line_dedup(spark, side_tables):
    def make_text(group_seed, doc_seed):
        return "\n".join(
            [
                *(prose(25, f"{group_seed} {line}") for line in range(12)),
                prose(20, doc_seed),
                prose(8, "footer"),
            ]
        )

    rows = [(n, make_text(n % 20, f"own {n}")) for n in range(60)] + [
        (n, make_text(n, n)) for n in range(60, 70)
    ]
    documents(spark, rows + [(70, rows[0][1])]).write.parquet(
        f"{side_tables}/documents.parquet"
    )
    # Document 70's input text is not derived from its source table row, so that row must not be used to deduplicate it.
    cleaned = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, [*rows, (70, prose(30, 70))]), side_tables
    )
    cleaned.write.parquet(f"{side_tables}/cleaned")
    cleaned = spark.read.parquet(f"{side_tables}/cleaned")
    assert cleaned.count() == 71 and cleaned.where("doc_id = 25").first().text == prose(
        20, "own 25"
    )
    deduplicated = corpus_pipeline.keep_one_of_near_copies(spark, cleaned, side_tables)
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        cleaned.where("doc_id NOT BETWEEN 20 AND 59")
    )


def test_pipeline_runs_on_empty_corpus(spark, side_tables):
    documents(spark, []).write.parquet(f"{side_tables}/documents.parquet")
    assert corpus_pipeline.run(spark, side_tables).count() == 0
