"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. All stages but the last preserve the input columns, regardless
of their names. No stage truncates long texts, and every stage returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, struct

from patronage.llm.corpus import read_corpus, without_ids
from patronage.llm.decontamination import find_contamination
from patronage.llm.jobs import (
    END_OF_DOCUMENT_TOKEN_ID,
    SEQUENCE_TOKENS,
    build_toxicity_model,
)
from patronage.llm.line_dedup import (
    get_residual_passages,
    remove_repeated_lines,
    get_original_texts,
)
from patronage.llm.near_duplicates import drop_near_duplicates
from patronage.llm.packing import assemble_sequences, pack_pieces
from patronage.llm.tokens import tokenize_into_pieces
from patronage.llm.toxicity import with_toxicity_score
from patronage.plans.execution import materialize, new_scratch_path
from patronage.session import build_session


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the rest of the row in a ``doc`` struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
    )


def _unnest_doc_columns(nested_df: DataFrame) -> DataFrame:
    return nested_df.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Null text is scored as an empty string, and long text by term density. Duplicate rows get the same result, and
    rows with a null id are scored normally. Extra columns pass through; empty input returns an empty result.
    """
    return _unnest_doc_columns(
        with_toxicity_score(
            _nest_doc_columns(docs), build_toxicity_model(spark, docs, sf_dir)
        ).filter("score < 0.5")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, and drop documents that this reduces to whitespace.

    Null texts, empty texts and rows with a null id are kept, and long texts are not truncated. The first occurrence
    of a line in the document with the smallest id is kept; duplicate rows count as one document. Extra columns pass
    through, with ``n_chars`` updated. Empty input returns an empty result.
    """
    cleaned = remove_repeated_lines(_nest_doc_columns(docs)).filter(
        r"text RLIKE '\\S' OR lines_removed = 0"
    )
    if "n_chars" in docs.columns:
        n_chars = expr("if(lines_removed = 0, doc.n_chars, length(text))")
        cleaned = cleaned.withColumn("doc", col("doc").withField("n_chars", n_chars))
    return _unnest_doc_columns(cleaned)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Line deduplication makes later copies differ from the first, so a document that lost lines is also matched on its
    original text in ``documents``. Null texts, texts without words and rows with a null id never match, and long
    texts are not truncated. Among rows with the same id, the longest is kept. Extra columns pass through; empty
    input returns an empty result.
    """
    return drop_near_duplicates(
        docs, get_original_texts(docs, read_corpus(spark, sf_dir, "documents"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or what remains of one after line deduplication.

    Null texts, empty texts and rows with a null id are kept, and long texts are searched in full. Rows with the same
    id are dropped together. Extra columns pass through. An empty benchmark drops nothing, and empty input returns an
    empty result.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return without_ids(
        docs,
        materialize(
            find_contamination(
                docs, benchmark.union(get_residual_passages(benchmark))
            ).select("doc_id")
        ),
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and position in a sequence.

    A null or empty text yields one piece containing only the end-of-document token. Only texts longer than a sequence
    are split. All rows are packed, including those with null or duplicate ids. Extra columns are ignored; empty input
    returns an empty result.
    """
    packed = pack_pieces(
        tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_TOKEN_ID),
        SEQUENCE_TOKENS,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, write each to shared scratch space, and return the final output."""
    docs = read_corpus(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
