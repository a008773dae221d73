"""Read corpus tables, filter them by id and sample them by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.llm.sieve import with_keys, anti_join_keys

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NUM_HASH_BUCKETS = 2**62


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def select_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the materialized ``ids`` table. Texts are shuffled only if ``ids`` is large."""
    return with_keys(docs, ids.select("doc_id"))


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is null or absent from the materialized ``ids`` table."""
    return anti_join_keys(docs, ids.select("doc_id"))


def sample_by_key(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Sample up to ``max_keys`` values of ``key`` and return one row for each. Sampling is by hash, so it is deterministic."""
    key_hash = f"pmod(xxhash64({key}), {_NUM_HASH_BUCKETS})"
    fraction = min(1.0, (2 * max_keys + 100) / max(df.count(), 1))
    candidate_hashes = (
        df.selectExpr(f"{key_hash} AS lot")
        .filter(f"lot < {int(fraction * _NUM_HASH_BUCKETS)}")
        .distinct()
    )
    (max_hash,) = (
        candidate_hashes.orderBy("lot")
        .limit(max_keys)
        .selectExpr("coalesce(max(lot), -1)")
        .first()
    )
    row_number = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY xxhash64(*)) AS _place"
    )
    return (
        df.filter(f"{key_hash} <= {max_hash}")
        .selectExpr("*", row_number)
        .filter("_place = 1")
        .drop("_place")
    )
