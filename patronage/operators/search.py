"""Batch substring search over many short texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import literal, named
from patronage.operators.skew import broadcast_if_small, join_skewed_dimension
from patronage.plans.execution import materialize, repartition_for_compute


def find_substring_matches(
    fragments: DataFrame, texts: DataFrame, count: int = 50
) -> DataFrame:
    """For each matched ``fragment``, return the first ``count`` ``keys`` of the rows whose ``text`` contains it.

    To avoid a cross join, each text is exploded into character n-grams of the requested lengths,
    which are equi-joined to the fragments. The cost is linear in the number of texts.
    """
    distinct_fragments = materialize(fragments.select("fragment").dropna().distinct())
    (lengths,) = distinct_fragments.selectExpr("collect_set(length(fragment))").first()
    ngrams = (
        repartition_for_compute(texts, "key")
        .selectExpr(
            "key",
            "text",
            "length(text) AS size",
            f"explode(cast({literal(lengths)} AS array<int>)) AS length",
        )
        .filter("length <= size")
        .selectExpr(
            "*", "explode(sequence(1, if(length = 0, 1, size - length + 1))) AS start"
        )
        .selectExpr("key", "substring(text, start, length) AS fragment")
    )
    matches = join_skewed_dimension(
        ngrams, broadcast_if_small(distinct_fragments), "fragment"
    )
    # Use dense_rank since a fragment can repeat in a text. As with row_number, Spark also applies the limit before the shuffle.
    ranked_df = matches.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY fragment ORDER BY key) AS place"
    )
    return (
        ranked_df.filter(f"place <= {count}")
        .groupBy("fragment")
        .agg(*named(keys="sort_array(collect_set(key))"))
    )


def suggest_ids(
    requests: DataFrame, known_ids: DataFrame, count: int = 10
) -> DataFrame:
    """Return ``suggestions`` per request: the ``count`` smallest known IDs that contain its trimmed ``typed_id``."""
    queries = requests.selectExpr(
        "request_id", "nullif(trim(typed_id), '') AS fragment"
    )
    id_texts = (
        known_ids.toDF("key")
        .dropna()
        .distinct()
        .selectExpr("key", "string(key) AS text")
    )
    responses = join_skewed_dimension(
        queries, find_substring_matches(queries, id_texts, count), "fragment", "left"
    )
    return responses.selectExpr("request_id", "coalesce(keys, array()) AS suggestions")
