"""Near-duplicate clustering: MinHash candidate pairs from an LSH forest, verified against full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from patronage.functions.sql import named
from patronage.llm.components import connected_components
from patronage.llm.corpus import select_texts, with_ids, without_ids
from patronage.llm.crowded_regions import (
    add_missing_edges,
    build_hub_pairs,
    find_prefix_shingles,
)
from patronage.llm.lsh_forest import LSHForest
from patronage.llm.shingles import confirm_links, with_shingles
from patronage.operators.ordering import first_per_group
from patronage.plans.execution import materialize


def _links(
    docs: DataFrame,
    neighbours: DataFrame,
    percent: int,
    shingle_words: int,
    tile_docs: int,
) -> DataFrame:
    """Return edges that connect exactly the near duplicates, without enumerating every pair in a large cluster."""
    candidate_ids = materialize(
        neighbours.selectExpr("explode(array(a, b)) AS doc_id").distinct()
    )
    shingle_sets = materialize(
        with_shingles(
            with_ids(docs, candidate_ids).select("doc_id", "text").distinct(),
            shingle_words,
        )
    )
    prefixes = find_prefix_shingles(
        with_ids(shingle_sets, neighbours.filter("a = b").selectExpr("a AS doc_id")),
        percent,
    )
    candidates = materialize(
        neighbours.filter("a < b").union(build_hub_pairs(prefixes)).distinct()
    )
    return add_missing_edges(
        prefixes,
        materialize(confirm_links(candidates, shingle_sets, percent)),
        shingle_sets,
        percent,
        tile_docs,
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
    tile_docs: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Documents are linked if the Jaccard similarity of their word shingles is at least ``percent`` percent, and
    clusters are the connected components. There are no false positives; see :class:`LSHForest` for the false
    negative rate. Identical shingle sets are indexed once. ``tile_docs`` limits the task size of the exact
    comparison in dense regions and does not affect the result.

    A text shorter than one shingle counts as a single shingle. Null or wordless texts have no shingles and are never
    linked. Rows with a null id are never linked and always kept. Rows with the same id belong to one component and
    get the same result regardless of text. Other columns are ignored, and empty input produces empty output.
    """
    signatures = materialize(forest.sign(docs, shingle_words))
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = eligible.groupBy("digest").agg(
        *named(original="min(doc_id)", last="max(doc_id)")
    )
    duplicates = eligible.join(
        materialize(digest_groups.filter("original < last")), "digest"
    ).filter("doc_id > original")
    dedup_aggs = named(doc_id="min(doc_id)", stems="first(stems)", paths="first(paths)")
    neighbours = materialize(
        forest.neighbours(eligible.groupBy("digest").agg(*dedup_aggs))
    )

    edges = _links(docs, neighbours, percent, shingle_words, tile_docs).union(
        duplicates.select("doc_id", "original")
    )
    components = connected_components(materialize(edges.distinct())).toDF(
        "doc_id", "root"
    )
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        *named(component_id="coalesce(root, doc_id)", kept="root IS NULL"),
    )


def drop_near_duplicates(
    docs: DataFrame, earlier: DataFrame | None = None, **options
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, with all its columns, plus all rows with a null id.

    ``earlier`` may hold previous versions of the texts for the same ids, which are also used to link documents.
    This catches near duplicates that diverged during a cleaning step.

    If a retained id has several rows, the one with the longest text is kept, with ties broken by hash. Only those
    rows need grouping, so the other retained texts are not shuffled.
    """
    versions = (
        docs if earlier is None else select_texts(docs).union(select_texts(earlier))
    )
    dropped = (
        find_near_duplicates(versions, **options)
        .filter("NOT kept")
        .selectExpr("doc_id", "kept", "0 AS rows")
    )
    by_id = dropped.union(docs.selectExpr("bigint(doc_id)", "true", "1")).groupBy(
        "doc_id"
    )
    affected_ids = materialize(
        by_id.agg(*named(kept="min(kept)", rows="sum(rows)")).filter(
            "NOT kept OR rows > 1"
        )
    )
    duplicate_id_rows = with_ids(docs, affected_ids.filter("kept")).select(
        "doc_id", struct("*").alias("doc")
    )
    longest = first_per_group(
        duplicate_id_rows, ["doc_id"], "octet_length(doc.text) DESC, xxhash64(doc.text)"
    )
    return without_ids(docs, affected_ids).union(longest.select("doc.*"))
