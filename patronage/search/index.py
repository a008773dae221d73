"""Precomputed substring index over ids, so that each type-ahead query is a single lookup.

An id of d digits has at most d(d + 1) / 2 + 1 distinct substrings, so index size is linear in the number of ids.
Short substrings cause skew: the empty string matches every id, and a single digit about half. Each entry is therefore
a mergeable partial aggregate: a match count and the smallest few ids. Ids are hashed into blocks of bounded size,
each block is aggregated within its partition, and the results are merged by tree aggregation with bounded fan-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import to_column_map, named
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import (
    materialize,
    get_parallelism,
    repartition_for_compute,
)

MAX_SUGGESTIONS = 50
INDEX_KEY = ["directory", "search_text"]
_SUBSTRINGS_EXPR = """array_distinct(flatten(transform(
    sequence(1, length(text)),
    start -> transform(sequence(0, length(text) - start + 1), size -> substring(text, start, size)))))"""


def _deduplicate_ids(ids: DataFrame) -> DataFrame:
    return ids.selectExpr("directory", "bigint(id) AS id").dropna().distinct()


def _merge_entries(entries: DataFrame, count: int, *group_cols: str) -> DataFrame:
    """Merge partial entries into one per index key and group. The entries must cover disjoint sets of ids."""
    return entries.groupBy(*group_cols, *INDEX_KEY).agg(
        *named(
            matches="sum(matches)",
            suggestions=f"slice(sort_array(flatten(collect_list(suggestions))), 1, {count})",
            exact_id="max(exact_id)",
        )
    )


def build_index(
    ids: DataFrame,
    count: int = MAX_SUGGESTIONS,
    block_size: int = 100_000,
    merge_fan_in: int = 4096,
) -> DataFrame:
    """Build an index with one row per ``directory`` and substring (``search_text``) of its ids in decimal form.

    ``matches`` counts the ids containing the substring, ``suggestions`` lists the ``count`` smallest, and ``exact_id``
    is the exact match, if any. The empty string matches all ids, and leading zeros and a minus sign are treated as
    ordinary characters. Input rows are deduplicated, and rows with nulls are dropped. No task holds more than about
    ``block_size`` ids or ``merge_fan_in`` partial aggregates per substring; neither setting affects the result.
    """
    ids = materialize(_deduplicate_ids(ids))
    num_blocks = max(ids.count() // block_size + 1, get_parallelism(ids.sparkSession))
    partitioned_ids = repartition_for_compute(
        ids.selectExpr(
            "*", "string(id) AS text", f"pmod(xxhash64(id), {num_blocks}) AS block"
        ),
        "block",
    )
    substrings = partitioned_ids.selectExpr(
        "*", f"explode({_SUBSTRINGS_EXPR}) AS search_text"
    )
    entries = substrings.withColumns(
        to_column_map(
            matches="1L",
            suggestions="array(id)",
            exact_id="if(search_text = text, id, NULL)",
        )
    )
    entries = _merge_entries(entries, count, "block")
    while num_blocks > merge_fan_in:
        entries = _merge_entries(
            entries.withColumns(to_column_map(block=f"block div {merge_fan_in}")),
            count,
            "block",
        )
        num_blocks = -(-num_blocks // merge_fan_in)
    return _merge_entries(entries, count).sortWithinPartitions(*INDEX_KEY)


def extend_index(
    index: DataFrame, ids: DataFrame, count: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Incrementally add ``ids`` to an existing index. Only new ids are indexed; the result equals a full rebuild."""
    indexed_ids = index.selectExpr("directory", "exact_id AS id").dropna()
    new_entries = build_index(
        _deduplicate_ids(ids).join(indexed_ids, ["directory", "id"], "left_anti"), count
    )
    return _merge_entries(index.unionByName(new_entries), count).sortWithinPartitions(
        *INDEX_KEY
    )


def look_up_searches(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Left-join searches to the index on ``directory`` and ``search_text``; null or unmatched text has zero matches."""
    joined = join_skewed_dimension(searches, index, INDEX_KEY, "left")
    return joined.select(
        *searches.columns,
        *named(
            matches="coalesce(matches, 0)", suggestions="coalesce(suggestions, array())"
        ),
        "exact_id",
    )
