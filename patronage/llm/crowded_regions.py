"""Exact similarity join for documents whose LSH forest bucket was too large for an all-pairs comparison.

This is a positional prefix filter (Xiao et al., 2008). With shingles ordered from rare to common, the overlap
of two documents is bounded by the number either has ``remaining`` from their first common shingle on. Documents
that share only boilerplate have too few remaining and never become candidates. Near-duplicates all collide on
the same shingles, so they are first linked to each shingle's representative document (its ``hub``). Documents
still disconnected from their hub (flagged ``stray``) are then compared with the hub's other members in
bounded-size tiles, and each tile returns only edges that merge components.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from patronage.functions.sql import named
from patronage.llm.components import as_stars, connected_components
from patronage.llm.shingles import compute_match_matrix
from patronage.plans.execution import materialize, get_parallelism

# Documents with more shingles than this are weighted proportionally when sizing tiles.
_TYPICAL_SHINGLE_COUNT = 512
_MIN_TILE_SIZE = 64


def _meets_overlap_threshold(overlap: str, total_size: str, threshold_pct: int) -> str:
    """Check whether two sets with ``overlap`` common shingles and sizes summing to ``total_size`` meet the Jaccard threshold."""
    return f"{100 + threshold_pct}L * {overlap} >= {threshold_pct}L * ({total_size})"


def find_prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Find each document's prefix shingles: those that could be the first it shares with a near-duplicate.

    Each row includes the shingle's ``hub``: of the documents containing it, the one with the most slack over the threshold.
    """
    sized_sets = shingle_sets.select(
        "*", *named(version="hash(shingles)", size="size(shingles)")
    )
    postings = sized_sets.selectExpr(
        "doc_id", "version", "size", "explode(shingles) AS shingle"
    )
    # Materialize counts and hubs because Spark only splits a skewed key in a join of two plain shuffles.
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    remaining = "row_number() OVER (PARTITION BY doc_id, version ORDER BY count DESC, shingle) AS remaining"
    ranked = postings.join(shared_shingles, "shingle").selectExpr(
        "shingle", "doc_id", "size", remaining
    )
    prefixes = materialize(
        ranked.filter(f"100L * remaining >= {threshold_pct}L * size")
    )
    # The smaller document of a matching pair must also pass the overlap bound against a document of its own size.
    index_prefixes = prefixes.filter(
        _meets_overlap_threshold("remaining", "2 * size", threshold_pct)
    )
    slack = f"{100 + threshold_pct}L * remaining - {threshold_pct}L * size"
    hubs = index_prefixes.groupBy("shingle").agg(
        *named(hub=f"max_by(doc_id, struct({slack}, doc_id))", smallest="min(size)")
    )
    candidates = prefixes.join(materialize(hubs), "shingle").filter(
        _meets_overlap_threshold("remaining", "size + smallest", threshold_pct)
    )
    return materialize(candidates.drop("smallest"))


def build_hub_pairs(prefix_shingles: DataFrame) -> DataFrame:
    """Pair each document with the hubs of its first and last prefix shingles, excluding self-pairs."""
    first_and_last_hubs = "array(max_by(hub, struct(remaining, hub)), min_by(hub, struct(remaining, hub)))"
    hubs = (
        prefix_shingles.filter("hub != doc_id")
        .groupBy("doc_id")
        .agg(*named(hubs=first_and_last_hubs))
    )
    pairs = hubs.selectExpr("doc_id", "explode(hubs) AS hub")
    return pairs.selectExpr("least(doc_id, hub) AS a", "greatest(doc_id, hub) AS b")


def _with_roots(members: DataFrame, components: DataFrame) -> DataFrame:
    doc_root = "coalesce(root, doc_id)"
    hub_root = "coalesce(hub_root, hub)"
    return (
        members.join(components.toDF("doc_id", "root"), "doc_id", "left")
        .join(components.toDF("hub", "hub_root"), "hub", "left")
        .select(
            *members.columns, *named(root=doc_root, stray=f"{doc_root} != {hub_root}")
        )
    )


def _compare_in_tiles(
    members: DataFrame, threshold_pct: int, sample_round: int | None
) -> DataFrame:
    """Compare each hub's disconnected documents with its members and return edges between the roots of matches.

    If ``sample_round`` is set, each disconnected document is compared with just one tile of members instead of all.
    """

    def compare_tile(disconnected: pa.Table, candidates: pa.Table) -> pa.Table:
        rows, columns = np.nonzero(
            compute_match_matrix(
                disconnected["shingles"], candidates["shingles"], threshold_pct
            )
        )
        return as_stars(
            pa.table(
                {
                    "a": disconnected["root"].take(rows),
                    "b": candidates["root"].take(columns),
                }
            )
        )

    def group_by_tile(
        df: DataFrame, row_bucket: str, column_bucket: str
    ) -> GroupedData:
        bucketed_df = df.select("*", *named(stray_part=row_bucket, part=column_bucket))
        # A hub's tiles get consecutive ids, which spreads them across tasks. Tiles with colliding ids are simply merged.
        tile_id = f"int(pmod(hash(hub) + stray_part * parts + part, {2**31}))"
        tiled_df = bucketed_df.selectExpr(tile_id, "root", "shingles").toDF(
            "tile", "root", "shingles"
        )
        return tiled_df.repartitionById(
            get_parallelism(df.sparkSession), "tile"
        ).groupBy("tile")

    disconnected_bucket = f"pmod(xxhash64({sample_round or 0}, doc_id), stray_parts)"
    member_bucket = "pmod(xxhash64(doc_id), parts)"
    if sample_round is None:
        disconnected = group_by_tile(
            members.filter("stray"),
            disconnected_bucket,
            "explode(sequence(0, parts - 1))",
        )
        candidates = group_by_tile(
            members, "explode(sequence(0, stray_parts - 1))", member_bucket
        )
    else:
        disconnected, candidates = group_by_tile(
            members.filter("stray"), disconnected_bucket, disconnected_bucket
        ), group_by_tile(members, member_bucket, member_bucket)
    return disconnected.cogroup(candidates).applyInArrow(
        compare_tile, "node long, root long"
    )


def add_missing_edges(
    prefix_shingles: DataFrame,
    edges: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    docs_per_tile: int,
) -> DataFrame:
    """Return edges that preserve the components of the materialized ``edges`` and connect near-duplicates sharing a prefix shingle.

    While a hub's disconnected documents span more than one tile, each is compared with a single tile of members,
    repeating as long as that halves their count. The rest are then compared with all members of their hubs, so no
    match is missed.
    """
    members = prefix_shingles.select("hub", "doc_id", "size").distinct()
    previous_count = math.inf
    doc_weight = f"greatest(size / {_TYPICAL_SHINGLE_COUNT}, 1)"
    disconnected_weight = f"sum(int(stray) * {doc_weight})"
    # Tiles are roughly square, so a hub with few disconnected documents spreads its members over many tasks with little overhead.
    tile_side = (
        f"least(greatest({disconnected_weight}, {_MIN_TILE_SIZE}), {docs_per_tile})"
    )
    tiling_aggs = named(
        strays="count_if(stray)",
        stray_parts=f"ceil({disconnected_weight} / {docs_per_tile})",
        parts=f"ceil(sum({doc_weight}) / {tile_side})",
    )
    for sample_round in itertools.count():
        components = connected_components(edges)
        members_with_roots = materialize(_with_roots(members, components))
        hubs = materialize(
            members_with_roots.groupBy("hub").agg(*tiling_aggs).filter("strays > 0")
        )
        (disconnected_count,) = (
            hubs.filter("stray_parts > 1")
            .selectExpr("coalesce(sum(strays), 0)")
            .first()
        )
        unresolved = members_with_roots.join(hubs, "hub").join(shingle_sets, "doc_id")
        if not 0 < disconnected_count < previous_count / 2:
            return components.union(_compare_in_tiles(unresolved, threshold_pct, None))
        edges = materialize(
            components.union(_compare_in_tiles(unresolved, threshold_pct, sample_round))
        )
        previous_count = disconnected_count
