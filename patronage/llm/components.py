"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronage.functions.sql import named
from patronage.plans.execution import materialize


def as_stars(block: pa.Table) -> pa.Table:
    """Contract a block of ``(a, b)`` edges into a star forest with the same connected components."""
    nodes, endpoints = np.unique(
        [block["a"].to_numpy(), block["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "root": nodes[parent]}).filter(
        nodes != nodes[parent]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(*named(lowest="min(other)", degree="count(*)"))
    )
    return node_stats.filter("lowest < centre AND degree > 1").count() == 0


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    """Add each centre's minimum neighbour as ``lowest``. Materializing the minimums lets Spark split skewed join keys."""
    return neighbours.join(
        materialize(neighbours.groupBy("centre").agg(*named(lowest="min(other)"))),
        "centre",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > centre"
    )
    return materialize(
        larger_neighbours.selectExpr(
            "other AS node", "least(centre, lowest) AS root"
        ).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smaller_neighbours = _with_min_neighbour(edges.toDF("centre", "other"))
    return materialize(
        smaller_neighbours.selectExpr(
            "if(other = lowest, centre, other) AS node", "lowest AS root"
        ).distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_block: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` must be a materialized table of two non-null id columns. Blocks of about ``edges_per_block`` edges are
    first contracted within tasks. The number of subsequent iterations is logarithmic in the component size.
    """
    num_blocks = edges.count() // edges_per_block + 1
    bucketed_edges = edges.toDF("a", "b").withColumn(
        "block", expr(f"pmod(xxhash64(a, b), {num_blocks})")
    )
    stars = materialize(
        bucketed_edges.groupBy("block").applyInArrow(as_stars, "node long, root long")
    )
    while not _is_star_forest(stars):
        stars = _small_star(_large_star(stars))
    return stars
