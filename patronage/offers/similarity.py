"""Top-k item-item cosine similarity over the sets of visitors who carted or bought each item.

The overlap of two items is their number of shared visitors. Regular baskets are self-joined. That is quadratic in
basket size, so :mod:`~patronage.offers.large_baskets` searches large baskets only for neighbours that could enter
an item's top k. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import named
from patronage.offers.events import IS_VIEW, VISITOR_ITEM_KEY
from patronage.offers.large_baskets import LargeBaskets, salted_join
from patronage.operators.ordering import top_per_group
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import materialize

_PAIR_COLUMNS = ["item_id", "similar_item_id", "audience", "other_audience"]


def _compute_score_thresholds(overlaps: DataFrame, count: int) -> DataFrame:
    """Return the k-th best ``appeal`` of items with at least ``count`` neighbours; partial counts give a lower bound."""
    scored = overlaps.selectExpr(
        "item_id", "shared_visitors / sqrt(other_audience) AS appeal"
    )
    return (
        top_per_group(scored, ["item_id"], "appeal DESC", count)
        .filter(f"rank = {count}")
        .drop("rank")
    )


def _max_overlap_per_pair(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy(*_PAIR_COLUMNS).agg(
        *named(shared_visitors="max(shared_visitors)")
    )


def _add_large_basket_overlaps(
    regular_overlaps: DataFrame, basket_index: LargeBaskets, count: int
) -> DataFrame:
    """Add large-basket counts to ``regular_overlaps``, giving exact totals for every potential top-k neighbour."""
    candidates = join_skewed_dimension(
        basket_index.families,
        basket_index.shortlists(_compute_score_thresholds(regular_overlaps, count)),
        "family",
    )
    candidates = candidates.filter("item_id <> similar_item_id").selectExpr(
        *_PAIR_COLUMNS, "in_large"
    )
    lower_bounds = materialize(
        _max_overlap_per_pair(regular_overlaps.union(candidates))
    )

    item_families = basket_index.families.select("item_id", "family", "in_baskets")
    neighbour_families = item_families.toDF(
        "similar_item_id", "other_family", "other_baskets"
    )
    with_families = join_skewed_dimension(
        join_skewed_dimension(regular_overlaps, item_families, "item_id"),
        neighbour_families,
        "similar_item_id",
    )
    upper_bound = "(shared_visitors + least(in_baskets, other_baskets)) / sqrt(other_audience) + 2e-9 * sqrt(audience)"
    viable_pairs = join_skewed_dimension(
        with_families, _compute_score_thresholds(lower_bounds, count), "item_id", "left"
    ).filter(f"{upper_bound} >= coalesce(appeal, 0)")
    # Put the family with fewer baskets first, since its baskets are used to probe the other's.
    ordered_pair = "if(in_baskets <= other_baskets, array(family, other_family), array(other_family, family))"
    viable_pairs = materialize(
        viable_pairs.select(
            *regular_overlaps.columns,
            *named(family=f"{ordered_pair}[0]", other_family=f"{ordered_pair}[1]"),
        )
    )
    join_keys = ["family", "other_family"]
    exact_overlaps = join_skewed_dimension(
        viable_pairs,
        basket_index.shared_by(viable_pairs.select(join_keys).distinct()),
        join_keys,
    )
    return _max_overlap_per_pair(
        lower_bounds.union(
            exact_overlaps.selectExpr(*_PAIR_COLUMNS, "shared_visitors + in_large")
        )
    )


def find_most_similar_items(
    events: DataFrame, count: int = 5, large_basket: int = 256
) -> DataFrame:
    """Return up to ``count`` neighbours per item by descending similarity (to nine decimals), then ascending id."""
    interactions = materialize(
        events.filter(f"NOT {IS_VIEW}").select(*VISITOR_ITEM_KEY).distinct()
    )
    with_basket_size = join_skewed_dimension(
        interactions,
        interactions.groupBy("visitor_id").agg(*named(size="count(*)")),
        "visitor_id",
    )
    interactions = materialize(
        join_skewed_dimension(
            with_basket_size,
            interactions.groupBy("item_id").agg(*named(audience="count(*)")),
            "item_id",
        )
    )
    regular_baskets = interactions.filter(f"size <= {large_basket}")
    large_baskets = interactions.filter(f"size > {large_basket}")

    neighbours = regular_baskets.selectExpr(
        "visitor_id", "size", "item_id AS similar_item_id", "audience AS other_audience"
    )
    pairs = salted_join(
        regular_baskets, neighbours, "visitor_id", "item_id", large_basket
    ).filter("item_id <> similar_item_id")
    overlaps = pairs.groupBy(*_PAIR_COLUMNS).agg(*named(shared_visitors="count(*)"))
    if not large_baskets.isEmpty():
        overlaps = _add_large_basket_overlaps(
            materialize(overlaps),
            LargeBaskets(large_baskets, count, large_basket),
            count,
        )

    scored = overlaps.select(
        "*",
        *named(similarity="shared_visitors / sqrt(double(audience) * other_audience)"),
    )
    order_by = "floor(similarity * 1e9 + 0.5) DESC, similar_item_id"
    top_neighbours = top_per_group(scored, ["item_id"], order_by, count, "similar_rank")
    return top_neighbours.select(
        "item_id", "similar_rank", "similar_item_id", "shared_visitors", "similarity"
    )
