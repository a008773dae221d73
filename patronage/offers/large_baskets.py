"""Top-k item similarity search over baskets too large to self-join, such as those of resellers and bots.

A neighbour's score (``appeal``) is the number of shared baskets divided by the square root of its visitor count
(``audience``). For a given item, this ranks neighbours in the same order as cosine similarity. The search is exact
and uses three optimisations:

- Identical baskets are deduplicated into one weighted basket, and items that occur in exactly the same baskets
  form an equivalence class (``family``).
- Families are grouped by shared basket prefixes of increasing length, with the smallest baskets first. Among
  neighbours that share only a group's baskets, those with the smallest audience score highest, so a few top
  candidates represent the whole group. Neighbours that share more baskets reappear in a subgroup, which is much
  smaller than its parent when baskets overlap at random. Groups are self-joined at the cheapest level.
- The neighbours found so far set each family's pruning threshold (``bar``). A family stops querying a group
  (``asks`` becomes false) once an upper bound, based on its own and the members' remaining baskets, shows that no
  member can reach the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from patronage.functions.sql import to_column_map, literal, named
from patronage.operators.ordering import top_per_group, with_running_totals
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import materialize, repartition_for_compute

# Processing one subgroup member costs about as much as generating this many pairs.
_PAIRS_PER_MEMBER = 16
_PARTNER_COLUMNS = ["similar_item_id", "other_audience"]


def _set_digest(element_col: str) -> str:
    """Return a SQL aggregate that computes a 128-bit hash of a set of distinct values without collecting them."""
    return f"struct(bit_xor(xxhash64({element_col})) AS low, bit_xor(xxhash64(1, {element_col})) AS high)"


def salted_join(
    members: DataFrame,
    replicated_df: DataFrame,
    within: str,
    salt_col: str,
    part_size: int,
) -> DataFrame:
    """Join on ``within``, salting each group of ``size`` members and replicating the right side to every bucket."""
    join_keys = [within, "part"]
    max_salt = f"(size - 1) div {part_size}"
    left = members.selectExpr(
        "* EXCEPT (size)", f"pmod(xxhash64({salt_col}), {max_salt} + 1) AS part"
    )
    right = replicated_df.selectExpr(
        "* EXCEPT (size)", f"explode(sequence(0, {max_salt})) AS part"
    )
    return repartition_for_compute(left, *join_keys).join(
        repartition_for_compute(right, *join_keys), join_keys
    )


def family_meetings(members: DataFrame, part_size: int) -> DataFrame:
    """Self-join each group, pairing every querying family with every ``other_family`` in the group."""
    queries = members.filter("asks").select(
        "baskets", "size", "family", "shared", "weight"
    )
    return salted_join(
        queries,
        members.selectExpr("baskets", "size", "family AS other_family"),
        "baskets",
        "family",
        part_size,
    )


def leader_offers(members: DataFrame, top_candidates: DataFrame) -> DataFrame:
    """Pair each querying family with its group's top candidates, with a lower bound on their overlap."""
    queries = members.filter("asks").selectExpr(
        "baskets", "family", "shared AS in_large"
    )
    return join_skewed_dimension(queries, top_candidates, "baskets").select(
        "family", *_PARTNER_COLUMNS, "in_large"
    )


def _filter_queried_groups(members: DataFrame) -> DataFrame:
    """Keep the groups with at least one querying member, adding the number of such members as ``size``."""
    query_counts = (
        members.filter("asks").groupBy("baskets").agg(*named(size="count(*)"))
    )
    return materialize(join_skewed_dimension(members, query_counts, "baskets"))


def _prune_candidates(groups: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Keep members with baskets remaining, clearing ``asks`` where the score's upper bound is below the threshold."""
    members = groups.filter("places_left > 0").selectExpr(
        "*", "shared + weight_left AS most"
    )
    bound_aggs = named(
        least="min(least_audience)", best="max(most / sqrt(least_audience))"
    )
    with_bounds = join_skewed_dimension(
        join_skewed_dimension(
            members, members.groupBy("baskets").agg(*bound_aggs), "baskets"
        ),
        thresholds,
        "family",
    )
    return with_bounds.withColumns(
        to_column_map(
            asks="asks AND least(best, most / sqrt(greatest(least, most))) >= bar"
        )
    )


class LargeBaskets:
    """Index of large baskets, built from materialized ``visitor_id``, ``item_id`` and item ``audience`` rows."""

    def __init__(self, interactions: DataFrame, count: int, part_size: int):
        # Keep one extra neighbour because an item also matches itself.
        self._count = count + 1
        self._part_size = part_size
        signature_aggs = named(baskets=_set_digest("visitor_id"), in_baskets="count(*)")
        item_signatures = materialize(
            interactions.groupBy("item_id", "audience").agg(*signature_aggs)
        )
        family_ids = item_signatures.groupBy("baskets").agg(
            *named(family="min(item_id)", least_audience="min(audience)")
        )
        self.families = materialize(
            join_skewed_dimension(item_signatures, family_ids, "baskets").drop(
                "baskets"
            )
        )
        # Scores within this tolerance may round to the same similarity, in which case the smaller id breaks the tie.
        self._margin = literal(
            2e-9 * math.sqrt(self.families.selectExpr("max(audience)").first()[0])
        )

        representatives = self.families.filter("item_id = family")
        memberships = materialize(
            interactions.join(representatives, "item_id").select(
                "visitor_id", "family", "least_audience"
            )
        )
        baskets = memberships.groupBy("visitor_id").agg(
            *named(content=_set_digest("family"), size="count(*)")
        )
        distinct_baskets = baskets.groupBy("content", "size").agg(
            *named(visitor_id="min(visitor_id)", weight="count(*)")
        )
        weighted = join_skewed_dimension(
            memberships, distinct_baskets, "visitor_id"
        ).select(
            "family",
            "least_audience",
            "weight",
            *named(basket="struct(size, visitor_id)", places="1L"),
        )
        running_totals = with_running_totals(
            weighted, ["basket"], ["weight", "places"], ["family"], many_groups=True
        )
        remaining_cols = named(
            weight_left="total_weight - running_weight",
            places_left="total_places - running_places",
        )
        self._places = materialize(
            running_totals.select(
                "family", "least_audience", "basket", "weight", *remaining_cols
            )
        )

    def shared_by(self, pairs: DataFrame) -> DataFrame:
        """Count shared baskets (``in_large``) for distinct ``family``/``other_family`` pairs, omitting disjoint ones."""
        family_baskets = join_skewed_dimension(
            pairs, self._places.select("family", "basket", "weight"), "family"
        )
        shared_baskets = family_baskets.join(
            self._places.selectExpr("family AS other_family", "basket"),
            ["other_family", "basket"],
        )
        return shared_baskets.groupBy("family", "other_family").agg(
            *named(in_large="sum(weight)")
        )

    def shortlists(self, min_scores: DataFrame) -> DataFrame:
        """Return each ``family``'s top-k candidate neighbours with their shared basket count, ``in_large``.

        ``min_scores`` gives, for a subset of ``item_id`` values, the minimum ``appeal`` a neighbour needs. A neighbour
        below the minimum of every item in the family may be omitted or undercounted.
        """
        by_family = self.families.join(min_scores, "item_id", "left").groupBy("family")
        min_scores = by_family.agg(*named(floor="min(coalesce(appeal, 0D))"))
        items = self.families.selectExpr(
            "family AS other_family",
            "item_id AS similar_item_id",
            "audience other_audience",
        )
        top_items = self._contenders(items, "other_family", "1")

        initial_groups = self._places.selectExpr(
            "*", "array(basket) AS baskets", "weight AS shared", "true AS asks"
        )
        groups = _filter_queried_groups(initial_groups)
        neighbours = None
        total_cost = 0
        min_pair_count = math.inf
        while True:
            pair_count, expansion_rows = groups.selectExpr(
                "coalesce(sum(size), 0)", "coalesce(sum(places_left + 1), 0)"
            ).first()
            if pair_count < min_pair_count:
                cheapest_groups = groups
                min_pair_count = pair_count
            total_cost += _PAIRS_PER_MEMBER * expansion_rows
            if total_cost >= min_pair_count:
                break
            group_items = join_skewed_dimension(
                groups.selectExpr("baskets", "family AS other_family"),
                top_items,
                "other_family",
            )
            neighbours = self._best(
                neighbours,
                leader_offers(groups, self._contenders(group_items, "baskets", "1")),
            )
            groups = self._subgroups(
                _prune_candidates(groups, self._bars(neighbours, min_scores))
            )

        # A pair appears once per shared subgroup, so summing within the parent group counts all later shared baskets.
        parent_cols = named(
            parent="slice(baskets, 1, size(baskets) - 1)", before="shared - weight"
        )
        grouped_pairs = family_meetings(cheapest_groups, self._part_size).groupBy(
            "family", "other_family", *parent_cols
        )
        overlaps = grouped_pairs.agg(*named(after="sum(weight)")).selectExpr(
            "*", "before + after AS in_large"
        )
        return self._best(
            neighbours,
            join_skewed_dimension(overlaps, top_items, "other_family").select(
                "family", *_PARTNER_COLUMNS, "in_large"
            ),
        )

    def _contenders(
        self, candidates: DataFrame, group_col: str, shared: str
    ) -> DataFrame:
        """Keep the top-scoring candidates in each group, including those within the tie tolerance."""
        scored = candidates.select(
            "*", *named(appeal=f"{shared} / sqrt(other_audience)")
        )
        top_per_score = materialize(
            top_per_group(
                scored, [group_col, "appeal"], "similar_item_id", self._count
            ).drop("rank")
        )
        thresholds = (
            top_per_group(top_per_score, [group_col], "appeal DESC", self._count)
            .groupBy(group_col)
            .agg(*named(bar="min(appeal)"))
        )
        return materialize(
            join_skewed_dimension(top_per_score, thresholds, group_col)
            .filter(f"appeal >= bar - {self._margin}")
            .drop("appeal", "bar")
        )

    def _best(self, neighbours: DataFrame | None, candidates: DataFrame) -> DataFrame:
        candidates = candidates if neighbours is None else candidates.union(neighbours)
        max_overlaps = candidates.groupBy("family", *_PARTNER_COLUMNS).agg(
            *named(in_large="max(in_large)")
        )
        return self._contenders(max_overlaps, "family", "in_large")

    def _bars(self, neighbours: DataFrame, min_scores: DataFrame) -> DataFrame:
        cutoff_expr = (
            f"if(count(*) >= {self._count}, min(in_large / sqrt(other_audience)), 0D)"
        )
        cutoffs = (
            neighbours.groupBy("family")
            .agg(*named(last=cutoff_expr))
            .join(min_scores, "family")
        )
        return cutoffs.selectExpr(
            "family", f"greatest(last, floor) - {self._margin} AS bar"
        )

    def _subgroups(self, members: DataFrame) -> DataFrame:
        """Expand each member into one row per basket that sorts after its group's basket prefix."""
        member_baskets = join_skewed_dimension(
            members.select("family", "baskets", "shared", "asks"),
            self._places,
            "family",
        )
        extended_prefixes = member_baskets.filter(
            "basket > element_at(baskets, -1)"
        ).select(
            *self._places.columns,
            *named(baskets="array_append(baskets, basket)", shared="shared + weight"),
            "asks",
        )
        return _filter_queried_groups(materialize(extended_prefixes))
