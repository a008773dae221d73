"""Persisted pipeline stages for the offer jobs.

Most stages are point-in-time snapshots as of the end of ``day``. Offers are generated as of the last
day of the history window. The ranker is trained on the same stages as of 15 days earlier, with labels
from the days in between, which prevents label leakage into its training candidates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from patronage.models.boosting import Boosting
from patronage.offers import cards, catalog, evaluation, events, features, popularity
from patronage.offers.events import (
    HISTORY_DAYS,
    IS_COLD_START,
    IS_VIEW,
    OUTCOME_DAYS,
    VISITOR_ITEM_KEY,
    ShopCalendar,
)
from patronage.offers.factors import Factors
from patronage.offers.item_index import likely_best_unseen_items
from patronage.offers.ranker import (
    RANKER_FEATURES,
    Ranker,
    ShopFeatures,
    offer_lists,
    with_relevance,
)
from patronage.operators.rules import any_null, build_range_rules
from patronage.operators.skew import join_skewed_dimension
from patronage.plans import stage
from patronage.plans.run import Run

RANKER_DAY = HISTORY_DAYS - OUTCOME_DAYS
RECENT_DAYS = 90


@stage.table("offers/recent_interactions")
def recent_interactions(run: Run) -> DataFrame:
    """Build weighted interactions from the last 90 days of the event log."""
    return events.build_implicit_feedback(
        events.aggregate_pair_activity(
            events.filter_last_days(run.read("visitor_events"), RECENT_DAYS)
        )
    )


@stage.table("offers/latest_properties")
def latest_properties(run: Run) -> DataFrame:
    """Return the latest value of each item property."""
    return catalog.latest_properties(run.read("item_properties"))


@stage.table("offers/category_paths")
def category_paths(run: Run) -> DataFrame:
    """Resolve each category's path in the hierarchy."""
    return catalog.build_category_paths(
        catalog.build_category_lineages(run.read("category_tree"))
    )


@stage.table("offers/current_items")
def current_items(run: Run) -> DataFrame:
    """Compute item features over the full event log."""
    events_df = run.read("visitor_events")
    return features.describe_items(
        events_df,
        events.aggregate_pair_activity(events_df),
        run.read("item_properties"),
        category_paths(run),
    )


@stage.report("offers/current_item_metadata")
def current_item_metadata(run: Run) -> DataFrame:
    """Export the current item features as JSON."""
    return current_items(run)


@stage.json_stage("offers/calendar", ShopCalendar)
def calendar(run: Run) -> ShopCalendar:
    """Build the calendar anchored at the start of the event log's first day."""
    return ShopCalendar.of(run.read("visitor_events"))


def _read_events(run: Run, first_day: int, last_day: int) -> DataFrame:
    return run.read("visitor_events").filter(calendar(run).days(first_day, last_day))


def property_changes(run: Run, day: int) -> DataFrame:
    """Read the item property change log up to the end of ``day``."""
    return run.read("item_properties").filter(
        f"recorded_ms < {calendar(run).end_of(day)}"
    )


@stage.table("offers/day_{day}/activity")
def activity(run: Run, day: int) -> DataFrame:
    """Aggregate activity per visitor-item pair, incrementally after ``RANKER_DAY`` so events are deduplicated once."""
    if day <= RANKER_DAY:
        return events.aggregate_pair_activity(_read_events(run, 1, day))
    new_activity = events.aggregate_pair_activity(
        _read_events(run, RANKER_DAY + 1, day)
    )
    return events.merge_pair_activity(activity(run, day=RANKER_DAY), new_activity)


@stage.table("offers/day_{day}/interactions")
def feedback(run: Run, day: int) -> DataFrame:
    """Build weighted implicit feedback for active visitors."""
    return events.build_implicit_feedback(activity(run, day=day))


@stage.table("offers/day_{day}/tastes")
def tastes(run: Run, day: int) -> DataFrame:
    """Aggregate activity per visitor and category."""
    item_catalog = catalog.build_item_catalog(property_changes(run, day))
    return features.category_tastes(
        features.with_category(activity(run, day=day), item_catalog)
    )


@stage.table("offers/day_{day}/visitors")
def visitors(run: Run, day: int) -> DataFrame:
    """Compute visitor features as of ``day``."""
    return features.describe_visitors(_read_events(run, 1, day), tastes(run, day=day))


@stage.table("offers/day_{day}/items")
def items(run: Run, day: int) -> DataFrame:
    """Compute item features as of ``day``."""
    paths = category_paths(run)
    return features.describe_items(
        _read_events(run, 1, day),
        activity(run, day=day),
        property_changes(run, day),
        paths,
    )


@stage.report("offers/item_metadata")
def item_metadata(run: Run) -> DataFrame:
    """Export item features as of the end of the history window, for clients that display the offers."""
    return items(run, day=HISTORY_DAYS)


def shop_features(run: Run, day: int = HISTORY_DAYS) -> ShopFeatures:
    """Return the visitor, item and visitor-category feature tables as of ``day``."""
    return ShopFeatures(
        *run.together(*(partial(table, day=day) for table in (visitors, items, tastes)))
    )


@stage.model("offers/day_{day}/factors", Factors)
def factors(run: Run, day: int) -> Factors:
    """Fit the factor model. Downstream stages load the saved copy to avoid depending on the long training lineage."""
    return Factors.fit(feedback(run, day=day), run.setting("factors.iterations"))


def _retrieve_candidates(run: Run, day: int, recall: float | None = None) -> DataFrame:
    model = factors.saved(run, day=day)
    interactions = feedback(run, day=day)
    return likely_best_unseen_items(
        model.visitors,
        model.items,
        interactions,
        recall or run.setting("retrieval.recall"),
    )


@stage.table(
    "offers/candidates", rules={"finite_affinity": "isnan(affinity - affinity)"}
)
def candidates(run: Run) -> DataFrame:
    """Retrieve the top 50 unseen items for each active visitor."""
    return _retrieve_candidates(run, HISTORY_DAYS)


@stage.table("offers/indexed_candidates/{recall}")
def indexed_candidates(run: Run, recall: float) -> DataFrame:
    """Retrieve the top 50 unseen items for each active visitor from the item index, at the given recall."""
    return _retrieve_candidates(run, HISTORY_DAYS, recall)


@stage.table("offers/changed_interactions")
def changed_feedback(run: Run) -> DataFrame:
    """Return all interactions of visitors with new or updated feedback since the ``RANKER_DAY`` factor model fit."""
    previous, current = (feedback(run, day=day) for day in (RANKER_DAY, HISTORY_DAYS))
    changed_visitors = (
        current.join(previous, [*VISITOR_ITEM_KEY, "weight"], "left_anti")
        .select("visitor_id")
        .distinct()
    )
    return join_skewed_dimension(current, changed_visitors, "visitor_id")


@stage.table("offers/folded_visitors")
def folded_visitors(run: Run) -> DataFrame:
    """Compute factors for visitors with changed feedback by folding them into the ``RANKER_DAY`` model."""
    return factors.saved(run, day=RANKER_DAY).folded_in(changed_feedback(run))


@stage.table(
    "offers/refreshed_candidates/{recall}",
    rules={"finite_affinity": "isnan(affinity - affinity)"},
)
def refreshed_candidates(run: Run, recall: float) -> DataFrame:
    """Retrieve the top 50 unseen items for each folded-in visitor from the item index."""
    item_factors = factors.saved(run, day=RANKER_DAY).items
    return likely_best_unseen_items(
        folded_visitors(run), item_factors, changed_feedback(run), recall
    )


def build_labelled_candidates(run: Run, day: int) -> DataFrame:
    """Retrieve candidates as of ``day`` from the item index, and add their features and relevance labels."""
    retrieve = partial(
        _retrieve_candidates, day=day, recall=run.setting("retrieval.trainingRecall")
    )
    candidates_df, feature_tables = run.together(
        retrieve, partial(shop_features, day=day)
    )
    conversions = events.aggregate_pair_activity(
        _read_events(run, day + 1, day + OUTCOME_DAYS).filter(f"NOT {IS_VIEW}")
    )
    return with_relevance(feature_tables.describe(candidates_df), conversions)


@stage.table("offers/ranker_training", rules={"complete": any_null(RANKER_FEATURES)})
def ranker_training(run: Run) -> DataFrame:
    """Build the ranker's training set as of ``RANKER_DAY``, so its label window ends with the history window."""
    return build_labelled_candidates(run, RANKER_DAY)


@stage.model("offers/ranker", Ranker)
def ranker(run: Run) -> Ranker:
    """Fit the purchase ranker."""
    return Ranker.fit(ranker_training(run), Boosting.configured(run.setting))


@stage.json_stage("offers/bestsellers")
def bestsellers(run: Run) -> list[int]:
    """Return the best-selling item ids for the last 30 days of the history window."""
    return popularity.bestsellers(
        _read_events(run, HISTORY_DAYS - popularity.BESTSELLER_DAYS + 1, HISTORY_DAYS)
    )


def described_candidates(run: Run) -> DataFrame:
    """Join the ranker's features to the candidates, excluding cold-start visitors."""
    candidates_df, feature_tables = run.together(candidates, shop_features)
    return feature_tables.describe(candidates_df).filter(f"NOT ({IS_COLD_START})")


@stage.table("offers/ranked_offers", rules=build_range_rules(confidence=(0, 1)))
def ranked_offers(run: Run) -> DataFrame:
    """Select each visitor's top five candidates, with their features."""
    model, candidate_features = run.together(ranker, described_candidates)
    return model.best(candidate_features)


@stage.table("offers/recommendations")
def recommendations(run: Run) -> DataFrame:
    """Build each visitor's offer list, falling back to bestsellers."""
    return offer_lists(
        *run.together(partial(visitors, day=HISTORY_DAYS), ranked_offers, bestsellers)
    )


@stage.table("offers/visitor_cards")
def visitor_cards(run: Run) -> DataFrame:
    """Combine each visitor's recommendations with their features and weekly activity."""
    recommendations_df = recommendations(run)
    weekly_activity = cards.weekly_activity(
        _read_events(run, 1, HISTORY_DAYS), calendar(run)
    )
    return cards.visitor_cards(
        visitors(run, day=HISTORY_DAYS), weekly_activity, recommendations_df
    )


def _read_outcome_purchases(run: Run) -> DataFrame:
    return events.get_purchased_pairs(
        _read_events(run, HISTORY_DAYS + 1, HISTORY_DAYS + OUTCOME_DAYS)
    )


@stage.table(
    "offers/ranked_candidates", rules={"finite_score": "isnan(rank_score - rank_score)"}
)
def ranked_candidates(run: Run) -> DataFrame:
    """Rank all candidates, keeping their features and flagging those ``bought`` in the holdout window."""
    model, candidates_df, feature_tables = run.together(
        ranker.saved, candidates, shop_features
    )
    purchases = _read_outcome_purchases(run).selectExpr("*", "1 AS bought")
    return (
        model.with_ranks(feature_tables.describe(candidates_df))
        .join(purchases, VISITOR_ITEM_KEY, "left")
        .fillna(0, ["bought"])
    )


@stage.report("offers/reports/ranker")
def ranker_report(run: Run) -> DataFrame:
    """Compare the NDCG of the ranker and the factor model."""
    return evaluation.compare_orders(ranked_candidates(run))


@stage.table("offers/grades")
def grades(run: Run) -> DataFrame:
    """Evaluate the re-ranked list and both baselines for each visitor with a purchase in the holdout window."""
    model_lists = evaluation.competing_lists(
        recommendations(run), candidates(run), bestsellers(run)
    )
    return evaluation.grade_lists(model_lists, _read_outcome_purchases(run))


@stage.report("offers/reports/evaluation")
def evaluation_report(run: Run) -> DataFrame:
    """Report mean metrics for the three lists and for bestsellers restricted, like the offers, to unseen items."""
    unseen_baseline = evaluation.unseen_bestsellers(
        recommendations(run), feedback(run, day=HISTORY_DAYS), bestsellers(run)
    )
    metrics = grades(run).unionByName(
        evaluation.grade_lists(unseen_baseline, _read_outcome_purchases(run))
    )
    return evaluation.mean_grades(metrics, ["model_name"])
