"""Next-offer jobs. Each reads the tables in ``data_dir`` and returns its result.

Jobs that take an ``output_dir`` persist their stages there and reuse completed ones, so jobs
that use the same directory share the trained models.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql import named
from patronage.offers import (
    backtest,
    badges,
    catalog,
    evaluation,
    events,
    features,
    personas,
    popularity,
    similarity,
    stages,
)
from patronage.offers.cards import offer_variety
from patronage.offers.events import HISTORY_DAYS, OUTCOME_DAYS, ShopCalendar
from patronage.offers.listings import (
    PURCHASE_RANGES,
    PurchaseRange,
    answer_shop_lookups,
    filter_listings,
)
from patronage.offers.popularity import BESTSELLER_DAYS
from patronage.offers.ranker import OFFER_COUNT
from patronage.operators.requests import answer_by_id
from patronage.operators.search import suggest_ids
from patronage.plans.execution import materialize, run_concurrently
from patronage.plans.run import Run
from patronage.sources.tables import read_requests, read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visitor_events")


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.build_item_catalog(read_table(spark, data_dir, "item_properties"))


def _load_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.build_category_lineages(read_table(spark, data_dir, "category_tree"))


def _load_categorised_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_category(
        events.aggregate_pair_activity(_read_events(spark, data_dir)),
        _load_catalog(spark, data_dir),
    )


def offer_interaction_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish weighted implicit feedback for the last 90 days, excluding low-activity visitors."""
    return stages.recent_interactions(Run(spark, data_dir, output_dir))


def item_latest_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest value of each item property from a change log that may span multiple files."""
    return stages.latest_properties(Run(spark, data_dir, output_dir))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each category's path to its root, flagging branches with a missing parent or a cycle."""
    return catalog.build_category_paths(_load_lineages(spark, data_dir))


def visitor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's frequency, recency and engagement features from browsing and purchase events."""
    return features.describe_visitors(
        _read_events(spark, data_dir),
        features.category_tastes(_load_categorised_activity(spark, data_dir)),
    )


def visitor_id_search(
    spark: SparkSession, data_dir: str, request_kind: str = "customer"
) -> DataFrame:
    """For each numeric search request, return the ten smallest visitor ids that contain it as a substring."""
    return suggest_ids(
        read_requests(spark, data_dir, request_kind),
        _read_events(spark, data_dir).select("visitor_id"),
    )


def visitor_lookup(
    spark: SparkSession, data_dir: str, request_kind: str = "customer"
) -> DataFrame:
    """Return the visitor features for each requested id, or the reason the lookup failed."""
    return answer_by_id(
        read_requests(spark, data_dir, request_kind),
        visitor_features(spark, data_dir),
        "visitor_id",
    )


def item_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request_kind: str = "customer",
) -> DataFrame:
    """Return the demand, category and availability for each requested item id."""
    items = stages.current_items(Run(spark, data_dir, output_dir))
    return answer_by_id(read_requests(spark, data_dir, request_kind), items, "item_id")


def visitor_item_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return the visitor's summary and offers and the item's metrics for each requested visitor-item pair.

    Results are computed from the history window. ``requests`` defaults to the pairs with events after that window.
    """
    run = Run(spark, data_dir, output_dir)
    if requests is None:
        holdout_events = _read_events(spark, data_dir).filter(
            f"event_ms >= {stages.calendar(run).end_of(HISTORY_DAYS)}"
        )
        requests = holdout_events.select(*events.VISITOR_ITEM_KEY).distinct()
    feature_tables, *offer_sources = run.together(
        stages.shop_features, stages.recommendations, stages.bestsellers
    )
    return answer_shop_lookups(
        requests, feature_tables.visitors, feature_tables.items, *offer_sources
    )


def item_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each item's demand, category and availability as a table and as JSON metadata."""
    return Run(spark, data_dir, output_dir).produce(
        stages.current_items, stages.current_item_metadata
    )


def visitor_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-level and category-level interest features for each visitor-item pair with an interaction."""
    return features.describe_pairs(
        materialize(_load_categorised_activity(spark, data_dir))
    )


def offer_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the factor model on the first 120 days, and publish 50 unseen items per active visitor."""
    return stages.candidates(Run(spark, data_dir, output_dir))


def indexed_offer_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float = 0.95,
) -> DataFrame:
    """Retrieve 50 unseen items per active visitor from an approximate index, at the target ``recall``."""
    return stages.indexed_candidates(Run(spark, data_dir, output_dir), recall=recall)


def refreshed_offer_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall: float = 0.95,
) -> DataFrame:
    """Fold new and newly active visitors into the saved factor model without refitting, and retrieve 50 items each."""
    return stages.refreshed_candidates(Run(spark, data_dir, output_dir), recall=recall)


def offer_ranker_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ranker with one candidate list per visitor, then rank all candidates and explain the top five."""
    run = Run(spark, data_dir, output_dir)
    ranked = run.produce(stages.ranked_candidates, stages.ranker_report)
    ranking_cols = ["rank_score", "offer_rank", "base_value", "contributions", "bought"]
    return (
        stages.ranker(run)
        .with_rank_reasons(ranked)
        .select(*stages.candidates(run).columns, *ranking_cols)
    )


def next_offer_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw logs to five personalised offers per visitor, or bestsellers on cold start."""
    run = Run(spark, data_dir, output_dir)
    return run.produce(
        stages.recommendations, stages.evaluation_report, stages.item_metadata
    )


def offer_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each holdout buyer's top five with and without re-ranking to measure the ranker's lift."""
    metrics = Run(spark, data_dir, output_dir).produce(
        stages.grades, stages.evaluation_report
    )
    return metrics.filter("model_name <> 'bestsellers'")


def offer_ranker_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest at four cut-off days to check whether re-ranking significantly outperforms the factor model."""
    return backtest.gains(Run(spark, data_dir, output_dir))


def offer_explanations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the offer type and feature contributions for each personalised offer."""
    run = Run(spark, data_dir, output_dir)
    items = catalog.build_item_catalog(stages.property_changes(run, HISTORY_DAYS))
    offers = badges.badge_personal_offers(
        stages.ranked_offers(run), stages.activity(run, day=HISTORY_DAYS), items
    )
    explained = stages.ranker(run).with_reasons(
        offers, stages.described_candidates(run)
    )
    offer_cols = [
        "visitor_id",
        "offer_rank",
        "item_id",
        "category_id",
        "confidence",
        "offer_type",
    ]
    return explained.select(*offer_cols, "drivers", "base_value", "contributions")


def visitor_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a summary card per visitor for the service desk: behaviour, weekly activity and current offers."""
    return stages.visitor_cards(Run(spark, data_dir, output_dir))


def offer_variety_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the item diversity, category novelty and availability of the offers."""
    run = Run(spark, data_dir, output_dir)
    return offer_variety(
        stages.ranked_offers(run), stages.visitors(run, day=HISTORY_DAYS)
    )


def offers_for_profiles(
    spark: SparkSession,
    data_dir: str,
    profiles: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend five items for each visitor profile. See ``recommend_for_profiles`` for the columns."""
    run = Run(spark, data_dir, output_dir)
    load_factors = partial(stages.factors.saved, day=HISTORY_DAYS)
    artifacts = run.together(
        stages.shop_features, load_factors, stages.ranker, stages.bestsellers
    )
    return personas.recommend_for_profiles(profiles, *artifacts)


def bestseller_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommending the same five bestsellers to everyone, the baseline for personalised offers."""
    events_df = _read_events(spark, data_dir)
    calendar = ShopCalendar.of(events_df)
    bestseller_ids = popularity.bestsellers(
        events_df.filter(
            calendar.days(HISTORY_DAYS - BESTSELLER_DAYS + 1, HISTORY_DAYS)
        ),
        OFFER_COUNT,
    )
    known_visitors = (
        events_df.filter(calendar.days(1, HISTORY_DAYS)).select("visitor_id").distinct()
    )
    purchases = events.get_purchased_pairs(
        events_df.filter(calendar.days(HISTORY_DAYS + 1, HISTORY_DAYS + OUTCOME_DAYS))
    )
    return evaluation.mean_grades(
        evaluation.grade_lists(
            known_visitors.select(
                "*", *named(top_items=popularity.item_list(bestseller_ids))
            ),
            purchases,
        )
    )


def bestseller_offer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each current bestseller as a repeat, discovery or upsell offer for each visitor."""
    events_df = _read_events(spark, data_dir)
    bestseller_ids, item_catalog = run_concurrently(
        spark,
        lambda: popularity.bestsellers(
            events.filter_last_days(events_df, BESTSELLER_DAYS)
        ),
        lambda: materialize(_load_catalog(spark, data_dir)),
    )
    return badges.badge_common_offers(
        events.aggregate_pair_activity(events_df), item_catalog, bestseller_ids
    )


def popular_items(
    spark: SparkSession,
    data_dir: str,
    category_id: int | None = None,
    in_stock_only: bool = False,
    min_purchases: int = 1,
    max_purchases: int | None = None,
) -> DataFrame:
    """List the top 20 sellers with conversion, stock and price, optionally filtered by category or availability."""
    conditions = [
        f"purchases >= {min_purchases:d}",
        *(["is_available"] if in_stock_only else []),
    ]
    if max_purchases is not None:
        conditions.append(f"purchases <= {max_purchases:d}")
    if category_id is not None:
        conditions.append(f"category_id = {category_id:d}")
    return popularity.top_sellers(
        _read_events(spark, data_dir),
        _load_catalog(spark, data_dir),
        " AND ".join(conditions),
    )


def catalog_filter_listings(
    spark: SparkSession,
    data_dir: str,
    purchase_ranges: Sequence[PurchaseRange] = PURCHASE_RANGES,
) -> DataFrame:
    """Return the item count and top 20 sellers for each category, availability and purchase-range filter."""
    property_changes = read_table(spark, data_dir, "item_properties")
    items = features.item_demand(
        events.aggregate_pair_activity(_read_events(spark, data_dir)), property_changes
    )
    return filter_listings(materialize(items), purchase_ranges)


def item_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment items into quadrants (stars, hidden gems, browsers' picks, dead stock) and rank them by sales."""
    return popularity.quadrants(_read_events(spark, data_dir))


def category_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up view, add-to-cart and purchase counts through the category hierarchy."""
    return popularity.category_totals(
        _read_events(spark, data_dir),
        _load_catalog(spark, data_dir),
        _load_lineages(spark, data_dir),
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five most similar items by add-to-cart and purchase co-occurrence."""
    return similarity.find_most_similar_items(_read_events(spark, data_dir))
