"""Tests for candidate generation, re-ranking, offer evaluation and item similarity under data skew."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from patronage.functions.calendar import DAY_MS
from patronage.offers import jobs, large_baskets
from patronage.offers.events import merge_pair_activity, aggregate_pair_activity
from patronage.offers.similarity import find_most_similar_items
from patronage.operators.requests import answer_by_id
from patronage.operators.search import suggest_ids
from patronage.sources.tables import read_table
from tests.awkward import FIRST_DAY_MS
from tests.support import (
    run_query,
    assert_drivers_sorted,
    assert_same_rows,
    connect_duckdb,
    read_report,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def recommendations(spark, data_dir, output_dir):
    return {
        row.visitor_id: row
        for row in jobs.next_offer_end_to_end(spark, data_dir, output_dir).collect()
    }


@pytest.fixture(scope="module")
def candidates(spark, data_dir, output_dir, recommendations):
    return (
        jobs.offer_candidates(spark, data_dir, output_dir)
        .toPandas()
        .sort_values(["visitor_id", "candidate_rank"])
    )


@pytest.fixture(scope="module")
def events(duck):
    return run_query(duck, "FROM ${distinct_events}")


def get_visitor_item_pairs(rows):
    return set(zip(rows.visitor_id, rows.item_id))


@pytest.mark.parametrize("large_basket", [2, 12])
def test_similar_items_are_exact_with_large_baskets(spark, tmp_path, large_basket):
    rng = random.Random(0)
    basket_sizes = [200, 200, 150, 90, 60, *(rng.randint(1, 20) for _ in range(90))]
    rows = [
        {
            "event_ms": 0,
            "visitor_id": visitor,
            "event_type": "addtocart",
            "item_id": item,
        }
        for visitor, size in enumerate(basket_sizes)
        for item in rng.sample(range(200 if size > 20 else 70), size)
    ]
    data_dir = write_tables(tmp_path, visitor_events=rows)
    result_df = find_most_similar_items(
        read_table(spark, data_dir, "visitor_events"), large_basket=large_basket
    )
    assert_same_rows(
        connect_duckdb(data_dir), result_df.toArrow(), "FROM ${similar_items}"
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    events_df = spark.range(200_000).selectExpr(
        "1L AS visitor_id", "id AS item_id", "'transaction' AS event_type"
    )
    assert find_most_similar_items(events_df).selectExpr(
        "count(*)", "max(similar_item_id)"
    ).first() == (1_000_000, 5)


def test_many_large_baskets_avoid_pair_explosion(spark):
    events_df = spark.range(400_000).selectExpr(
        "id div 2000 AS visitor_id", "id AS item_id", "'addtocart' AS event_type"
    )
    assert find_most_similar_items(events_df).selectExpr(
        "count(*)", "max(similar_item_id % 2000)"
    ).first() == (2_000_000, 5)


def test_similar_items_are_exact_with_long_tail(spark, tmp_path):
    rng = random.Random(1)
    baskets = [rng.sample(range(3000), size) for size in (2500, 1500, *[40] * 90)]
    rows = [
        {
            "event_ms": 0,
            "visitor_id": visitor,
            "event_type": "transaction",
            "item_id": item,
        }
        for visitor, items in enumerate(baskets)
        for item in items
    ]
    data_dir = write_tables(tmp_path, visitor_events=rows)
    assert_same_rows(
        connect_duckdb(data_dir),
        jobs.similar_items(spark, data_dir).toArrow(),
        "FROM ${similar_items}",
    )


def test_popular_items_filter_by_category_stock_and_purchase_count(
    spark, data_dir, duck
):
    items = run_query(
        duck,
        "FROM ${item_features} WHERE purchases > 0 AND is_available ORDER BY purchases DESC, item_id",
    )
    category = int(items.category_id.mode()[0])
    result = (
        jobs.popular_items(spark, data_dir, category, in_stock_only=True)
        .orderBy("sales_rank")
        .collect()
    )
    assert [row.item_id for row in result] == list(
        items[items.category_id == category].item_id[:20]
    )
    threshold = int(items.purchases[2])
    assert (
        jobs.popular_items(spark, data_dir, None, True, threshold).count()
        == (items.purchases >= threshold).sum()
    )
    capped_df = jobs.popular_items(
        spark, data_dir, in_stock_only=True, max_purchases=threshold
    ).orderBy("sales_rank")
    assert [row.item_id for row in capped_df.collect()] == list(
        items[items.purchases <= threshold].item_id[:20]
    )


def test_incremental_activity_merge_matches_full_aggregation(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "visitor_events")
    earlier_df, later_df = (
        aggregate_pair_activity(
            events_df.where(f"event_ms {op} {FIRST_DAY_MS + 60 * DAY_MS}")
        )
        for op in ("<", ">=")
    )
    merged_df = merge_pair_activity(earlier_df, later_df)
    expected_df = aggregate_pair_activity(events_df)
    assert merged_df.dtypes == expected_df.dtypes and Counter(
        merged_df.collect()
    ) == Counter(expected_df.collect())
    assert merged_df.count() < earlier_df.count() + later_df.count()


def test_visitor_cards_contain_weekly_event_counts_and_offers(
    spark, data_dir, output_dir, recommendations, events
):
    history = events[events.day_no <= 120]
    weekly_counts = (
        history.groupby(["visitor_id", (history.day_no - 1) // 7])
        .size()
        .unstack(fill_value=0)
    )
    cards = jobs.visitor_cards(spark, data_dir, output_dir).collect()
    assert len(cards) == len(recommendations)
    for card in cards:
        assert card.weekly_events == list(weekly_counts.loc[card.visitor_id])
        assert card.offers == recommendations[card.visitor_id].offers


def test_variety_summary_matches_published_offers(
    spark, data_dir, output_dir, recommendations
):
    offer_counts = Counter(
        offer.item_id for row in recommendations.values() for offer in row.offers
    )
    summary_by_tag = {
        row.behaviour_tag: row
        for row in jobs.offer_variety_summary(spark, data_dir, output_dir).collect()
    }
    overall = summary_by_tag.pop("all")
    assert (
        overall.visitors
        == sum(row.visitors for row in summary_by_tag.values())
        == offer_counts.total() / 5
    )
    assert (overall.offered_items, overall.top_item_share) == (
        len(offer_counts),
        max(offer_counts.values()) / offer_counts.total(),
    )
    assert 0 < overall.discovery_share < 1 and 0 < overall.in_stock_share <= 1


def test_candidates_exclude_seen_items_and_predict_future_interactions(
    candidates, events
):
    history = events[events.day_no <= 120]
    view_stats = history.groupby("visitor_id").is_view.agg(["sum", "all"])
    assert set(candidates.visitor_id) == set(
        view_stats[(view_stats["sum"] >= 5) | ~view_stats["all"]].index
    )
    assert (
        list(candidates.candidate_rank)
        == list(range(1, 51)) * candidates.visitor_id.nunique()
    )
    assert (candidates.groupby("visitor_id").affinity.diff().dropna() <= 0).all()
    assert not get_visitor_item_pairs(candidates) & get_visitor_item_pairs(history)
    future_pairs = get_visitor_item_pairs(
        events[events.visitor_id.isin(candidates.visitor_id)]
    ) - get_visitor_item_pairs(history)
    assert (
        len(future_pairs & get_visitor_item_pairs(candidates))
        >= 2 * len(future_pairs) * 50 / history.item_id.nunique()
    )


def test_offers_are_personalised_with_bestseller_fallback_for_cold_start(
    recommendations, candidates, events
):
    event_counts = events[events.day_no <= 120].groupby("visitor_id").size()
    sales = (
        events[events.is_purchase & events.day_no.between(91, 120)]
        .groupby("item_id")
        .size()
    )
    bestsellers = list(sales.sort_values(ascending=False, kind="stable").index[:20])
    assert {key: row.cold_start for key, row in recommendations.items()} == (
        event_counts < 5
    ).to_dict()
    candidate_pairs = get_visitor_item_pairs(candidates)
    for visitor, row in recommendations.items():
        assert (row.bestsellers, len(row.offers)) == (
            (bestsellers, 0) if row.cold_start else ([], 5)
        )
        assert row.offers == sorted(
            row.offers, key=lambda offer: (-offer.confidence, offer.item_id)
        )
        assert all(
            (visitor, offer.item_id) in candidate_pairs and 0 <= offer.confidence <= 1
            for offer in row.offers
        )
    offer_lists = [
        tuple(offer.item_id for offer in row.offers)
        for row in recommendations.values()
        if row.offers
    ]
    assert len(set(offer_lists)) > len(offer_lists) / 2


def test_recall_and_ndcg_match_their_definitions(
    spark, data_dir, output_dir, recommendations, candidates, events
):
    holdout_purchases = events[
        events.is_purchase
        & events.day_no.between(121, 135)
        & events.visitor_id.isin(recommendations)
    ]
    purchased_items = holdout_purchases.groupby("visitor_id").item_id.agg(set)
    metrics = jobs.offer_evaluation(spark, data_dir, output_dir).collect()
    assert len(metrics) == 2 * len(purchased_items)
    for row in metrics:
        recommendation, relevant_items = (
            recommendations[row.visitor_id],
            purchased_items[row.visitor_id],
        )
        top_items_by_model = {
            "factors": list(
                candidates[candidates.visitor_id == row.visitor_id].item_id[:5]
            ),
            "reranked": [offer.item_id for offer in recommendation.offers],
        }
        assert row.top_items == (
            recommendation.bestsellers[:5]
            if recommendation.cold_start
            else top_items_by_model[row.model_name]
        )
        gains = [
            1 / math.log2(rank + 2)
            for rank, item in enumerate(row.top_items)
            if item in relevant_items
        ]
        assert (row.bought, row.hits, row.recall_at_5) == (
            len(relevant_items),
            len(gains),
            len(gains) / len(relevant_items),
        )
        assert row.ndcg_at_5 == pytest.approx(
            sum(gains)
            / sum(
                1 / math.log2(rank + 2) for rank in range(min(5, len(relevant_items)))
            )
        )
    assert {
        row["model_name"]
        for row in read_report(output_dir, "offers/reports/evaluation")
    } == {
        "unseen_bestsellers",
        "factors",
        "reranked",
        "bestsellers",
    }


def test_every_offer_has_type_and_explanation(
    spark, data_dir, output_dir, recommendations
):
    rows = jobs.offer_explanations(spark, data_dir, output_dir).collect()
    assert len(rows) == sum(len(row.offers) for row in recommendations.values())
    assert {row.offer_type for row in rows} == {"Discovery", "Upsell", "Other"}
    for row in rows:
        assert recommendations[row.visitor_id].offers[row.offer_rank - 1] == (
            row.item_id,
            row.confidence,
        )
        assert_drivers_sorted(row.drivers, 3)
        log_odds = row.base_value + sum(
            entry.contribution for entry in row.contributions
        )
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(row.confidence, abs=1e-9)


def test_lookups_use_only_historical_events(
    spark, data_dir, output_dir, recommendations, events
):
    history = events[events.day_no <= 120]
    results = jobs.visitor_item_lookup(spark, data_dir, output_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(
        get_visitor_item_pairs(events[events.day_no > 120])
    )
    assert {row.visitor_status for row in results} == {"ok", "cold_start", "not_found"}
    bestsellers = max(row.bestsellers for row in recommendations.values())
    event_counts = Counter(history.visitor_id)
    view_counts = Counter(history.item_id[history.is_view])
    for row in results:
        personalised_items = event_counts[row.visitor_id] >= 5 and [
            offer.item_id for offer in recommendations[row.visitor_id].offers
        ]
        assert (row.history_events, row.top_items) == (
            event_counts[row.visitor_id],
            personalised_items or bestsellers,
        )
        assert (row.item_views or 0) == view_counts[row.item_id] and (
            row.days_active is None
        ) == (not row.history_events)
    unknown_ids_df = spark.sql("SELECT -1L AS visitor_id, -1L AS item_id")
    expected = (
        -1,
        -1,
        "not_found",
        0,
        None,
        None,
        None,
        bestsellers,
        "not_found",
        *[None] * 5,
    )
    assert jobs.visitor_item_lookup(
        spark, data_dir, output_dir, unknown_ids_df
    ).collect() == [expected]


def test_profile_offers_come_from_visitors_with_same_favourite_category(
    spark, data_dir, output_dir, duck
):
    category = int(
        run_query(duck, "FROM ${favourite_categories}").favorite_category.mode()[0]
    )
    profiles_df = spark.createDataFrame(
        [(1, category, 2, 7, 0.1), (2, category, 2, 7, 1.0), (3, -1, 2, 7, 0.1)],
        "profile_id bigint, category_id bigint, purchases int, recency_days int, min_affinity double",
    )
    lenient, strict, unknown = sorted(
        jobs.offers_for_profiles(spark, data_dir, profiles_df, output_dir).collect()
    )
    assert [len(row.offers) for row in (lenient, strict, unknown)] == [5, 1, 0]
    assert strict.offers[0].affinity >= max(offer.affinity for offer in lenient.offers)
    assert lenient.discovery_share == np.mean(
        [offer.category_id != category for offer in lenient.offers]
    )
    assert len(unknown.bestsellers) == 5


def test_future_data_does_not_leak_into_offers(spark, awkward_dir, tmp_path):
    cutoff_ms = FIRST_DAY_MS + 120 * DAY_MS
    history_dir = write_tables(
        tmp_path,
        visitor_events=[
            row
            for row in read_rows(awkward_dir, "visitor_events")[::-1]
            if row["event_ms"] < cutoff_ms
        ],
        item_properties=[
            row
            for row in read_rows(awkward_dir, "item_properties")
            if row["recorded_ms"] < cutoff_ms
        ],
        category_tree=read_rows(awkward_dir, "category_tree"),
    )
    with_future, without_future = (
        sorted(jobs.next_offer_end_to_end(spark, input_dir).collect())
        for input_dir in (awkward_dir, history_dir)
    )
    assert with_future == without_future
    assert with_future[-1].visitor_id == 2**40 and with_future[-1].offers


def test_offers_fall_back_to_candidate_rank_without_purchases(
    spark, awkward_dir, tmp_path
):
    views = [
        row
        for row in read_rows(awkward_dir, "visitor_events")
        if row["event_type"] == "view"
    ]
    data_dir = write_tables(
        tmp_path / "data", visitor_events=views, item_properties=[], category_tree=[]
    )
    dirs = data_dir, f"{tmp_path}/output"
    offers_df = jobs.next_offer_end_to_end(spark, *dirs).selectExpr(
        "visitor_id", "explode(offers.item_id)"
    )
    top_candidates_df = (
        jobs.offer_candidates(spark, *dirs)
        .where("candidate_rank <= 5")
        .select("visitor_id", "item_id")
    )
    assert set(offers_df.collect()) == set(top_candidates_df.collect()) != set()


def test_large_overlapping_baskets_are_paired_by_item_group(spark, monkeypatch):
    original_pair_fn = large_baskets.family_meetings
    pair_counts = []

    def record_pair_count(*args):
        pair_counts.append(original_pair_fn(*args).count())
        return original_pair_fn(*args)

    monkeypatch.setattr(large_baskets, "family_meetings", record_pair_count)
    # 300 baskets of 1,000 items, each starting at one of ten offsets 100 apart: 300 million item pairs.
    item_expr = "100 * (id div 1000 % 10) + id % 1000 AS item_id"
    events_df = spark.range(300_000).selectExpr(
        "id div 1000 AS visitor_id", item_expr, "'addtocart' AS event_type"
    )
    result = find_most_similar_items(events_df).toPandas()
    assert (
        len(result) == 1900 * 5
        and (result.similarity == 1).all()
        and pair_counts == [10 * 10 * 10]
    )
    assert (result.item_id // 100 == result.similar_item_id // 100).all() and (
        result.similar_item_id % 100
    ).max() == 5


@pytest.mark.parametrize("shoppers", [0, 4000])
def test_randomly_overlapping_large_baskets_generate_few_pairs_and_exact_results(
    spark, tmp_path, monkeypatch, shoppers
):
    pair_counts, rng = [], random.Random(2)

    def track_pair_count(pair_fn):
        def wrapper(*args):
            pair_counts.append(pair_fn(*args).count())
            return pair_fn(*args)

        return wrapper

    for name in ("family_meetings", "leader_offers"):
        monkeypatch.setattr(
            large_baskets, name, track_pair_count(getattr(large_baskets, name))
        )
    oversized_baskets = [rng.sample(range(12_000), 1000) for _ in range(30)]
    baskets = [
        *oversized_baskets,
        oversized_baskets[0],
        *(rng.sample(range(12_000), rng.randint(1, 4)) for _ in range(shoppers)),
    ]
    rows = [
        {
            "event_ms": 0,
            "visitor_id": visitor,
            "event_type": "transaction",
            "item_id": item,
        }
        for visitor, items in enumerate(baskets)
        for item in items
    ]
    data_dir = write_tables(tmp_path, visitor_events=rows)
    assert_same_rows(
        connect_duckdb(data_dir),
        jobs.similar_items(spark, data_dir).toArrow(),
        "FROM ${similar_items}",
    )
    assert sum(pair_counts) < 30 * 1000**2 / 25


def test_similarity_ties_at_nine_decimals_are_broken_by_smallest_id(spark):
    # Item 0 shares one large-basket visitor with items 1 to 3, whose visitor counts differ by one.
    visitor_counts = {0: 250_000, 1: 250_002, 2: 250_001, 3: 250_000}
    counts_df = spark.createDataFrame(
        pa.table(
            {"item_id": list(visitor_counts), "size": list(visitor_counts.values())}
        )
    )
    exploded_df = counts_df.selectExpr(
        "item_id", "explode(sequence(0, size - 1)) AS number"
    )
    visitor_expr = "if(number = 0, 0, 4 * number + item_id) AS visitor_id"
    events_df = exploded_df.selectExpr(
        "item_id", visitor_expr, "'addtocart' AS event_type"
    )
    assert (
        find_most_similar_items(events_df, count=1, large_basket=2)
        .where("item_id = 0")
        .first()
        .similar_item_id
        == 1
    )


def test_refreshed_candidates_cover_visitors_with_new_activity_and_predict_future_interactions(
    spark, data_dir, output_dir, events
):
    def get_active_visitor_events(cutoff_day):
        past_events = events[events.day_no <= cutoff_day]
        activity_score = (
            past_events.event_type.map({"view": 1})
            .fillna(5)
            .groupby(past_events.visitor_id)
            .transform("sum")
        )
        return past_events[activity_score >= 5]

    result = jobs.refreshed_offer_candidates(spark, data_dir, output_dir).toPandas()
    fitted_items = set(get_active_visitor_events(105).item_id)
    history = get_active_visitor_events(120)
    expected_visitors = set(history[history.day_no > 105].visitor_id) & set(
        history[history.item_id.isin(fitted_items)].visitor_id
    )
    assert result.groupby("visitor_id").item_id.nunique().to_dict() == dict.fromkeys(
        expected_visitors, 50
    )
    assert set(result.item_id) <= fitted_items and not get_visitor_item_pairs(
        result
    ) & get_visitor_item_pairs(history)
    future_pairs = get_visitor_item_pairs(
        events[(events.day_no > 120) & events.visitor_id.isin(expected_visitors)]
    ) - get_visitor_item_pairs(history)
    assert len(get_visitor_item_pairs(result) & future_pairs) > 2 * len(
        future_pairs
    ) * 50 / len(fitted_items)


def test_id_lookup_and_autocomplete(spark):
    requests_df = spark.sql(
        "VALUES (1, ' 12 '), (2, '7'), (3, 'x'), (4, NULL), (5, '')"
    ).toDF("request_id", "typed_id")
    cards_df = spark.sql("VALUES (12L, 3), (112L, 4), (9121L, 5), (21L, 6)").toDF(
        "visitor_id", "views"
    )
    assert sorted(answer_by_id(requests_df, cards_df, "visitor_id").collect())[:3] == [
        (1, "ok", 12, 3),
        (2, "not_found", 7, None),
        (3, "invalid", None, None),
    ]
    suggestions_df = suggest_ids(requests_df, cards_df.select("visitor_id"), count=2)
    assert dict(suggestions_df.collect()) == {1: [12, 112], 2: [], 3: [], 4: [], 5: []}
