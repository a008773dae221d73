"""Test jobs on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime

import pytest

from patronage.media import jobs as media
from patronage.media.response import CHANNELS
from patronage.offers import jobs as offers
from patronage.retail import jobs as retail
from patronage.scores import jobs as scores
from patronage.send_time import jobs as send_time
from tests.support import write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    purchases = [
        (11, (1, 5, 12)),
        (11, (3, 6, 11)),
        (12, (1, 31, 23)),
        (12, (2, 1, 1)),
        (211, (2, 10, 12)),
    ]
    base_line = {
        "stock_code": "1",
        "quantity": 1,
        "price": 1.0,
        "country": "United Kingdom",
    }
    cases = [(0.9, 1), (0.6, 0), (0.6, 1), (0.3, 0), (0.1, 0), (-1.0, 1), (0.5, None)]
    base_week = {"market_id": 1, "date_week": date(2020, 1, 6), "revenue": 1000.0}
    event_counts_by_item = {1: (4, 2), 2: (4, 0), 3: (1, 1), 4: (1, 0)}
    spend_plan = {
        "tv": 500.0,
        "ooh": 200.0,
        "print": 0.0,
        "facebook": 100.0,
        "search": 100.0,
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        retail_lines=[
            {
                **base_line,
                "invoice": str(i),
                "customer_id": customer_id,
                "invoice_date": datetime(2010, *date_parts),
            }
            for i, (customer_id, date_parts) in enumerate(purchases)
        ],
        risk_log=[
            {"case_id": i, "score": score, "churned": churned}
            for i, (score, churned) in enumerate(cases)
        ]
        * 2,
        media_weeks=[
            {**base_week, **{f"{channel}_spend": 100.0 for channel in CHANNELS}}
        ],
        media_draws=[
            {
                "market_id": 1,
                "channel": channel,
                "chain_no": 0,
                "draw_no": 0,
                "alpha": 0.0,
                "lam": 1.0,
                "beta": 60.0,
            }
            for channel in CHANNELS
        ],
        scoring_requests=[
            {
                "request_id": 1,
                "request_kind": "spend",
                "market_id": 1,
                "spend": spend_plan,
            },
            {"request_id": 2, "request_kind": "customer", "typed_id": " 1"},
            {"request_id": 3, "request_kind": "customer", "typed_id": "21"},
        ],
        visitor_events=[
            {
                "event_ms": 0,
                "visitor_id": visitor_id,
                "item_id": item_id,
                "event_type": event_type,
            }
            for item_id, counts in event_counts_by_item.items()
            for event_type, count in zip(("view", "transaction"), counts)
            for visitor_id in range(count)
        ],
        item_properties=[],
        category_tree=[],
    )


def test_cohort_retention_includes_every_observed_month_index(spark, folder):
    cohort_df = retail.cohort_retention(spark, folder).selectExpr(
        "month(cohort_month)", "month_index", "retention"
    )
    assert sorted(cohort_df.collect()) == [
        (1, 0, 1),
        (1, 1, 0.5),
        (1, 2, 0.5),
        (2, 0, 1),
        (2, 1, 0),
        (2, 2, 0),
    ]


def test_reactivation_rounds_purchase_gap_down_to_whole_days(spark, folder):
    rows = sorted(retail.purchase_reactivation(spark, folder).collect())
    assert rows == [(30, 2, 1, 1, 0.5), (60, 2, 0, 0, 0), (90, 2, 0, 0, 0)]


def test_score_metrics_give_ties_half_credit(spark, folder):
    score_stats = (5.5 / 6, (1 + 2 / 3) / 2, 0.63 / 5, 2 / 3)
    threshold_stats = (2, 1, 0, 2, 2 / 3, 1, 0.8)
    assert tuple(scores.score_metrics(spark, folder).first()) == pytest.approx(
        (5, *score_stats, *threshold_stats, 2.5, 0.5)
    )


def test_threshold_sweep_selects_lowest_threshold_with_minimum_cost(spark, folder):
    best_df = scores.cost_threshold_sweep(spark, folder).filter(
        "is_best AND miss_cost = 200 AND alarm_cost = 20"
    )
    assert best_df.collect() == [(200, 20, 31, 0, 1, 20, 380, True)]


def test_spend_what_if_applies_saturation_curves(spark, folder):
    # Each channel contributes 60 * z / (z + 1), where z = spend / 100, so the baseline contribution is 30.
    result = media.media_spend_what_if(spark, folder).first()
    assert result[2:9] == pytest.approx((50, 40, 0, 30, 30, 0, 1000)) and result[
        9:
    ] == (["tv"], ["ooh"])


def test_budget_lock_offsets_spend_change_across_other_channels(spark, folder):
    plans = {
        row.changed_channel: row[2:]
        for row in media.media_budget_lock(spark, folder).collect()
    }
    assert plans["tv"] == (500, 0, 0, 0, 0) and plans["ooh"] == (75, 200, 75, 75, 75)
    assert plans["print"] == (125, 125, 0, 125, 125)


def test_optimal_budget_is_split_evenly_across_identical_channels(spark, folder):
    allocations = media.media_budget_optimum(spark, folder).collect()
    assert [row.optimal_spend for row in allocations] == pytest.approx([100] * 5)


def test_item_quadrants_assigns_quadrant_and_sales_rank(spark, folder):
    rows = sorted(
        offers.item_quadrants(spark, folder)
        .select("item_id", "quadrant", "sales_rank")
        .collect()
    )
    assert rows == [
        (1, "Stars", 1),
        (2, "Browsers' Picks", 3),
        (3, "Hidden Gems", 2),
        (4, "Dead Stock", 4),
    ]


def test_similar_items_uses_cosine_similarity_of_visitor_sets(spark, folder):
    rows = sorted(offers.similar_items(spark, folder).collect())
    assert rows == [
        (1, 1, 3, 1, pytest.approx(0.5**0.5)),
        (3, 1, 1, 1, pytest.approx(0.5**0.5)),
    ]


def test_id_search_and_lookup_match_customers_visitors_and_items(spark, folder):
    assert dict(send_time.customer_id_search(spark, folder).collect()) == {
        2: [11, 12, 211],
        3: [211],
    }
    assert dict(offers.visitor_id_search(spark, folder).collect()) == {2: [1], 3: []}
    for job, views, purchases in (
        (offers.visitor_lookup, 2, 1),
        (offers.item_lookup, 4, 2),
    ):
        result_df = job(spark, folder).select(
            "request_id", "status", "views", "purchases"
        )
        assert sorted(result_df.collect()) == [
            (2, "ok", views, purchases),
            (3, "not_found", None, None),
        ]
