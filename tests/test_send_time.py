"""Tests for the email open-probability model and its downstream jobs."""

from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from patronage.functions.calendar import DAY_NAMES
from patronage.operators.rules import DataCheckError
from patronage.plans.run import Run
from patronage.send_time import jobs, scenarios, stages
from patronage.send_time.profiles import PROFILE_FEATURES
from patronage.sources.tables import read_table
from tests.support import (
    run_query,
    assert_drivers_sorted,
    auc,
    connect_duckdb,
    read_report,
    read_rows,
    read_stage,
    get_stage_path,
    write_tables,
)


@pytest.fixture(scope="module")
def advice(spark, data_dir, output_dir):
    return {
        row.customer_id: row
        for row in jobs.send_time_end_to_end(spark, data_dir, output_dir).collect()
    }


@pytest.fixture(scope="module")
def scored_events(spark, data_dir, output_dir, advice):
    run = Run(spark, data_dir, output_dir)
    events = (
        stages.open_model(run).with_probability(stages.training_events(run)).toPandas()
    )
    return events.sort_values(["probability", "campaign_id"], ascending=[False, True])


def assert_top_three_slots(row):
    heatmap = np.array(row.heatmap)
    assert heatmap.shape == (7, 24) and 0 <= heatmap.min() and heatmap.max() <= 1
    top_indices = np.argsort(-heatmap.ravel(), kind="stable")[:3]
    assert [
        (slot.send_dow, slot.send_hour, slot.probability) for slot in row.top_slots
    ] == [(*divmod(index, 24), heatmap.flat[index]) for index in top_indices]


def test_recommends_top_heatmap_slots_for_every_customer(advice, duck):
    customers = run_query(
        duck, "FROM ${rfm_segments} NATURAL JOIN ${send_time_profiles}"
    )
    assert set(advice) == set(customers.customer_id)
    near_modal_hour = []
    for customer in customers.itertuples():
        row = advice[customer.customer_id]
        top_slot = row.top_slots[0]
        assert_top_three_slots(row)
        assert (row.rfm_segment, row.enough_history) == (
            customer.rfm_segment,
            customer.frequency >= 5,
        )
        assert (top_slot.day_name, top_slot.confidence_pct) == (
            DAY_NAMES[top_slot.send_dow],
            round(100 * top_slot.probability),
        )
        near_modal_hour.append(
            (top_slot.send_hour - customer.modal_purchase_hour + 3) % 24 <= 6
        )
    assert np.mean(near_modal_hour) >= 0.6


def test_heatmaps_match_scores_of_logged_sends(advice, scored_events):
    cells = [
        advice[send.customer_id].heatmap[send.send_dow][send.send_hour]
        for send in scored_events.itertuples()
    ]
    assert cells == list(scored_events.probability)


def test_model_outperforms_baseline_on_test_split_and_reports_metrics(
    spark, data_dir, output_dir
):
    scores = jobs.send_time_train(spark, data_dir, output_dir).toPandas()
    validation = scores[scores.split == "validation"]
    test = scores[scores.split == "test"]
    assert validation.probability.mean() == pytest.approx(validation.opened.mean())
    assert auc(test.opened, test.probability) >= max(
        0.57, auc(test.opened, test.baseline_score)
    )
    reported_auc = {
        row["model_name"]: row["auc"]
        for row in read_report(output_dir, "send_time/reports/model_comparison")
    }
    assert reported_auc["main"] == pytest.approx(auc(test.opened, test.probability))
    assert reported_auc["random"] == pytest.approx(0.5, abs=0.05)
    assert len(read_report(output_dir, "send_time/reports/roc_points")) == 11


def test_training_fails_when_validation_split_is_empty(spark, awkward_dir, tmp_path):
    early_sends = [
        send
        for send in read_rows(awkward_dir, "campaign_sends")
        if send["send_datetime"] < datetime(2011, 1, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        campaign_sends=early_sends,
        retail_lines=read_rows(awkward_dir, "retail_lines"),
    )
    with pytest.raises(DataCheckError, match="validation"):
        jobs.send_time_train(spark, data_dir)


def test_every_send_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    valid = jobs.campaign_sends_load(spark, awkward_dir, str(tmp_path)).toPandas()
    quarantined = read_stage(tmp_path, "send_time/quarantined_sends")
    all_sends = run_query(
        connect_duckdb(awkward_dir), "SELECT DISTINCT campaign_id FROM campaign_sends"
    )
    assert sorted([*valid.campaign_id, *quarantined.campaign_id]) == sorted(
        all_sends.campaign_id
    )
    assert quarantined.broken_rules.map(len).min() >= 1


def test_clean_lines_csv_is_sorted(advice, output_dir):
    part_files = sorted(
        get_stage_path(output_dir, "send_time/clean_lines_csv").glob("part-*")
    )
    lines = pd.concat(
        pd.read_csv(path, dtype={"invoice": str, "stock_code": str})
        for path in part_files
    )
    assert set(lines.customer_id) == set(advice)
    assert lines.set_index(
        ["customer_id", "invoice_date", "invoice", "stock_code"]
    ).index.is_monotonic_increasing


def test_hit_rate_compares_best_observed_slot_with_recommendations(
    spark, data_dir, output_dir, advice, scored_events
):
    test = (
        scored_events[scored_events.split == "test"]
        .groupby("customer_id")
        .filter(lambda sends: len(sends) >= 3)
    )
    ground_truth = (
        test.groupby(["customer_id", "send_hour", "send_dow"])
        .opened.mean()
        .groupby("customer_id")
        .idxmax()
    )
    hits = jobs.send_time_hit_rate(spark, data_dir, output_dir).collect()
    assert {(row.customer_id, row.truth_hour, row.truth_dow) for row in hits} == set(
        ground_truth
    )
    for row in hits:
        assert row.hit == (
            (row.truth_dow, row.truth_hour)
            in [slot[:2] for slot in advice[row.customer_id].top_slots]
        )
    hit_rates = {
        row["rfm_segment"]: row["hit_rate"]
        for row in read_report(output_dir, "send_time/reports/hit_rates")
    }
    assert hit_rates["all"] == pytest.approx(np.mean([row.hit for row in hits]))


def test_precision_and_recall_at_k_match_score_ranking(
    spark, data_dir, output_dir, scored_events
):
    sends_by_customer = dict(list(scored_events.groupby("customer_id")))
    rows = jobs.send_time_ranking_quality(spark, data_dir, output_dir).collect()
    assert len(rows) == 2 * len(sends_by_customer)
    for row in rows:
        sends = sends_by_customer[row.customer_id]
        assert row.top_campaigns == list(sends.campaign_id[: row.k])
        assert row.precision_at_k == sends.opened[: row.k].mean()
        assert row.recall_at_k == (
            sends.opened[: row.k].sum() / sends.opened.sum()
            if sends.opened.any()
            else None
        )


def test_policy_comparison_matches_offline_replay(
    spark, data_dir, output_dir, advice, scored_events
):
    actual = jobs.send_policy_comparison(spark, data_dir, output_dir).first()
    events = scored_events.assign(
        segment=[
            advice[customer_id].rfm_segment for customer_id in scored_events.customer_id
        ]
    )
    slot_stats = events.groupby(["segment", "send_dow", "send_hour"]).opened.agg(
        ["mean", "sum", "count"]
    )
    best_slots = slot_stats.loc[slot_stats["mean"].groupby("segment").idxmax()]
    fixed_sends = events.query("send_dow == 1 and send_hour == 10")
    personal_sends = events.groupby("customer_id").head(1)
    assert (actual.fixed_sends, actual.segment_sends, actual.personal_sends) == (
        len(fixed_sends),
        best_slots["count"].sum(),
        len(personal_sends),
    )
    assert actual.segment_rate == pytest.approx(
        best_slots["sum"].sum() / best_slots["count"].sum()
    )
    assert actual.personal_uplift == pytest.approx(
        personal_sends.opened.mean() - fixed_sends.opened.mean()
    )


def test_what_if_scores_only_valid_requests(spark, data_dir, output_dir, duck):
    validity_sql = """
        SELECT request_id, coalesce(shopper.recency_days BETWEEN 0 AND 3650 AND shopper.frequency BETWEEN 1 AND 500
               AND shopper.modal_hour BETWEEN 0 AND 23 AND shopper.purchase_hour_entropy BETWEEN 0 AND 1, false)
        FROM scoring_requests WHERE request_kind = 'send_time'"""
    responses = jobs.send_time_what_if(spark, data_dir, output_dir).collect()
    assert sorted((row.request_id, row.status == "ok") for row in responses) == sorted(
        duck.sql(validity_sql).fetchall()
    )
    for row in responses:
        if row.status == "ok":
            assert_top_three_slots(row)
            assert_drivers_sorted(row.drivers)
        else:
            assert row[2:] == (None, None, None)


def test_drivers_are_computed_for_top_recommended_slot(
    spark, data_dir, output_dir, advice
):
    rows = jobs.send_time_drivers(spark, data_dir, output_dir).collect()
    assert {row.customer_id: (row.send_dow, row.send_hour) for row in rows} == {
        customer_id: row.top_slots[0][:2] for customer_id, row in advice.items()
    }
    for row in rows:
        assert_drivers_sorted(row.drivers)


def test_sensitivity_baseline_is_median_of_established_customers(
    spark, data_dir, output_dir, duck
):
    established = run_query(duck, "FROM ${send_time_profiles} WHERE frequency >= 5")
    grid = jobs.send_time_sensitivity(spark, data_dir, output_dir).toPandas()
    assert (
        len(grid) == 25
        and grid.mean_probability.between(0, grid.best_probability).all()
    )
    assert set(grid.base_frequency) == {int(established.frequency.median())}
    assert set(grid.base_modal_hour) == {int(established.modal_purchase_hour.median())}


def make_stub_model(probability_expr):
    """Return a stub of the open-probability model and its explainer, so expected values can be computed by hand."""
    return SimpleNamespace(
        with_probability=lambda slots: slots.selectExpr(
            "*", f"double({probability_expr}) AS probability"
        ),
        with_drivers=lambda slots: slots.selectExpr("*", "NULL AS drivers"),
    )


def test_what_if_passes_requested_profile_to_model(spark, tmp_path):
    shopper = {
        "recency_days": 30.0,
        "frequency": 4,
        "modal_hour": 15,
        "purchase_hour_entropy": 0.5,
    }
    input_dir = write_tables(
        tmp_path, scoring_requests=[{"request_id": 1, "shopper": shopper}]
    )
    model = make_stub_model(
        "(recency_days + frequency + purchase_hour_entropy) / 100 - hour_delta_from_modal / 50"
    )
    requests = read_table(spark, input_dir, "scoring_requests")
    medians = dict.fromkeys(PROFILE_FEATURES, 1.0)
    response = scenarios.answer_what_if(requests, medians, model, model).first()
    assert response.top_slots == [(day, 15, pytest.approx(0.345)) for day in range(3)]
    assert response.heatmap[6][12] == pytest.approx(0.285)


def test_sensitivity_passes_each_recency_and_entropy_to_model(spark):
    model = make_stub_model(
        "(recency_days / 1000 + purchase_hour_entropy / 10) * int(send_hour < 6)"
    )
    grid = scenarios.compute_sensitivity(
        spark, dict.fromkeys(PROFILE_FEATURES, 1.0), model
    )
    cell = grid.where("recency_days = 120 AND entropy_pct = 70").first()
    assert (cell.best_probability, cell.mean_probability) == pytest.approx(
        (0.19, 0.19 / 4)
    )


def test_drift_alert_fires_only_after_late_arriving_data_shifts_open_times(
    spark, tmp_path
):
    def make_sends(month, days, open_hour):
        return [
            {
                **{
                    "campaign_id": f"{customer_id} {month} {day} {hour}",
                    "customer_id": customer_id,
                    "channel": "email",
                },
                **{
                    "send_datetime": datetime(2010, month, day, hour),
                    "send_hour": hour,
                    "send_dow": 0,
                },
                **{"opened": int(hour == open_hour), "clicked": 0, "purchased": 0},
            }
            for customer_id in range(1, 31)
            for day in days
            for hour in (6, 18)
        ]

    def run_drift_alert(input_name, sends, output_name):
        line = {
            "invoice": "1",
            "stock_code": "1",
            "quantity": 1,
            "price": 1.0,
            "country": "United Kingdom",
        }
        lines = [
            {**line, "customer_id": n, "invoice_date": datetime(2010, 1, 1, 12)}
            for n in range(1, 31)
        ]
        input_dir = write_tables(
            tmp_path / input_name, retail_lines=lines, campaign_sends=sends
        )
        alerts_df = jobs.slot_drift_alert(
            session, input_dir, f"{tmp_path}/{output_name}"
        )
        return [
            (row.version_month.month, row.changed_customers, row.alert)
            for row in sorted(alerts_df.collect())
        ]

    session = spark.newSession()
    session.conf.set("spark.patronage.boosting.trees", "1")
    # Synthetic send log: every customer opens in the evening, until late-arriving May data shifts opens to the morning.
    stable_sends = [
        send for month in range(1, 6) for send in make_sends(month, [1], open_hour=18)
    ]
    assert run_drift_alert("early", stable_sends, "kept") == [
        (4, 0, None),
        (5, 0, False),
    ]
    all_sends = stable_sends + make_sends(5, range(2, 12), open_hour=6)
    assert run_drift_alert("late", all_sends, "kept") == [(4, 0, None), (5, 30, True)]
    versions = [
        get_stage_path(
            tmp_path / "kept", f"send_time/versions/2010-0{month}/model"
        ).name
        for month in (4, 5)
    ]
    assert versions == ["v1", "v2"]


def test_customer_directory_returns_single_requested_page(spark, data_dir):
    page = jobs.customer_directory_pages(spark, data_dir, "Loyal", 2)
    assert sorted(row.place for row in page.collect()) == list(range(1, 51))


def test_calibration_is_measured_on_test_split(
    spark, data_dir, output_dir, scored_events
):
    test = scored_events[scored_events.split == "test"]
    bins = test.groupby(np.searchsorted(np.arange(1, 10) / 10, test.probability))
    expected_ece = (bins.probability.sum() - bins.opened.sum()).abs().sum() / len(test)
    actual = (
        jobs.send_time_calibration(spark, data_dir, output_dir)
        .where("binning = 'uniform'")
        .toPandas()
    )
    assert list(actual.sort_values("bin_no").sends) == list(bins.size())
    np.testing.assert_allclose(actual.ece, expected_ece)


def test_distance_from_modal_hour_lowers_score(spark, data_dir, output_dir, advice):
    ranking = (
        jobs.send_time_feature_importance(spark, data_dir, output_dir)
        .toPandas()
        .set_index("feature")
    )
    assert (
        ranking.sort_values("importance_rank").importance.is_monotonic_decreasing
        and len(ranking) == 20
    )
    assert (
        ranking.direction["hour_delta_from_modal"] < 0
        and ranking.importance_rank["hour_delta_from_modal"] <= 3
    )
    assert ranking.importance["country_uk"] == 0
