"""Tests for the customer lifetime value (CLV) models."""

import math

import numpy as np
import pytest

from patronage.value import jobs
from patronage.value.features import VALUE_FEATURES
from patronage.value.portfolio import build_explorer_rows
from patronage.value.probabilistic import PurchaseModel, add_probabilistic_value
from tests.support import (
    run_query,
    assert_additive,
    assert_same_rows,
    auc,
    read_document,
    read_report,
)

log_gamma = np.vectorize(math.lgamma)


@pytest.fixture(scope="module")
def portfolio(spark, data_dir, output_dir):
    return jobs.clv_end_to_end(spark, data_dir, output_dir).toPandas()


@pytest.fixture(scope="module")
def predictions(spark, data_dir, output_dir, portfolio):
    return jobs.clv_train(spark, data_dir, output_dir).toPandas()


def assert_local_minimum(objective, parameters):
    for step in np.eye(len(parameters)) * 1e-4:
        assert objective(*parameters) < min(
            objective(*parameters * (1 + step)), objective(*parameters * (1 - step))
        )


def test_holdout_is_stratified_by_label_quintile(predictions):
    ordered = predictions.sort_values(["clv_12m", "customer_id"])
    quintiles = np.maximum(1, np.ceil(5 * np.arange(len(ordered)) / (len(ordered) - 1)))
    for _, splits in ordered.split.groupby(quintiles):
        assert (splits == "test").sum() == round(len(splits) / 5)


def test_model_outperforms_mean_baseline_and_reports_errors(predictions, output_dir):
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    errors = {
        row["predictor"]: row
        for row in read_report(output_dir, "value/reports/test_errors")
    }
    for predictor, metrics in errors.items():
        assert metrics["mae"] == pytest.approx(
            (test[predictor] - test.clv_12m).abs().mean()
        )
    assert errors["predicted_clv"]["mae"] < errors["mean_baseline"]["mae"]
    assert errors["predicted_clv"]["spearman"] == pytest.approx(
        test.predicted_clv.rank().corr(test.clv_12m.rank())
    )
    assert errors["predicted_clv"]["spearman"] >= 0.2
    assert list(predictions.mean_baseline.unique()) == pytest.approx(
        [train.clv_12m.mean()]
    )
    assert read_document(output_dir, "value/metadata")["test_rows"] == len(test)
    assert len(read_report(output_dir, "value/reports/test_deciles")) == 10


def test_feature_contributions_sum_to_predictions(
    spark, data_dir, output_dir, predictions
):
    contributions = jobs.clv_drivers(spark, data_dir, output_dir).toPandas()
    assert_additive(contributions, "customer_id", VALUE_FEATURES)
    assert not contributions[
        contributions.feature == "cancellation_rate"
    ].contribution.any()
    merged = contributions.merge(predictions)
    np.testing.assert_allclose(
        np.expm1(merged.model_output).clip(0), merged.predicted_clv
    )
    assert len(read_report(output_dir, "value/reports/feature_importance")) == len(
        VALUE_FEATURES
    )


def test_lapse_risk_predicts_lapses_and_decomposes_clv(spark, data_dir, output_dir):
    values = jobs.risk_adjusted_value(spark, data_dir, output_dir).toPandas()
    np.testing.assert_allclose(
        values.adjusted_value + values.value_at_risk, values.predicted_clv
    )
    test = values[values.split == "test"]
    assert auc(test.lapsed, test.lapse_risk) >= 0.58


def test_customer_cards_show_published_clv_within_prediction_interval(
    spark, data_dir, output_dir, portfolio
):
    cards = jobs.clv_customer_cards(spark, data_dir, output_dir).toPandas()
    ok_cards = cards[cards.status == "ok"]
    assert (
        set(cards.status) == {"ok", "invalid", "not_found"}
        and cards.request_id.is_unique
    )
    assert (
        len(ok_cards.merge(portfolio))
        == len(ok_cards)
        == cards.customer_id.isin(portfolio.customer_id).sum()
    )
    with_interval = ok_cards[ok_cards.value_low.notna()]
    assert (
        len(with_interval)
        and with_interval.predicted_clv.between(
            with_interval.value_low, with_interval.value_high
        ).all()
    )
    assert (ok_cards.drivers.isna() == (ok_cards.is_cold_start == 1)).all()


def test_portfolio_metrics_and_directory_pagination(
    spark, data_dir, output_dir, portfolio
):
    metrics = jobs.clv_portfolio_figures(spark, data_dir, output_dir).first()
    top_decile = portfolio.predicted_clv.nlargest(math.ceil(len(portfolio) / 10))
    assert metrics.top_tenth_share == pytest.approx(
        top_decile.sum() / portfolio.predicted_clv.sum()
    )
    page = (
        jobs.clv_directory_pages(spark, data_dir, output_dir, "Growing", 2)
        .toPandas()
        .sort_values("place")
    )
    assert (
        list(page.customer_id)
        == sorted(portfolio[portfolio.clv_segment == "Growing"].customer_id)[50:100]
    )


def test_purchase_model_minimises_penalised_negative_log_likelihood(spark, data_dir):
    fitted = jobs.clv_purchase_model(spark, data_dir).toPandas()
    x = fitted.repeat_orders
    tenure = fitted.tenure_days
    age = fitted.age_days

    def objective(r, alpha, a, b):
        def log_beta(p, q):
            return log_gamma(p) + log_gamma(q) - log_gamma(p + q)

        alive_term = log_beta(a, b + x) - (r + x) * np.log(alpha + age)
        dropout_term = log_beta(a + 1, b + x - 1) - (r + x) * np.log(alpha + tenure)
        log_likelihood = (
            np.logaddexp(alive_term, dropout_term)
            - log_beta(a, b)
            + log_gamma(r + x)
            - log_gamma(r)
            + r * np.log(alpha)
        )
        return (
            0.01 * (r**2 + (alpha / age.max()) ** 2 + a**2 + b**2)
            - log_likelihood.mean()
        )

    assert_local_minimum(objective, fitted[["r", "alpha", "a", "b"]].to_numpy()[0])
    dropout_odds = (
        fitted.a
        / (fitted.b + x - 1)
        * ((fitted.alpha + age) / (fitted.alpha + tenure)) ** (fitted.r + x)
    )
    np.testing.assert_allclose(fitted.p_alive, 1 / (1 + dropout_odds))
    assert fitted.p_alive.between(0, 1).all() and (fitted.expected_purchases >= 0).all()


def test_spend_model_minimises_penalised_negative_log_likelihood(spark, data_dir):
    fitted = jobs.clv_spend_model(spark, data_dir).toPandas()
    x = fitted.repeat_orders
    mean_order = fitted.mean_order

    def objective(p, q, v):
        log_normaliser = log_gamma(p * x + q) - log_gamma(p * x) - log_gamma(q)
        log_likelihood = (
            log_normaliser
            + q * np.log(v)
            + p * x * np.log(x * mean_order)
            - (p * x + q) * np.log(v + x * mean_order)
        )
        return 0.01 * (p**2 + q**2 + v**2) - log_likelihood.mean()

    assert_local_minimum(objective, fitted[["p", "q", "v"]].to_numpy()[0])
    population_mean = fitted.p * fitted.v / (fitted.q - 1)
    individual_weight = fitted.p * x / (fitted.p * x + fitted.q - 1)
    np.testing.assert_allclose(
        fitted.expected_order,
        individual_weight * mean_order + (1 - individual_weight) * population_mean,
    )
    merged = fitted.merge(
        jobs.clv_purchase_model(spark, data_dir).toPandas(), on="customer_id"
    )
    np.testing.assert_allclose(
        merged.predicted_clv,
        (merged.expected_order * merged.expected_purchases).clip(0),
    )


def test_p_alive_matches_hand_computed_value(spark):
    history = spark.range(1).selectExpr(
        "2 AS repeat_orders", "10 AS tenure_days", "30 AS age_days"
    )
    # The dropout odds are 2 / (3 + 2 - 1) * (40 / 20) ** (1 + 2) = 4.
    assert PurchaseModel(r=1.0, alpha=10.0, a=2.0, b=3.0).forecast(
        history
    ).first().p_alive == pytest.approx(0.2)


def test_explorer_ranks_by_predicted_value(spark):
    values_df = spark.sql(
        "VALUES (1, 1, 5D, 'Growing'), (2, 0, 9D, 'Champions'), (3, 0, 5D, 'Growing')"
    )
    scored_df = values_df.toDF(
        "customer_id", "is_cold_start", "predicted_clv", "clv_segment"
    )
    features_df = spark.sql(
        "VALUES (1, 10, 1, 1, 'a'), (2, 20, 2, 0, 'b'), (3, 30, 3, 1, 'c')"
    )
    explained_df = features_df.toDF(
        "customer_id", "recency_days", "frequency", "uk_customer", "top_driver"
    )
    assert sorted(build_explorer_rows(scored_df, explained_df).collect()) == [
        (1, 10, 1, 1, 1, 5.0, "Growing", "a", 2, 1, "Targeted promotions"),
        (2, 20, 2, 0, 0, 9.0, "Champions", "b", 1, 1, "VIP treatment"),
        (3, 30, 3, 1, 0, 5.0, "Growing", "c", 3, 2, "Targeted promotions"),
    ]


def test_explorer_includes_top_driver_and_reports_top_20_customers(
    spark, data_dir, output_dir, portfolio
):
    explorer = jobs.clv_portfolio_explorer(spark, data_dir, output_dir).toPandas()
    top_drivers = (
        jobs.clv_drivers(spark, data_dir, output_dir)
        .where("driver_rank = 1")
        .select("customer_id", "feature")
    )
    assert dict(zip(explorer.customer_id, explorer.top_driver)) == dict(
        top_drivers.collect()
    )
    top_customer_ids = portfolio.sort_values(
        ["predicted_clv", "customer_id"], ascending=[False, True]
    ).customer_id[:20]
    assert [
        row["customer_id"]
        for row in read_report(output_dir, "value/reports/top_customers")
    ] == list(top_customer_ids)


def test_first_order_model_builds_features_splits_data_and_outperforms_baseline(
    spark, data_dir, output_dir, duck
):
    actual = jobs.clv_first_order_model(spark, data_dir, output_dir).toArrow()
    first_orders_sql = """
        SELECT customer_id, min(invoice_date)::DATE AS order_date, count(*) AS order_lines,
               round(sum(line_total), 2) AS order_value, clv_12m
        FROM ${clv_clean_lines} JOIN ${clv_labels} USING (customer_id)
        WHERE period_name = 'observation' AND is_cold_start = 1 GROUP BY ALL"""
    assert_same_rows(duck, actual.select(range(5)), first_orders_sql)
    rows = actual.to_pandas()
    train = rows[rows.split == "train"]
    assert len(rows) - len(train) == round(len(rows) / 5) and set(
        rows.median_baseline
    ) == {train.clv_12m.median()}
    errors = {
        row["predictor"]: row["log_mse"]
        for row in read_report(output_dir, "value/reports/first_order_errors")
    }
    assert errors["predicted_clv"] < errors["median_baseline"]


@pytest.mark.parametrize("tenure", ["0", "if(id % 20 = 0, 30, 0)"])
def test_fit_handles_zero_tenure_customers(spark, tenure):
    histories = spark.range(2000).selectExpr(
        "id % 7 + 1 AS repeat_orders",
        f"{tenure} AS tenure_days",
        "tenure_days + id % 3 * 100 AS age_days",
        "1D AS mean_order",
    )
    fitted = add_probabilistic_value(histories, histories, "value").toPandas()
    assert np.isfinite(fitted).all(axis=None) and (
        fitted[["r", "alpha", "a", "b"]] > 0
    ).all(axis=None)


@pytest.mark.parametrize(
    "orders, tenure, age", [(1, 0, 0), (4, 100, 160), (200_000, 364, 364)]
)
def test_expected_purchases_match_monte_carlo_estimate(spark, orders, tenure, age):
    model = PurchaseModel(r=1.7, alpha=80.0, a=0.6, b=2.0)
    history = spark.createDataFrame(
        [(orders, tenure, age)], "repeat_orders bigint, tenure_days int, age_days int"
    )
    forecast = model.forecast(history).first()
    rng = np.random.default_rng(0)
    purchase_rate = rng.gamma(model.r + orders, 1 / (model.alpha + age), 10**6)
    dropout_prob = rng.beta(model.a, model.b + orders, 10**6)
    assert forecast.expected_purchases / forecast.p_alive == pytest.approx(
        np.mean(-np.expm1(-purchase_rate * dropout_prob * 365) / dropout_prob), rel=0.01
    )


def test_changing_period_config_rebuilds_dependent_stages(
    spark, data_dir, duck, tmp_path
):
    session = spark.newSession()
    jobs.clv_labels(session, data_dir, str(tmp_path))
    session.conf.set("spark.patronage.prediction.lastDay", "2010-12-31")
    december_revenue_sql = """
        SELECT sum(line_total) AS revenue FROM ${clv_clean_lines} JOIN ${clv_labels} USING (customer_id)
        WHERE strftime(invoice_date, '%Y-%m') = '2010-12'"""
    labels = jobs.clv_labels(session, data_dir, str(tmp_path)).toPandas()
    assert labels.clv_12m.sum() == pytest.approx(
        run_query(duck, december_revenue_sql).revenue[0]
    )

    session.conf.set("spark.patronage.observation.lastDay", "2010-12-01")
    with pytest.raises(ValueError, match="must follow"):
        jobs.clv_labels(session, data_dir, str(tmp_path))
