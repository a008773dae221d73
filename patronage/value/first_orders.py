"""Cold-start value model for customers with a single order, who have no purchase cadence for the main model to use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronage.functions.money import to_micros, micros_to_rounded_amount
from patronage.functions.sql import literal, named
from patronage.models.boosting import BoostedTrees, Boosting
from patronage.operators.quantiles import collect_medians
from patronage.operators.reshaping import unpivot
from patronage.operators.rules import any_null
from patronage.operators.skew import join_skewed_dimension
from patronage.operators.splits import stratified_holdout
from patronage.plans import stage
from patronage.plans.execution import materialize
from patronage.plans.run import Run
from patronage.retail.cleaning import HOME_COUNTRY
from patronage.retail.periods import DateRange
from patronage.value import backtest, model, stages

# The catalogue has no categories, but related products share a stock code prefix.
_CATEGORY_EXPR = "left(stock_code, 2)"
_CATEGORY_SHARE_COLUMNS = [f"category_{number}_share" for number in range(1, 9)]
_ORDER_AGGREGATES = {
    "order_lines": "count(*)",
    "order_value": micros_to_rounded_amount(f"sum({to_micros('quantity * price')})"),
    "mean_quantity": "avg(quantity)",
    "order_day": "unix_date(date(min(invoice_date)))",
    "uk_customer": f"max(int(country = '{HOME_COUNTRY}'))",
}
ORDER_FEATURES = (*_ORDER_AGGREGATES, *_CATEGORY_SHARE_COLUMNS)
PREDICTION_COLUMNS = ("predicted_clv", "median_baseline")


def compute_first_order_features(lines: DataFrame) -> DataFrame:
    """Compute each customer's order date, size, value and share of lines in the most frequent categories.

    ``lines`` should be materialized.
    """
    category_counts = lines.groupBy(*named(category=_CATEGORY_EXPR)).count()
    top_categories = [
        row.category
        for row in category_counts.orderBy(desc("count"), "category").take(
            len(_CATEGORY_SHARE_COLUMNS)
        )
    ]
    share_exprs = dict.fromkeys(_CATEGORY_SHARE_COLUMNS, "0D")
    share_exprs |= {
        name: f"avg(int({_CATEGORY_EXPR} = {literal(category)}))"
        for name, category in zip(share_exprs, top_categories)
    }
    return lines.groupBy("customer_id").agg(
        *named(
            order_date="date(min(invoice_date))",
            **_ORDER_AGGREGATES,
            **share_exprs,
            categories=f"cast({literal(top_categories)} AS array<string>)",
        )
    )


@stage.table(
    "value/first_orders/training", rules={"complete": any_null(ORDER_FEATURES)}
)
def training_table(run: Run) -> DataFrame:
    """Build order features and labels for one-time buyers, holding out 20% as the 'test' split."""
    split_labels = stratified_holdout(
        stages.labels(run).filter("is_cold_start = 1"), "is_cold_start", "customer_id"
    )
    observed_purchases = stages.purchases(run).filter(
        DateRange.named("observation", run.setting).holds
    )
    lines = join_skewed_dimension(
        observed_purchases,
        stages.labels(run).filter("is_cold_start = 1"),
        "customer_id",
        "left_semi",
    )
    return compute_first_order_features(materialize(lines)).join(
        split_labels.select("customer_id", "clv_12m", "split"), "customer_id"
    )


@stage.model("value/first_orders/model", BoostedTrees)
def order_model(run: Run) -> BoostedTrees:
    """Train the boosted-tree value model on first-order features."""
    train = training_table(run).filter("split = 'train'")
    return model.fit_value_model(
        train, Boosting.configured(run.setting), ORDER_FEATURES
    )


@stage.table(
    "value/first_orders/predictions", rules={"complete": any_null(PREDICTION_COLUMNS)}
)
def predictions(run: Run) -> DataFrame:
    """Predict each one-time buyer's value, and add the median training label as a baseline."""
    orders = training_table(run)
    median = collect_medians(orders.filter("split = 'train'"), ["clv_12m"])["clv_12m"]
    scored = model.with_predicted_value(orders, order_model(run)).select(
        "*", *named(median_baseline=literal(median))
    )
    return scored.select(
        "customer_id",
        "order_date",
        "order_lines",
        "order_value",
        "clv_12m",
        "split",
        *PREDICTION_COLUMNS,
    )


@stage.report("value/reports/first_order_errors")
def errors_report(run: Run) -> DataFrame:
    """Report test errors for the model and the baseline, in currency units and on the log scale used in training."""
    test = predictions(run).filter("split = 'test'")
    forecasts = unpivot(
        test,
        ["clv_12m AS future"],
        "predictor",
        "past",
        {name: name for name in PREDICTION_COLUMNS},
    )
    log_errors = forecasts.groupBy("predictor").agg(
        *named(log_mse="avg(pow(log1p(past) - log1p(future), 2))")
    )
    return backtest.compute_forecast_errors(forecasts, ["predictor"]).join(
        log_errors, "predictor"
    )
