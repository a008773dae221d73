"""Exploratory analysis of subscriber churn."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.churn.accounts import (
    NUMERIC_COLUMNS,
    CHURN_FEATURES,
    CONTRACT_TERM,
    CATEGORY_LEVELS,
    SERVICES,
    TENURE_BANDS,
    TENURE_STAGES,
    is_yes,
)
from patronage.functions.sql import case_when, named
from patronage.functions.statistics import pearson
from patronage.operators.quantiles import compute_grouped_percentiles
from patronage.operators.reshaping import fill_missing_labels, unpivot

_CHURNED = f"{is_yes('churn')} AS churned"
_SERVICE_COUNT = " + ".join(map(is_yes, SERVICES))


def churn_by_slice(subscribers: DataFrame) -> DataFrame:
    """Compute the account count and churn rate for every slice of eight dimensions in a single scan."""
    dimensions = {
        "all": "'all'",
        **{column: f"coalesce({column}, 'Unknown')" for column in CATEGORY_LEVELS},
        "senior_citizen": "string(senior_citizen)",
        "tenure_band": case_when(TENURE_BANDS, "Unknown"),
        "tenure_stage": case_when(TENURE_STAGES, "Unknown"),
        "num_services": f"string({_SERVICE_COUNT})",
    }
    return (
        unpivot(subscribers, [_CHURNED], "dimension", "slice", dimensions)
        .groupBy("dimension", "slice")
        .agg(
            *named(
                accounts="count(*)", churned="sum(churned)", churn_rate="avg(churned)"
            )
        )
        .withColumn("everyone", subscribers.selectExpr("count(*)").scalar())
        .selectExpr("* EXCEPT (everyone)", "accounts / everyone AS account_share")
    )


def churn_by_contract_and_internet(accounts: DataFrame) -> DataFrame:
    """Pivot the churn rate, rounded to four decimals, with one row per contract and one column per internet service."""
    service_conditions = {
        "dsl": "internet_service = 'DSL'",
        "fiber_optic": "internet_service = 'Fiber optic'",
        "no_internet": "internet_service NOT IN ('DSL', 'Fiber optic')",
    }
    rate_exprs = {
        name: f"round(avg(if({condition}, {is_yes('churn')}, NULL)), 4)"
        for name, condition in service_conditions.items()
    }
    pivoted = accounts.groupBy(*named(contract=CONTRACT_TERM)).agg(*named(**rate_exprs))
    return fill_missing_labels(
        pivoted,
        ["contract"],
        [(term,) for term in CATEGORY_LEVELS["contract"].values()],
        [],
    )


def summarize_numerics_by_churn(accounts: DataFrame) -> DataFrame:
    """Compute summary statistics of tenure, charges and service count for churned and retained accounts."""
    measures = [*NUMERIC_COLUMNS, "num_services"]
    numeric_df = accounts.selectExpr(
        _CHURNED, *NUMERIC_COLUMNS, f"{_SERVICE_COUNT} AS num_services"
    )
    unpivoted = unpivot(
        numeric_df,
        ["churned"],
        "measure",
        "value",
        {measure: f"double({measure})" for measure in measures},
    )
    stats = unpivoted.groupBy("measure", "churned").agg(
        *named(
            accounts="count(*)",
            mean_value="avg(value)",
            std_value="stddev_samp(value)",
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    correlations = unpivoted.groupBy("measure").agg(
        *named(churn_correlation=pearson("value", "churned"))
    )
    return (
        stats.join(
            compute_grouped_percentiles(numeric_df, ["churned"], measures, [50]),
            ["measure", "churned"],
        )
        .join(correlations, "measure")
        .selectExpr(
            *stats.columns[:4],
            "percentiles[0] AS median_value",
            *stats.columns[4:],
            "churn_correlation",
        )
    )


def correlations_with_churn(features: DataFrame) -> DataFrame:
    """Compute each feature's mean for churned and retained accounts, and its Pearson correlation with churn."""
    unpivoted = unpivot(
        features,
        ["churn"],
        "feature",
        "value",
        {feature: f"double({feature})" for feature in CHURN_FEATURES},
    )
    return unpivoted.groupBy("feature").agg(
        *named(
            churned_mean="avg(if(churn = 1, value, NULL))",
            retained_mean="avg(if(churn = 0, value, NULL))",
            correlation=pearson("value", "churn"),
        )
    )
