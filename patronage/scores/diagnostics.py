"""Account profiling and error analysis for churn scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.churn.accounts import CONTRACT_TERM, TENURE_BANDS
from patronage.functions.sql import array_of, flag, literal, map_lookup, named
from patronage.functions.statistics import count_edges_below
from patronage.operators.quantiles import (
    collect_percentiles,
    compute_grouped_percentiles,
)
from patronage.operators.reshaping import fill_missing_labels, unpivot
from patronage.scores.cases import TIER_ACTIONS, risk_tier
from patronage.scores.metrics import compute_auc_by_group

# Columns used to slice cases, and the full set of account attributes for a case.
SLICE_DIMENSIONS = ("contract", "internet_service", "senior_citizen")
CASE_ATTRIBUTES = (*SLICE_DIMENSIONS, "payment_method", "tenure", "monthly_charges")

CASE_GROUP_CONDITIONS = {
    "missed": "outcome = 1 AND score < 0.3",
    "false_alarm": "outcome = 0 AND score > 0.7",
    "churned": "outcome = 1",
    "retained": "outcome = 0",
    "all": "true",
}


def summarize_risk_tiers(cases_df: DataFrame) -> DataFrame:
    """Compute the case count, means, monthly charges at risk and mean score per contract term for all four tiers."""
    metric_exprs = {
        "cases": "count(*)",
        "mean_score": "avg(score)",
        "mean_tenure": "avg(tenure)",
        "mean_monthly_charges": "avg(monthly_charges)",
        "charges_at_risk": "sum(monthly_charges)",
    }
    contract_terms = {
        "monthly_score": "Month-to-month",
        "one_year_score": "One year",
        "two_year_score": "Two year",
    }
    contract_score_exprs = {
        name: f"avg(if({CONTRACT_TERM} = '{term}', score, NULL))"
        for name, term in contract_terms.items()
    }
    tiers_df = cases_df.groupBy(*named(risk_tier=risk_tier("score"))).agg(
        *named(**metric_exprs, **contract_score_exprs)
    )
    return fill_missing_labels(
        tiers_df, ["risk_tier"], [(tier,) for tier in TIER_ACTIONS], list(metric_exprs)
    )


def select_representative_cases(cases_df: DataFrame) -> DataFrame:
    """Select the cases closest to the 95th, middle and 5th score percentiles. The input should be materialized."""
    p5, p45, p55, p95 = (
        value or 0.0
        for value in collect_percentiles(cases_df, ["score"], [5, 45, 55, 95])["score"]
    )
    band_conditions = {
        "high": f"score >= {literal(p95)}",
        "medium": f"score BETWEEN {literal(p45)} AND {literal(p55)}",
        "low": f"score <= {literal(p5)}",
    }
    target_expr = map_lookup(
        "band", {"high": p95, "medium": (p45 + p55) / 2, "low": p5}
    )
    return (
        unpivot(cases_df, ["case_id", "score"], "band", "is_member", band_conditions)
        .filter("is_member")
        .groupBy("band")
        .agg(
            *named(
                band_cases="count(*)",
                nearest=f"min(struct(round(abs(score - {target_expr}), 9), case_id, score))",
            )
        )
        .selectExpr(
            "band",
            "band_cases",
            f"{target_expr} AS target",
            "nearest.case_id",
            "nearest.score",
        )
    )


def slice_quality(
    cases_df: DataFrame, dimensions: Sequence[str], min_cases: int = 20
) -> DataFrame:
    """Compute churn rate, mean score and AUC for each dimension value with at least ``min_cases`` cases."""
    slice_exprs = {
        dimension: f"coalesce(string({dimension}), 'Unknown')"
        for dimension in dimensions
    }
    sliced_df = unpivot(
        cases_df, ["score", "outcome"], "dimension", "slice", slice_exprs
    )
    metrics_df = compute_auc_by_group(
        sliced_df, ["dimension", "slice"], many_groups=True
    )
    return metrics_df.filter(f"cases >= {min_cases}").withColumnRenamed(
        "outcome_rate", "churn_rate"
    )


def failure_profiles(cases_df: DataFrame) -> DataFrame:
    """Profile false negatives and false positives alongside each class and all cases. Scans ``cases_df`` twice."""
    group_members_df = unpivot(
        cases_df, cases_df.columns, "case_group", "is_member", CASE_GROUP_CONDITIONS
    ).filter("is_member")
    share_conditions = {
        "monthly_share": "contract = 'Month-to-month'",
        "fiber_share": "internet_service = 'Fiber optic'",
        "electronic_share": "payment_method = 'Electronic check'",
        "senior_share": "senior_citizen = 1",
    }
    profiles_df = group_members_df.groupBy("case_group").agg(
        *named(
            cases="count(*)",
            mean_score="avg(score)",
            std_score="stddev_samp(score)",
            **{
                name: f"avg({flag(condition)})"
                for name, condition in share_conditions.items()
            },
            tenure_counts=array_of(
                f"count_if({band})" for band in TENURE_BANDS.values()
            ),
        )
    )
    median_columns = {
        "median_score": "score",
        "median_tenure": "tenure",
        "median_charges": "monthly_charges",
    }
    medians_df = (
        compute_grouped_percentiles(
            group_members_df, ["case_group"], list(median_columns.values()), [50]
        )
        .groupBy("case_group")
        .agg(
            *named(
                **{
                    name: f"max(if(measure = '{column}', percentiles[0], NULL))"
                    for name, column in median_columns.items()
                }
            )
        )
    )
    return profiles_df.join(medians_df, "case_group").select(
        "case_group",
        "cases",
        "mean_score",
        "median_score",
        "std_score",
        "median_tenure",
        "median_charges",
        *share_conditions,
        "tenure_counts",
    )


def score_histogram(cases_df: DataFrame, num_bins: int = 20) -> DataFrame:
    """Count cases per class in equal-width, right-closed score bins, with each bin's share of its class."""
    bin_index_expr = count_edges_below(
        "score", [edge / num_bins for edge in range(1, num_bins)], inclusive=False
    )
    counts_df = cases_df.groupBy(
        *named(churned="outcome", bin_no=f"{bin_index_expr} + 1")
    ).agg(*named(cases="count(*)"))
    all_bins = [
        (outcome, bin_no) for outcome in (0, 1) for bin_no in range(1, num_bins + 1)
    ]
    return fill_missing_labels(
        counts_df, ["churned", "bin_no"], all_bins, ["cases"]
    ).select(
        "*",
        *named(
            score_up_to=f"bin_no / {num_bins}",
            class_share="try_divide(cases, sum(cases) OVER (PARTITION BY churned))",
        ),
    )
