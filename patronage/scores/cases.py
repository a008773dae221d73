"""Build scored cases from an audit log or model predictions, and assign risk tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import case_when, named

# Exclusive lower score bound of each tier, and the retention team's action for each tier.
TIER_THRESHOLDS = {"High Risk": 0.6, "Medium-High Risk": 0.4, "Medium-Low Risk": 0.2}
TIER_ACTIONS = {
    "High Risk": "Urgent intervention",
    "Medium-High Risk": "Priority retention offer",
    "Medium-Low Risk": "Soft outreach",
    "Low Risk": "Monitor",
}


def risk_tier(score_col: str) -> str:
    """Build a SQL expression for a churn probability's risk tier. A score equal to a threshold gets the lower tier."""
    return case_when(
        {
            tier: f"{score_col} > {threshold}"
            for tier, threshold in TIER_THRESHOLDS.items()
        },
        "Low Risk",
    )


def scored_cases(audit_log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated cases that have a valid score, with ``extra_columns``. Unknown outcomes are null."""
    valid_df = audit_log_df.filter("score BETWEEN 0 AND 1")
    return valid_df.selectExpr(
        "case_id",
        "score",
        "if(churned IN (0, 1), churned, NULL) AS outcome",
        *extra_columns,
    ).distinct()


def decided_cases(audit_log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the scored cases that have a known outcome."""
    return scored_cases(audit_log_df.filter("churned IN (0, 1)"), *extra_columns)


def to_cases(
    predictions_df: DataFrame,
    key_col: str,
    score_col: str,
    outcome_col: str,
    *extra_columns: str,
) -> DataFrame:
    """Map a model's predictions to the case schema."""
    return predictions_df.select(
        *named(case_id=key_col, score=score_col, outcome=outcome_col), *extra_columns
    )
