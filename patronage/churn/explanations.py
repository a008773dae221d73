"""Human-readable explanations of churn scores for retention teams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from patronage.churn.accounts import CATEGORY_LEVELS, decode_one_hot
from patronage.churn.lookup import answer_resolved_requests
from patronage.functions.sql import case_when, map_lookup, named
from patronage.models.calibration import CalibratedClassifier
from patronage.models.shapley import Explainer, feature_importance
from patronage.scores.cases import TIER_ACTIONS, risk_tier

# What a high value of each feature means.
_HIGH_VALUE_DESCRIPTIONS = {
    "senior_citizen": "Being a senior",
    "partner": "Living with a partner",
    "dependents": "Having dependents",
    "has_family": "Having a family",
    "tenure": "A long time as a customer",
    "monthly_charges": "A high monthly bill",
    "total_charges": "A high total billed so far",
    "monthly_per_tenure": "A high bill early in the relationship",
    "total_charges_gap": "Paying more now than in the past",
    "num_services": "A large bundle of services",
    "internet_dsl": "DSL internet",
    "internet_fiber": "Fibre internet",
    "is_fiber_optic": "Fibre internet",
    "internet_none": "Having no internet service",
    "contract_monthly": "A contract that can end any month",
    "is_month_to_month": "A contract that can end any month",
    "contract_one_year": "A one-year contract",
    "contract_two_year": "A two-year contract",
    "payment_bank": "Paying by automatic bank transfer",
    "payment_card": "Paying automatically by card",
    "payment_electronic": "Paying by electronic check",
    "is_electronic_check": "Paying by electronic check",
    "payment_mailed": "Paying by mailed check",
}


def describe_feature_importance(contributions: DataFrame) -> DataFrame:
    """Rank features by importance and describe each one's effect, with the direction derived from the contributions."""
    subject = f"coalesce({map_lookup('feature', _HIGH_VALUE_DESCRIPTIONS)}, concat('Having ', replace(feature, '_', ' ')))"
    effect = case_when(
        {"raises": "direction > 0", "lowers": "direction < 0"}, "does not change"
    )
    return feature_importance(contributions).select(
        "*",
        *named(
            reading=f"concat({subject}, ' ', {effect}, ' the predicted risk of leaving.')"
        ),
    )


def account_cards(
    accounts: DataFrame,
    model: CalibratedClassifier,
    explainer: Explainer,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, then each account's profile, churn probability, risk tier, action and drivers."""
    scored = explainer.with_drivers(
        model.with_probability(accounts, "churn_probability")
    )
    profile_columns = [
        "subscriber_id",
        "tenure",
        "monthly_charges",
        *named(**{column: decode_one_hot(column) for column in CATEGORY_LEVELS}),
    ]
    tier_expr = risk_tier("churn_probability")
    recommendation_columns = named(
        risk_tier=tier_expr, recommended_action=map_lookup(tier_expr, TIER_ACTIONS)
    )
    return scored.select(
        *keep, *profile_columns, "churn_probability", *recommendation_columns, "drivers"
    )


def build_risk_cards(
    requests: DataFrame,
    features: DataFrame,
    model: CalibratedClassifier,
    explainer: Explainer,
) -> DataFrame:
    """Return the lookup status and the account's risk card for each user-entered id."""
    build_cards = partial(
        account_cards, model=model, explainer=explainer, keep=["request_id", "status"]
    )
    return answer_resolved_requests(requests, features, build_cards)
