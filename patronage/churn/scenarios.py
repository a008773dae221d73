"""What-if analysis: how changes to an account affect its churn risk."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from patronage.churn.accounts import (
    ADD_ONS,
    BASE_FEATURES,
    CATEGORY_LEVELS,
    with_derived_features,
)
from patronage.churn.lookup import answer_resolved_requests
from patronage.functions.sql import array_of, to_column_map, case_when, literal, named
from patronage.models.calibration import CalibratedClassifier
from patronage.models.shapley import Explainer
from patronage.plans.execution import repartition_for_compute
from patronage.scores.cases import risk_tier
from patronage.scores.decisions import ACCOUNT_VALUE

# Standard retention offers. Each maps the offer fields it sets to SQL expressions.
STANDARD_OFFERS = {
    "one_year": {"contract": "'One year'"},
    "two_year": {"contract": "'Two year'"},
    "discount": {"monthly_charges": "greatest(monthly_charges - 30, 0D)"},
    "tech_support": {"tech_support": "1"},
    "online_security": {"online_security": "1"},
}
# One offer for each add-on and billing option available to an account.
SERVICE_OFFERS = {
    **{add_on: {add_on: "1"} for add_on in ADD_ONS},
    "paper_bill": {"paperless_billing": "0"},
    "automatic_payment": {"payment_method": "'Bank transfer (automatic)'"},
}
_RISK_CHANGE_EXPRS = {
    "probability_delta": "new_probability - old_probability",
    "old_tier": risk_tier("old_probability"),
    "new_tier": risk_tier("new_probability"),
}


def _build_offer_overrides(fields: Collection[str]) -> dict[str, str]:
    """Map each feature that an ``offer`` with these fields can change to a SQL expression for its new value."""
    overrides = {
        field: f"coalesce(offer.{field}, {field})"
        for field in fields
        if field in BASE_FEATURES
    }
    if "tenure" in fields:
        overrides["tenure"] = "if(offer.tenure >= 0, offer.tenure, tenure)"
    for column, levels in CATEGORY_LEVELS.items():
        flag_conditions = {
            name: f"offer.{name} = 1" for name in levels if name in fields
        }
        for name, level in levels.items():
            if flag_conditions:
                overrides[name] = (
                    f"coalesce(int({case_when(flag_conditions, None)} = '{name}'), {overrides.get(name, name)})"
                )
            if column in fields:
                label_match_expr = (
                    f"int(lower(offer.{column}) = {literal(level.lower())})"
                )
                overrides[name] = (
                    f"coalesce({label_match_expr}, {overrides.get(name, name)})"
                )
    return overrides


def apply_offer(accounts: DataFrame) -> DataFrame:
    """Overwrite features with the non-null fields of the ``offer`` column, and recompute the derived features.

    A field may be any encoded feature, or the label of a categorical column; other fields are ignored. A label
    (case-insensitive) or a one-hot flag set to 1 clears the other flags in its group. A negative tenure is ignored.
    """
    overrides = _build_offer_overrides(accounts.schema["offer"].dataType.names)
    return with_derived_features(accounts.withColumns(to_column_map(**overrides)))


def score_feature_changes(
    accounts: DataFrame, model: CalibratedClassifier, changes_expr: str
) -> DataFrame:
    """Apply feature changes to the accounts, and add the old and new churn probabilities and risk tiers.

    ``changes_expr`` is a SQL map from feature names to new values. Each row may set any of the encoded features;
    unknown names and derived features are ignored. An existing ``old_probability`` column is reused.
    """
    if "old_probability" not in accounts.columns:
        accounts = model.with_probability(accounts, "old_probability")
    offer_fields_sql = ", ".join(
        f"({changes_expr})['{name}'] AS {name}" for name in BASE_FEATURES
    )
    updated = apply_offer(
        accounts.withColumns(to_column_map(offer=f"struct({offer_fields_sql})"))
    )
    return (
        model.with_probability(updated, "new_probability")
        .select("*", *named(**_RISK_CHANGE_EXPRS))
        .drop("offer")
    )


def compute_feature_sensitivity(
    features: DataFrame, model: CalibratedClassifier
) -> DataFrame:
    """Perturb one encoded feature at a time and return the change in risk per account and feature.

    Flags are flipped, tenure is increased by 12 months, and charges are reduced by 30. One-hot flags are only
    changed from 0 to 1, since clearing one would leave the replacement category undefined.
    """
    perturbations = {name: f"1 - {name}" for name in BASE_FEATURES}
    perturbations |= {
        name: f"nullif(1, {name})"
        for levels in CATEGORY_LEVELS.values()
        for name in levels
    }
    perturbations |= {
        name: f"greatest({name} - 30, 0)"
        for name in ("monthly_charges", "total_charges")
    }
    perturbations["tenure"] = "least(tenure + 12, 72)"
    scenarios_expr = array_of(
        f"struct('{name}' AS feature, double({name}) AS old_value, double({expr}) AS new_value)"
        for name, expr in perturbations.items()
    )
    baseline_scored = model.with_probability(
        repartition_for_compute(features, "subscriber_id"), "old_probability"
    )
    scenarios = baseline_scored.selectExpr("*", f"inline({scenarios_expr})").filter(
        "new_value IS NOT NULL"
    )
    return score_feature_changes(scenarios, model, "map(feature, new_value)").select(
        "subscriber_id",
        "feature",
        "old_value",
        "new_value",
        *named(
            new_num_services="int(num_services)",
            new_has_family="has_family",
            new_total_charges_gap="total_charges_gap",
        ),
        "old_probability",
        "new_probability",
        *_RISK_CHANGE_EXPRS,
    )


def answer_what_if(
    requests: DataFrame,
    default_features: Mapping[str, float],
    model: CalibratedClassifier,
    explainer: Explainer,
) -> DataFrame:
    """Apply each request's changes to ``default_features``, then score and explain the resulting account."""
    accounts = requests.select(
        "request_id",
        "offer",
        *named(
            **{feature: literal(default_features[feature]) for feature in BASE_FEATURES}
        ),
    )
    scored = explainer.with_drivers(
        model.with_probability(apply_offer(accounts), "churn_probability")
    )
    output_columns = (
        "tenure",
        "monthly_charges",
        "monthly_per_tenure",
        "total_charges_gap",
        "is_month_to_month",
        "churn_probability",
    )
    return scored.select(
        "request_id",
        *output_columns,
        *named(risk_tier=risk_tier("churn_probability")),
        "drivers",
    )


def score_offer_requests(
    requests: DataFrame, features: DataFrame, model: CalibratedClassifier
) -> DataFrame:
    """Score each requested account before and after the proposed change."""

    def score_before_and_after(accounts: DataFrame) -> DataFrame:
        baseline_scored = model.with_probability(accounts, "old_probability")
        return model.with_probability(
            apply_offer(baseline_scored), "new_probability"
        ).select(
            "request_id",
            "status",
            "subscriber_id",
            *named(
                new_monthly_charges="monthly_charges", new_num_services="num_services"
            ),
            "old_probability",
            "new_probability",
            *named(**_RISK_CHANGE_EXPRS),
        )

    return answer_resolved_requests(
        requests.select("request_id", "typed_id", "offer"),
        features,
        score_before_and_after,
    )


def rank_offers(
    features: DataFrame,
    model: CalibratedClassifier,
    offers: Mapping[str, Mapping[str, str]] = STANDARD_OFFERS,
) -> DataFrame:
    """Score every offer for every account, and rank each account's offers by expected revenue saved."""
    offer_fields = sorted({field for offer in offers.values() for field in offer})

    def build_offer_struct(name: str) -> str:
        fields_sql = ", ".join(
            f"{offers[name].get(field, 'NULL')} AS {field}" for field in offer_fields
        )
        return f"struct({literal(name)} AS offer_name, struct({fields_sql}) AS offer)"

    baseline_scored = model.with_probability(
        repartition_for_compute(features, "subscriber_id"), "old_probability"
    )
    change_condition = " OR ".join(
        f"{feature} <> {expr}"
        for feature, expr in _build_offer_overrides(offer_fields).items()
    )
    account_offers = baseline_scored.selectExpr(
        "*", f"inline({array_of(map(build_offer_struct, offers))})"
    ).select("*", *named(changes_account=change_condition))
    scored_offers = model.with_probability(
        apply_offer(account_offers), "new_probability"
    ).selectExpr(
        "subscriber_id",
        "offer_name",
        "changes_account",
        "old_probability",
        "new_probability",
        f"{ACCOUNT_VALUE} * (old_probability - new_probability) AS revenue_saved",
    )
    return scored_offers.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY subscriber_id ORDER BY revenue_saved DESC, offer_name) AS offer_rank",
    )
