"""Validation and churn feature encoding for subscriber accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import to_column_map, case_when, flag, literal, named
from patronage.functions.text import full_match
from patronage.operators.rules import valid_rows_filter

ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
SERVICES = ("phone_service", "multiple_lines", *ADD_ONS)

# For each categorical column, maps its one-hot column names to the levels they encode.
CATEGORY_LEVELS = {
    "internet_service": {
        "internet_dsl": "DSL",
        "internet_fiber": "Fiber optic",
        "internet_none": "No",
    },
    "contract": {
        "contract_monthly": "Month-to-month",
        "contract_one_year": "One year",
        "contract_two_year": "Two year",
    },
    "payment_method": {
        "payment_bank": "Bank transfer (automatic)",
        "payment_card": "Credit card (automatic)",
        "payment_electronic": "Electronic check",
        "payment_mailed": "Mailed check",
    },
}

TENURE_BANDS = {
    f"{low}-{high}": f"tenure BETWEEN {low} AND {high}"
    for low, high in zip((0, *range(13, 72, 12)), range(12, 73, 12))
}
TENURE_STAGES = {
    "New": "tenure BETWEEN 0 AND 12",
    "Developing": "tenure BETWEEN 13 AND 36",
    "Loyal": "tenure BETWEEN 37 AND 72",
}

# Normalizes the raw contract column: anything other than a fixed term is treated as month-to-month.
CONTRACT_TERM = "if(contract IN ('One year', 'Two year'), contract, 'Month-to-month')"

# Fallback level for decoding when none of a category's one-hot columns is set.
_DEFAULT_LEVELS = {
    "internet_service": "No",
    "contract": "Month-to-month",
    "payment_method": "Mailed check",
}

# Accounts that have not been billed yet have no total, so default it to zero.
_TOTAL_CHARGES = f"""CASE
    WHEN {full_match("trim(total_charges)", r"-?[0-9]+(\.[0-9]+)?")} THEN try_cast(trim(total_charges) AS double)
    WHEN tenure = 0 THEN 0D
END"""
ACCOUNT_VALIDATION_RULES = {
    "tenure_range": "tenure NOT BETWEEN 0 AND 72",
    "positive_charges": "monthly_charges <= 0",
    "readable_total": f"{_TOTAL_CHARGES} IS NULL",
}


def is_yes(column: str) -> str:
    """Return a SQL expression that is 1 if the column is exactly 'Yes' and 0 otherwise."""
    return flag(f"{column} = 'Yes'")


def decode_one_hot(column: str) -> str:
    """Return a SQL expression that decodes a categorical column from its one-hot columns."""
    return case_when(
        {level: f"{name} = 1" for name, level in CATEGORY_LEVELS[column].items()},
        _DEFAULT_LEVELS[column],
    )


def _encode_yes_no_flags(*columns: str) -> dict[str, str]:
    return {column: is_yes(column) for column in columns}


NUMERIC_COLUMNS = ("tenure", "monthly_charges", "total_charges")
_ENCODED_FEATURE_EXPRS = {
    "senior_citizen": "senior_citizen",
    **_encode_yes_no_flags("partner", "dependents"),
    "tenure": "tenure",
    **_encode_yes_no_flags("phone_service", "multiple_lines", "paperless_billing"),
    "monthly_charges": "monthly_charges",
    "total_charges": "total_charges",
    **{
        name: flag(f"{column} = {literal(level)}")
        for column, levels in CATEGORY_LEVELS.items()
        for name, level in levels.items()
    },
    **_encode_yes_no_flags(*ADD_ONS),
}
_DERIVED_FEATURE_EXPRS = {
    "has_family": flag("partner = 1 OR dependents = 1"),
    "num_services": " + ".join(SERVICES),
    "monthly_per_tenure": "monthly_charges / (tenure + 1D)",
    "total_charges_gap": "round(monthly_charges * tenure - total_charges, 6)",
    "is_month_to_month": "contract_monthly",
    "is_fiber_optic": "internet_fiber",
    "is_electronic_check": "payment_electronic",
}
BASE_FEATURES = tuple(_ENCODED_FEATURE_EXPRS)
CHURN_FEATURES = (*_ENCODED_FEATURE_EXPRS, *_DERIVED_FEATURE_EXPRS)
CLEAN_COLUMNS = ("subscriber_id", "gender", *BASE_FEATURES, "churn")
ENCODED_FLAGS = tuple(
    column
    for column in CLEAN_COLUMNS
    if column not in ("subscriber_id", "senior_citizen", *NUMERIC_COLUMNS)
)


def filter_valid_accounts(subscribers: DataFrame) -> DataFrame:
    """Return accounts that pass all validation rules, with ``total_charges`` cast to double."""
    return subscribers.filter(valid_rows_filter(ACCOUNT_VALIDATION_RULES)).withColumns(
        to_column_map(total_charges=_TOTAL_CHARGES)
    )


def clean_accounts(subscribers: DataFrame, *keep: str) -> DataFrame:
    """Encode valid accounts as numeric columns, passing the ``keep`` columns through unchanged.

    Strings are matched exactly, so an unknown level is encoded as all zeros.
    """
    encoded_columns = named(
        gender=flag("gender = 'Male'"), **_ENCODED_FEATURE_EXPRS, churn=is_yes("churn")
    )
    return filter_valid_accounts(subscribers).select(
        "subscriber_id", *encoded_columns, *keep
    )


def with_derived_features(accounts: DataFrame) -> DataFrame:
    """Add or recompute the seven features derived from the encoded columns."""
    return accounts.withColumns(to_column_map(**_DERIVED_FEATURE_EXPRS))


def build_churn_feature_table(clean_df: DataFrame) -> DataFrame:
    """Return the 32 features and the label. Gender is excluded so that scores cannot depend on it."""
    return with_derived_features(clean_df).select(
        "subscriber_id", *CHURN_FEATURES, "churn"
    )
