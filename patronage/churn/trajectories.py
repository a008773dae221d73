"""Account changes between consecutive snapshots: charges, services and downgrades."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from patronage.churn.accounts import SERVICES, clean_accounts
from patronage.functions.sql import literal, named

_CONTRACT_TERM_CODE = (
    "nullif(contract_monthly + 2 * contract_one_year + 3 * contract_two_year, 0)"
)
_SERVICE_BITMASK = " + ".join(
    f"{2**bit} * {service}" for bit, service in enumerate(SERVICES)
)


def build_account_trajectories(
    subscribers: DataFrame, refreshes: DataFrame, start_date: datetime.date
) -> DataFrame:
    """Return one row per valid account snapshot, from ``subscribers`` as of ``start_date`` and all later refreshes.

    Changes are relative to the account's previous valid snapshot, and are null for its first. A downgrade is a
    dropped service or a shorter contract; unrecognised contract types are not compared. No row depends on a later
    snapshot. An account has at most one snapshot per date, which bounds the size of its window partition.
    """
    initial_snapshot = subscribers.selectExpr(
        "*", f"{literal(start_date)} AS refresh_date"
    )
    snapshots = initial_snapshot.unionByName(
        refreshes.filter(f"refresh_date > {literal(start_date)}")
    )
    valid_snapshots = clean_accounts(snapshots, "refresh_date").select(
        "subscriber_id",
        "monthly_charges",
        *named(
            as_of="refresh_date", services=_SERVICE_BITMASK, term=_CONTRACT_TERM_CODE
        ),
    )
    account_window = "OVER (PARTITION BY subscriber_id ORDER BY as_of)"
    with_previous = valid_snapshots.distinct().select(
        "*",
        *named(
            state_no=f"row_number() {account_window}",
            was=f"lag(struct(as_of, monthly_charges, services, term)) {account_window}",
        ),
    )
    changes = with_previous.select(
        "subscriber_id",
        "as_of",
        "state_no",
        "monthly_charges",
        *named(
            num_services="bit_count(services)",
            charges_change="round(monthly_charges - was.monthly_charges, 6)",
            services_change="num_services - bit_count(was.services)",
            quarterly_trend="try_divide(charges_change * 91, datediff(as_of, was.as_of))",
            dropped_services="bit_count(was.services & ~services)",
            downgraded="dropped_services > 0 OR (term < was.term) IS TRUE",
        ),
    )
    return changes.select(
        "*",
        *named(
            days_since_downgrade=f"datediff(as_of, max(if(downgraded, as_of, NULL)) {account_window})"
        ),
    )
