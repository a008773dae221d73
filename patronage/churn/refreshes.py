"""Incremental upserts and drift detection for subscriber refresh extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.churn.accounts import is_yes
from patronage.functions.sql import case_when, flag, literal, named
from patronage.operators.drift import PSI_RETRAIN, PSI_WARNING, compute_baselines
from patronage.operators.ordering import first_per_group
from patronage.operators.reshaping import unpivot
from patronage.sources.schemas import TABLE_SCHEMAS, to_ddl
from patronage.sources.upserts import UpsertTable

CURRENT_COLUMNS = {
    "subscriber_id": "string",
    "refresh_date": "date",
    "origin": "string",
    **TABLE_SCHEMAS["subscribers"],
}
CHURN_SHIFT_LIMIT = 0.05
CHURN_SHIFT_CONDITION = f"round(abs(churn_shift), 12) > {CHURN_SHIFT_LIMIT}"


def open_current_table(subscribers: DataFrame, path: str) -> UpsertTable:
    """Open the table of current accounts, initializing it from ``subscribers`` on first use."""
    table = UpsertTable(
        subscribers.sparkSession, path, to_ddl(CURRENT_COLUMNS), ["subscriber_id"]
    )
    if table.progress is None:
        initial_rows = subscribers.selectExpr(
            "*", "date(NULL) AS refresh_date", "'kept' AS origin"
        )
        table.upsert([], initial_rows.select(*CURRENT_COLUMNS))
    return table


def merge_batch(table: UpsertTable, name: str, batch: DataFrame) -> None:
    """Upsert the batch rows that are newer than the stored ones. Batches can be applied in any order."""
    existing = table.read().selectExpr(
        "subscriber_id", "refresh_date AS stored_date", "origin AS stored_origin"
    )
    updates = (
        first_per_group(batch, ["subscriber_id"], "refresh_date DESC")
        .join(existing, "subscriber_id", "left")
        .filter("stored_date IS NULL OR refresh_date > stored_date")
        .selectExpr(
            "*",
            "if(stored_origin IN ('kept', 'updated'), 'updated', 'inserted') AS origin",
        )
    )
    table.upsert([*table.progress, name], updates.select(*CURRENT_COLUMNS))


def merge_refreshes(
    subscribers: DataFrame, refreshes: DataFrame, path: str
) -> DataFrame:
    """Merge all unprocessed extracts into the table at ``path`` and return the current accounts.

    A batch is identified by its date and a checksum of its subscriber ids, so an extract with
    late-arriving rows is merged again.
    """
    table = open_current_table(subscribers, path)
    checksums = refreshes.groupBy("refresh_date").agg(
        *named(checksum="bit_xor(DISTINCT xxhash64(subscriber_id))")
    )
    for date, checksum in sorted(checksums.collect()):
        batch_id = f"{date} {checksum}"
        if batch_id not in table.progress:
            merge_batch(
                table, batch_id, refreshes.filter(f"refresh_date = {literal(date)}")
            )
    return table.read()


def _levels(accounts: DataFrame, *keep: str) -> DataFrame:
    columns = {column: column for column in ("contract", "payment_method")}
    return unpivot(accounts, keep, "column_name", "level", columns).dropna().distinct()


def compute_refresh_drift(subscribers: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Compute each refresh's drift from the training snapshot and the recommended action for the model."""
    flags = named(
        is_monthly=flag("contract = 'Month-to-month'"), churned=is_yes("churn")
    )
    baselines = compute_baselines(
        subscribers.select("*", *flags),
        ["tenure", "monthly_charges"],
        {"is_monthly": [1.0], "churned": [1.0]},
    )
    psi_columns = {
        "psi_tenure": "tenure",
        "psi_charges": "monthly_charges",
        "psi_contract": "is_monthly",
    }
    drift = (
        refreshes.select(
            "refresh_date", "subscriber_id", "tenure", "monthly_charges", *flags
        )
        .distinct()
        .groupBy("refresh_date")
        .agg(
            *named(
                accounts="count(*)",
                **{
                    name: baselines[column].psi(column)
                    for name, column in psi_columns.items()
                },
                churn_shift=f"avg(churned) - {literal(baselines['churned'].shares[1])}",
            )
        )
    )
    new_levels = _levels(refreshes, "refresh_date").join(
        _levels(subscribers), ["column_name", "level"], "left_anti"
    )
    new_level_counts = new_levels.groupBy("refresh_date").agg(
        *named(new_levels="count(*)")
    )
    max_psi = f"greatest({', '.join(psi_columns)})"
    action_conditions = {
        "retrain": f"{max_psi} > {PSI_RETRAIN} OR new_levels > 0",
        "recalibrate": CHURN_SHIFT_CONDITION,
        "watch": f"{max_psi} > {PSI_WARNING}",
    }
    combined = drift.join(new_level_counts, "refresh_date", "left").fillna(
        0, ["new_levels"]
    )
    return combined.select(
        "refresh_date",
        "accounts",
        *psi_columns,
        "new_levels",
        "churn_shift",
        *named(action=case_when(action_conditions, "none")),
    )
