"""Fairness audit of churn predictions and retention actions across protected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.churn import stages
from patronage.churn.accounts import is_yes
from patronage.functions.sql import literal, named
from patronage.operators.reshaping import unpivot
from patronage.operators.skew import join_skewed_dimension
from patronage.plans import stage
from patronage.plans.execution import materialize
from patronage.plans.run import Run
from patronage.scores.cases import TIER_ACTIONS

# Gender is not a model feature, but other features could act as proxies for it.
PROTECTED_ATTRIBUTES = ("gender", "senior_citizen", "partner", "dependents")
_ACTIONS = dict(
    zip(("urgent", "priority", "outreach", "monitored"), TIER_ACTIONS.values())
)


def disparate_impact(scored: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute actual and predicted churn, action counts and the missed-churner rate per attribute and raw value.

    ``impact_ratio`` is a group's intervention rate divided by that of the attribute's largest group.
    """
    accounts = scored.join(
        subscribers.select(
            "subscriber_id", *PROTECTED_ATTRIBUTES, *named(churn=is_yes("churn"))
        ),
        "subscriber_id",
    )
    attribute_exprs = {
        name: f"coalesce(string({name}), 'unknown')" for name in PROTECTED_ATTRIBUTES
    }
    unpivoted = unpivot(
        accounts,
        ["churn", "churn_probability", "recommended_action"],
        "attribute",
        "group_value",
        attribute_exprs,
    )
    action_conditions = {
        name: f"recommended_action = {literal(action)}"
        for name, action in _ACTIONS.items()
    }
    aggregations = named(
        accounts="count(*)",
        churn_rate="avg(churn)",
        mean_probability="avg(churn_probability)",
        **{
            name: f"count_if({condition})"
            for name, condition in action_conditions.items()
        },
        intervention_rate=f"count_if(NOT {action_conditions['monitored']}) / count(*)",
        missed_rate=f"try_divide(count_if(churn = 1 AND {action_conditions['monitored']}), sum(churn))",
    )
    group_metrics = materialize(
        unpivoted.groupBy("attribute", "group_value").agg(*aggregations)
    )
    reference_rates = group_metrics.groupBy("attribute").agg(
        *named(usual="min_by(intervention_rate, struct(-accounts, group_value))")
    )
    return join_skewed_dimension(group_metrics, reference_rates, "attribute").select(
        *group_metrics.columns[:-1],
        *named(impact_ratio="try_divide(intervention_rate, usual)"),
        "missed_rate",
    )


@stage.table("churn/audit")
def audit(run: Run) -> DataFrame:
    """Compute disparate impact metrics over all scored accounts."""
    return disparate_impact(stages.scored_accounts(run), run.read("subscribers"))


@stage.report("churn/reports/disparate_impact")
def audit_report(run: Run) -> DataFrame:
    """Publish the disparate impact audit as part of the validation report."""
    return audit(run)
