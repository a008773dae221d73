"""Cost-benefit analysis of score thresholds and contact rates.

Both curves first aggregate the cases into about 100 buckets, then compute the rest from that single collected row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronage.functions.sql import array_of, named
from patronage.operators.ordering import with_rank

# Cost of a lost account, cost per contact, percentage of contacted churners who are retained, and
# (false negative, false positive) cost pairs for threshold sensitivity analysis.
ACCOUNT_VALUE = 200
CONTACT_COST = 20
STAY_PERCENT = 40
COST_PAIRS = ((200, 20), (200, 10), (200, 50), (100, 20))


def _count_by_threshold_step(cases_df: DataFrame, step_expr: str) -> DataFrame:
    counts_df = cases_df.groupBy(*named(step=step_expr)).agg(
        *named(churners="sum(outcome)", others="sum(1 - outcome)")
    )
    return counts_df.selectExpr("collect_list(struct(step, churners, others)) AS steps")


def _build_conditional_sum_expr(value_expr: str, condition: str = "true") -> str:
    return (
        f"aggregate(steps, 0L, (total, s) -> total + if({condition}, {value_expr}, 0))"
    )


def compute_threshold_costs(
    cases_df: DataFrame, cost_pairs: Sequence[tuple[int, int]] = COST_PAIRS
) -> DataFrame:
    """Compute misclassification counts and costs at each threshold from 10% to 90%, per cost pair."""
    # Floating-point scaling alone would put scores such as 0.29 in the wrong bucket, so compare with the nearest percent.
    highest_threshold_met = (
        "int(rint(score * 100)) - if(score >= rint(score * 100) / 100, 0, 1)"
    )
    costs_expr = array_of(
        f"struct({fn_cost} AS miss_cost, {fp_cost} AS alarm_cost)"
        for fn_cost, fp_cost in cost_pairs
    )
    errors_df = (
        _count_by_threshold_step(cases_df, highest_threshold_met)
        .selectExpr("steps", "explode(sequence(10, 90)) AS threshold_pct")
        .select(
            "threshold_pct",
            *named(
                missed=_build_conditional_sum_expr(
                    "s.churners", "s.step < threshold_pct"
                ),
                false_alarms=_build_conditional_sum_expr(
                    "s.others", "s.step >= threshold_pct"
                ),
                churners=_build_conditional_sum_expr("s.churners"),
            ),
        )
        .selectExpr("*", f"inline({costs_expr})")
        .selectExpr("*", "missed * miss_cost + false_alarms * alarm_cost AS total_cost")
    )
    return errors_df.selectExpr(
        "miss_cost",
        "alarm_cost",
        "threshold_pct",
        "missed",
        "false_alarms",
        "total_cost",
        "churners * miss_cost - total_cost AS saving",
        "row_number() OVER (PARTITION BY miss_cost, alarm_cost ORDER BY total_cost, threshold_pct) = 1 AS is_best",
    )


def contact_curve(
    cases_df: DataFrame,
    contact_cost: int = CONTACT_COST,
    value_per_churner: int = ACCOUNT_VALUE * STAY_PERCENT // 100,
) -> DataFrame:
    """Compute churners reached, cumulative gain and net value when contacting the top 1% to 100% of cases by score."""
    ranked_df = with_rank(
        cases_df.select("case_id", "score", "outcome"), [desc("score"), "case_id"]
    )
    contacted_expr = _build_conditional_sum_expr(
        "s.churners + s.others", "s.step <= rate"
    )
    reached_expr = _build_conditional_sum_expr("s.churners", "s.step <= rate")
    point_expr = f"struct(rate AS rate_pct, {contacted_expr} AS contacted, {reached_expr} AS churners_reached)"
    points_expr = f"transform(sequence(1, 100), rate -> {point_expr})"
    net_values_expr = f"transform(points, point -> {value_per_churner} * point.churners_reached - {contact_cost} * point.contacted)"
    curve_df = (
        _count_by_threshold_step(
            ranked_df, "(100 * rank + group_size - 1) div group_size"
        )
        .select(
            *named(
                points=points_expr, churners=_build_conditional_sum_expr("s.churners")
            )
        )
        .selectExpr("*", f"{net_values_expr} AS net_values")
        .selectExpr("churners", "net_values", "inline(points)")
    )
    return curve_df.selectExpr(
        "rate_pct",
        "contacted",
        "churners_reached",
        "try_divide(churners_reached, churners) AS gain",
        "net_values[rate_pct - 1] AS net_value",
        "rate_pct = array_position(transform(net_values, value -> value >= 0), true) AS is_break_even",
        "rate_pct = array_position(net_values, array_max(net_values)) AS is_optimum",
    )
