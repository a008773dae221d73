"""Exact ranking, threshold and calibration metrics, with no binning or sampling for speed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patronage.functions.sql import named, safe_divide
from patronage.functions.statistics import count_edges_below
from patronage.operators.drift import DECILES
from patronage.operators.ordering import with_running_totals
from patronage.operators.quantiles import collect_percentiles
from patronage.operators.reshaping import fill_missing_labels, unpivot

# Row-level expressions on a score curve, which has one row per distinct score in descending order.
_PRECISION_EXPR = "(running_positives / (running_positives + running_negatives))"
_CDF_GAP_EXPR = "abs(try_divide(running_positives, total_positives) - try_divide(running_negatives, total_negatives))"

# Aggregate expressions over a whole score curve.
_POSITIVES = "double(sum(positives))"
_NEGATIVES = "double(sum(negatives))"
_CASE_COUNT_EXPR = "coalesce(sum(positives + negatives), 0)"
_AUC_EXPR = f"try_divide(sum(negatives * (running_positives - positives / 2)), {_POSITIVES} * {_NEGATIVES})"
_KS_EXPR = f"max({_CDF_GAP_EXPR})"


def compute_score_curve(
    cases: DataFrame, group_cols: Sequence[str] = (), many_groups: bool = False
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with running (descending score) and overall totals."""
    score_counts = cases.groupBy(*group_cols, "score").agg(
        *named(positives="sum(outcome)", negatives="sum(1 - outcome)")
    )
    return with_running_totals(
        score_counts,
        [desc("score")],
        ["positives", "negatives"],
        group_cols,
        many_groups,
    )


def compute_auc_by_group(
    cases: DataFrame, group_cols: Sequence[str], many_groups: bool = False
) -> DataFrame:
    """Compute the case count, outcome rate, mean score and ROC AUC of each group.

    Tied scores count as half. AUC is null for groups with only one class.
    """
    return (
        compute_score_curve(cases, group_cols, many_groups)
        .groupBy(*group_cols)
        .agg(
            *named(
                cases=_CASE_COUNT_EXPR,
                outcome_rate=f"{_POSITIVES} / {_CASE_COUNT_EXPR}",
                mean_score=f"sum(score * (positives + negatives)) / {_CASE_COUNT_EXPR}",
                auc=_AUC_EXPR,
            )
        )
    )


def compare_models(
    predictions: DataFrame,
    label_col: str,
    score_exprs: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the AUC of several models on the same rows, returning one row per ``model_name`` and group."""
    cases = unpivot(
        predictions,
        [*group_cols, f"{label_col} AS outcome"],
        "model_name",
        "score",
        score_exprs,
    )
    return compute_auc_by_group(cases, ["model_name", *group_cols])


def compute_classification_metrics(
    cases: DataFrame, threshold: float = 0.5, top_percent: int = 20
) -> DataFrame:
    """Return one row of ranking, calibration and threshold metrics, plus lift in the top ``top_percent`` percent.

    Cases are sorted once, with ``case_id`` as the tiebreaker, because the top-percent cutoff may fall
    among tied scores. Metrics that require both classes are null if either is missing.
    """
    class_indicators = cases.selectExpr(
        "case_id", "score", "outcome AS positives", "1 - outcome AS negatives"
    )
    running_totals = with_running_totals(
        class_indicators, [desc("score"), "case_id"], ["positives", "negatives"]
    )
    top_size = f"((total_positives + total_negatives) * {top_percent} + 99) div 100"
    curve = running_totals.groupBy("score", "total_positives", "total_negatives").agg(
        *named(
            positives="sum(positives)",
            negatives="sum(negatives)",
            running_positives="max(running_positives)",
            running_negatives="max(running_negatives)",
            top_positives=f"sum(if(running_positives + running_negatives <= {top_size}, positives, 0))",
        )
    )
    tp, fp, fn, tn = (
        f"coalesce(sum(if(score {op} {threshold}, {count_col}, 0)), 0)"
        for op in (">=", "<")
        for count_col in ("positives", "negatives")
    )
    positives_or_null = f"if({_NEGATIVES} > 0, {_POSITIVES}, NULL)"
    capture_rate = f"try_divide(sum(top_positives), {positives_or_null})"
    return curve.agg(
        *named(
            cases=_CASE_COUNT_EXPR,
            auc=_AUC_EXPR,
            average_precision=f"try_divide(sum(positives * {_PRECISION_EXPR}), {positives_or_null})",
            brier=f"try_divide(sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)), {_CASE_COUNT_EXPR})",
            ks=_KS_EXPR,
            tp=tp,
            fp=fp,
            fn=fn,
            tn=tn,
            precision_half=safe_divide(tp, f"{tp} + {fp}"),
            recall_half=safe_divide(tp, f"{tp} + {fn}"),
            f1_half=safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
            top_lift=f"{capture_rate} * try_divide({_CASE_COUNT_EXPR}, max({top_size}))",
            top_capture=capture_rate,
        )
    )


def class_separation(cases: DataFrame) -> DataFrame:
    """Return one row with the two-sample Kolmogorov-Smirnov statistic, its score threshold and asymptotic p-value."""
    summary = compute_score_curve(cases).agg(
        *named(
            churners="coalesce(sum(positives), 0)",
            retained="coalesce(sum(negatives), 0)",
            ks=_KS_EXPR,
            ks_score=f"if({_KS_EXPR} IS NULL, NULL, max(struct(round({_CDF_GAP_EXPR}, 12), score)).score)",
        )
    )
    scaled_ks_squared = (
        "pow(ks, 2) * try_divide(double(churners) * retained, churners + retained)"
    )
    p_value_series = f"aggregate(sequence(1, 100), 0D, (total, k) -> total + 2 * pow(-1, k - 1) * exp(-2 * k * k * {scaled_ks_squared}))"
    return summary.selectExpr(
        "*",
        f"CASE WHEN {scaled_ks_squared} < 0.01 THEN 1D WHEN ks IS NOT NULL THEN least(1D, {p_value_series}) END AS p_value",
    )


def roc_points(cases: DataFrame, step_percent: int = 10) -> DataFrame:
    """Interpolate the ROC curve at evenly spaced false-positive rates, taking the maximum TPR on vertical segments."""
    fpr_grid = range(0, 101, step_percent)
    excess_fp = "100 * running_negatives - fpr_pct * total_negatives"
    interpolated_tp = (
        f"running_positives - positives * {safe_divide(excess_fp, '100 * negatives')}"
    )
    tpr_by_fpr = (
        compute_score_curve(cases)
        .filter("total_positives > 0 AND total_negatives > 0")
        .selectExpr("*", f"explode(sequence(0, 100, {step_percent})) AS fpr_pct")
        .filter(f"{excess_fp} BETWEEN 0 AND 100 * negatives")
        .groupBy("fpr_pct")
        .agg(*named(tpr=f"max(({interpolated_tp}) / total_positives)"))
    )
    return fill_missing_labels(
        tpr_by_fpr, ["fpr_pct"], [(fpr,) for fpr in fpr_grid], []
    )


def compute_calibration_bins(cases: DataFrame) -> DataFrame:
    """Compare predicted and observed rates in ten equal-width bins and up to ten quantile bins.

    ``cases`` is scanned more than once, so it should be materialized.
    """
    min_score, *deciles = collect_percentiles(cases, ["score"], (0, *DECILES))["score"]
    bin_exprs = {
        "uniform": count_edges_below(
            "score", [percent / 100 for percent in DECILES], inclusive=False
        ),
        "quantile": count_edges_below(
            "score", sorted(set(deciles) - {min_score}), inclusive=False
        ),
    }
    bins = (
        unpivot(cases, ["score", "outcome"], "binning", "edges", bin_exprs)
        .groupBy("binning", *named(bin_no="edges + 1"))
        .agg(
            *named(cases="count(*)", mean_score="avg(score)", churn_rate="avg(outcome)")
        )
    )

    def weighted_mean(value_expr: str) -> str:
        return f"(sum(cases * {value_expr}) OVER (PARTITION BY binning) / sum(cases) OVER (PARTITION BY binning))"

    return bins.select(
        "*",
        *named(
            lift=f"try_divide(churn_rate, {weighted_mean('churn_rate')})",
            ece=weighted_mean("abs(mean_score - churn_rate)"),
        ),
    )
