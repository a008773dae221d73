"""What-if scoring and sensitivity analysis of the email open model on hypothetical customers."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql import literal, named
from patronage.models.calibration import CalibratedClassifier
from patronage.models.shapley import Explainer
from patronage.operators.requests import answer_valid_requests
from patronage.send_time.model import at_best_slot, weekly_heatmaps
from patronage.send_time.profiles import PROFILE_FEATURES
from patronage.send_time.slots import slot_grid
from patronage.sources.tables import create_literal_table

# Maps each profile feature supplied by a request to (request field, minimum value, maximum value).
_REQUEST_FEATURE_SPECS = {
    "recency_days": ("shopper.recency_days", 0, 3650),
    "frequency": ("shopper.frequency", 1, 500),
    "modal_purchase_hour": ("shopper.modal_hour", 0, 23),
    "purchase_hour_entropy": ("shopper.purchase_hour_entropy", 0, 1),
}


def _build_median_literals(
    medians: Mapping[str, float],
    exclude: Collection[str],
    to_int: Callable[[float], int],
) -> dict[str, str]:
    """Return a typed SQL literal for the median of each profile feature not in ``exclude``."""
    literals = {}
    for feature, dtype in PROFILE_FEATURES.items():
        median = medians[feature]
        if feature not in exclude:
            literals[feature] = (
                f"{dtype}({literal(median if median is None or dtype == 'double' else to_int(median))})"
            )
    return literals


def answer_what_if(
    requests_df: DataFrame,
    medians: Mapping[str, float],
    model: CalibratedClassifier,
    explainer: Explainer,
) -> DataFrame:
    """Return the heatmap, top slots and score drivers of the best slot for each what-if request."""
    median_cols = named(
        **_build_median_literals(medians, _REQUEST_FEATURE_SPECS, round)
    )

    def score_requests(valid_df: DataFrame) -> DataFrame:
        shoppers_df = valid_df.select(
            "request_id",
            *named(
                **{
                    feature: field
                    for feature, (field, _, _) in _REQUEST_FEATURE_SPECS.items()
                }
            ),
        )
        heatmaps_df = weekly_heatmaps(
            shoppers_df.select("*", *median_cols),
            model,
            "request_id",
            list(_REQUEST_FEATURE_SPECS),
        )
        explained_df = explainer.with_drivers(
            at_best_slot(heatmaps_df.select("*", *median_cols))
        )
        return explained_df.select("request_id", "heatmap", "top_slots", "drivers")

    return answer_valid_requests(
        requests_df, _REQUEST_FEATURE_SPECS.values(), score_requests
    )


def compute_sensitivity(
    spark: SparkSession,
    medians: Mapping[str, float],
    model: CalibratedClassifier,
    recencies: Sequence[int] = (10, 30, 60, 120, 240),
    entropy_percents: Sequence[int] = (10, 30, 50, 70, 90),
) -> DataFrame:
    """Compute the median customer's maximum and mean open probability over a grid of recency and hour entropy."""
    median_literals = _build_median_literals(
        medians, ["recency_days", "purchase_hour_entropy"], int
    )
    grid_df = create_literal_table(
        spark,
        ["recency_days", "entropy_pct"],
        itertools.product(recencies, entropy_percents),
    )
    profile_cols = named(**median_literals, purchase_hour_entropy="entropy_pct / 100")
    scenarios_df = grid_df.select("*", *profile_cols).filter("frequency IS NOT NULL")
    return (
        model.with_probability(slot_grid(scenarios_df))
        .groupBy(
            *grid_df.columns,
            *named(base_frequency="frequency", base_modal_hour="modal_purchase_hour"),
        )
        .agg(
            *named(
                best_probability="max(probability)",
                mean_probability="least(avg(probability), max(probability))",
            )
        )
    )
