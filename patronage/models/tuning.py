"""Cross-validated hyperparameter search for boosting, using successive halving to prune poor configs early."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from statistics import fmean

from patronage.models.boosting import Boosting
from patronage.settings import Settings, parse_setting

# Takes folds and config IDs, and returns one mapping of config ID to score per fold, in fold order.
FoldScorer = Callable[[Sequence[int], Sequence[int]], Sequence[Mapping[int, float]]]


def build_search_space(settings: Settings) -> dict[int, Boosting]:
    """Build the grid of configured depths, learning rates and tree counts, with IDs from 1 and the simplest first."""
    param_grid = {
        name: sorted(
            {
                parse_setting(f"boosting.{name}", text)
                for text in settings(f"tuning.{name}").split(",")
            }
        )
        for name in ("depth", "rate", "trees")
    }
    base_config = Boosting(
        tolerance=None,
        row_share=settings("boosting.rowShare"),
        feature_share=settings("boosting.featureShare"),
    )
    return dict(
        enumerate(
            (
                replace(base_config, **dict(zip(param_grid, values)))
                for values in itertools.product(*param_grid.values())
            ),
            1,
        )
    )


def group_configs_by_fit(
    search_space: Mapping[int, Boosting], numbers: Sequence[int]
) -> dict[Boosting, list[int]]:
    """Group config IDs by the fit they need. Configs that differ only in tree count are prefixes of one ensemble."""
    groups: dict[Boosting, list[int]] = {}
    for config_id in numbers:
        groups.setdefault(replace(search_space[config_id], trees=0), []).append(
            config_id
        )
    return {
        replace(
            config, trees=max(search_space[i].trees for i in config_ids)
        ): config_ids
        for config, config_ids in groups.items()
    }


def run_successive_halving(
    numbers: Sequence[int],
    folds: Sequence[int],
    score_folds: FoldScorer,
    reduction_factor: int = 3,
    num_finalists: int = 2,
) -> dict[int, list[float]]:
    """Return each config's scores on the folds it was evaluated on; higher is better.

    After each fold, only the configs with the best mean score so far advance. Once only ``num_finalists`` remain,
    pruning stops, so they are evaluated on all remaining folds at once.
    """
    scores: dict[int, list[float]] = {config_id: [] for config_id in numbers}
    while folds:
        num_folds = 1 if len(numbers) > num_finalists else len(folds)
        for fold_scores in score_folds(folds[:num_folds], numbers):
            for config_id in numbers:
                scores[config_id].append(fold_scores[config_id])
        ranked_ids = sorted(
            numbers, key=lambda config_id: (-fmean(scores[config_id]), config_id)
        )
        numbers, folds = (
            sorted(
                ranked_ids[
                    : max(num_finalists, math.ceil(len(numbers) / reduction_factor))
                ]
            ),
            folds[num_folds:],
        )
    return scores


def select_best_config(scores: Mapping[int, Sequence[float]]) -> int:
    """Return the ID with the best mean score (to nine decimals) among configs run on all folds; ties go to the lower ID."""
    return min(
        scores,
        key=lambda config_id: (
            -len(scores[config_id]),
            -round(fmean(scores[config_id]), 9),
            config_id,
        ),
    )
