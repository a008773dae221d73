"""Exact Shapley values of boosted trees and linear terms against a background sample.

A hybrid of the explained row and a background row reaches a leaf if every feature on the leaf's path
comes from a row that satisfies its condition. A leaf's Shapley values therefore depend only on which of its few
conditions the row meets. They are precomputed once per leaf and averaged over the background, so explaining
a row takes one lookup per group of adjacent leaves, in a single pass without a shuffle. A linear term
contributes its weight times the value's deviation from the background mean. Shapley values are additive across terms.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from patronage.functions.sql import array_of, literal, named
from patronage.functions.statistics import pearson
from patronage.models.additive import AdditiveModel
from patronage.models.boosting import BoostedTrees, feature_array
from patronage.models.trees import FeatureBounds, leaves
from patronage.operators.ordering import ordered_list

MAX_BACKGROUND_ROWS = 10_000
MAX_DEPTH = 8
REPORTED_DRIVERS = 5
DRIVERS_TYPE = (
    "array<struct<feature: string, feature_value: double, contribution: double>>"
)
# A feature index and its (low, high] interval, i.e. one entry of FeatureBounds.
Condition = tuple[int, tuple[float, float]]


def _evaluate_condition(columns: np.ndarray, condition: Condition) -> np.ndarray:
    feature, (low, high) = condition
    return ((columns[feature] > low) & (columns[feature] <= high)).view(np.uint8)


def _build_condition_bitmasks(
    conditions: Iterable[Condition],
    evaluate: Callable[[Condition], np.ndarray],
    num_rows: int,
) -> np.ndarray:
    """Return, for each row, a bitmask of the conditions it satisfies."""
    bitmasks = np.zeros(num_rows, dtype=np.uint8)
    for bit, condition in enumerate(conditions):
        bitmasks += evaluate(condition) * (1 << bit)
    return bitmasks.astype(np.intp)


def _merge_leaf_tables(
    tables: Iterable[tuple[FeatureBounds, np.ndarray]],
) -> Iterator[tuple[list[Condition], dict[int, np.ndarray]]]:
    """Sum the lookup tables of adjacent leaves by feature, in groups whose conditions fit in one bitmask."""
    conditions, by_feature, all_masks = [], {}, np.arange(1 << MAX_DEPTH)
    for bounds, table in tables:
        if len({*conditions, *bounds.items()}) > MAX_DEPTH:
            yield conditions, by_feature
            conditions, by_feature = [], {}
        conditions += [
            condition for condition in bounds.items() if condition not in conditions
        ]
        leaf_masks = sum(
            (all_masks >> conditions.index(condition) & 1) << bit
            for bit, condition in enumerate(bounds.items())
        )
        for feature, by_bitmask in zip(bounds, table):
            by_feature[feature] = by_feature.get(feature, 0) + by_bitmask[leaf_masks]
    yield conditions, by_feature


@cache
def _unit_leaf_shapley_values(conditions: int) -> np.ndarray:
    """Return the Shapley values of a leaf with value 1, indexed by row bitmask, background bitmask and condition."""
    num_masks = 1 << conditions
    values = np.zeros((num_masks, num_masks, conditions))
    for row_mask, background_mask in itertools.product(range(num_masks), repeat=2):
        if row_mask | background_mask == num_masks - 1:
            required = [
                bit for bit in range(conditions) if not background_mask >> bit & 1
            ]
            excluded = [bit for bit in range(conditions) if not row_mask >> bit & 1]
            probability = 1 / math.comb(len(required) + len(excluded), len(required))
            values[row_mask, background_mask, required] = probability / max(
                len(required), 1
            )
            values[row_mask, background_mask, excluded] = -probability / max(
                len(excluded), 1
            )
    return values


class Explainer:
    """Decomposes a model's outputs into ``base_value`` plus one contribution per feature."""

    def __init__(self, model: BoostedTrees | AdditiveModel, background_df: DataFrame):
        sample = (
            background_df.select(*model.features)
            .limit(MAX_BACKGROUND_ROWS + 1)
            .collect()
        )
        if not 0 < len(sample) <= MAX_BACKGROUND_ROWS:
            raise ValueError(
                f"the background must have 1 to {MAX_BACKGROUND_ROWS} rows"
            )
        terms = model.terms if isinstance(model, BoostedTrees) else model
        columns = np.array(sample, dtype=float).T
        self._slopes = np.array(
            [terms.weights.get(name, 0.0) for name in model.features]
        )
        self._means = columns.mean(1)
        self.model, self.base_value, tables = (
            model,
            terms.intercept + float(self._slopes @ self._means),
            [],
        )
        for bounds, value in itertools.chain.from_iterable(map(leaves, terms.roots)):
            if len(bounds) > MAX_DEPTH:
                raise ValueError(f"trees deeper than {MAX_DEPTH} cannot be tabulated")
            bitmasks = _build_condition_bitmasks(
                bounds.items(), partial(_evaluate_condition, columns), len(sample)
            )
            frequencies = np.bincount(bitmasks, minlength=1 << len(bounds)) / len(
                sample
            )
            self.base_value += value * float(frequencies[-1])
            tables.append(
                (
                    bounds,
                    value
                    * np.einsum(
                        "b,obc->co", frequencies, _unit_leaf_shapley_values(len(bounds))
                    ),
                )
            )
        self._tables = list(_merge_leaf_tables(tables))

    def _explained(self, df: DataFrame, listed: bool = False) -> DataFrame:
        """Add ``_values`` (feature values) and ``_ranked`` (feature indices and contributions, largest magnitude first).

        If ``listed`` is set, ``_ranked`` also has a ``by_name`` field with the contributions sorted by feature name.
        """
        tables = self._tables
        slopes = self._slopes
        means = self._means
        num_features = len(self.model.features)
        name_order = np.argsort(self.model.features).astype(np.int32)
        fields = {"feature": "int", "contribution": "double"} | (
            {"by_name": "double"} if listed else {}
        )

        def explain(values):
            columns = np.ascontiguousarray(
                values.flatten().to_numpy().reshape(-1, num_features).T
            )
            contributions = slopes[:, None] * (columns - means[:, None])
            evaluate = cache(partial(_evaluate_condition, columns))
            for conditions, by_feature in tables:
                bitmasks = _build_condition_bitmasks(conditions, evaluate, len(values))
                for feature, by_bitmask in by_feature.items():
                    contributions[feature] += by_bitmask.take(bitmasks, mode="clip")
            order = name_order[
                np.argsort(-np.abs(contributions[name_order].T), axis=1, kind="stable")
            ]
            offsets = pa.array(
                np.arange(len(values) + 1, dtype=np.int32) * num_features
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, matrix.ravel())
                for matrix in (
                    order,
                    np.take_along_axis(contributions.T, order, 1),
                    contributions[name_order].T,
                )[: len(fields)]
            ]
            return pa.StructArray.from_arrays(list_arrays, list(fields))

        explain_udf = arrow_udf(
            explain,
            ", ".join(f"{name} array<{dtype}>" for name, dtype in fields.items()),
        )
        values_df = df.select("*", *named(_values=feature_array(self.model.features)))
        return values_df.withColumn("_ranked", explain_udf("_values"))

    def contributions(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per input row and feature, ranked by descending absolute contribution, then by name."""
        explained_df = self._explained(self.model.with_output(df, "model_output"))
        return explained_df.selectExpr(
            "*", "posexplode(_ranked.feature) AS (_place, _feature)"
        ).select(
            *keys,
            *named(
                feature=f"{literal(self.model.features)}[_feature]",
                feature_value="_values[_feature]",
                contribution="_ranked.contribution[_place]",
                driver_rank="_place + 1",
                base_value=literal(self.base_value),
            ),
            "model_output",
        )

    def _drivers(self, num_drivers: int) -> str:
        return array_of(
            f"named_struct('feature', {literal(self.model.features)}[_ranked.feature[{index}]], "
            f"'feature_value', _values[_ranked.feature[{index}]], 'contribution', _ranked.contribution[{index}])"
            for index in range(min(num_drivers, len(self.model.features)))
        )

    def with_drivers(
        self, df: DataFrame, num_drivers: int = REPORTED_DRIVERS
    ) -> DataFrame:
        """Add ``drivers``: the features with the largest absolute contributions, largest first."""
        return self._explained(df).selectExpr(
            *df.columns, f"{self._drivers(num_drivers)} AS drivers"
        )

    def with_contributions(self, df: DataFrame, num_drivers: int = 0) -> DataFrame:
        """Add the top ``drivers`` if requested, ``base_value``, and all ``contributions`` sorted by feature name."""
        contributions_sql = array_of(
            f"named_struct('feature', {literal(name)}, 'contribution', _ranked.by_name[{index}])"
            for index, name in enumerate(sorted(self.model.features))
        )
        driver_cols = named(drivers=self._drivers(num_drivers)) if num_drivers else []
        contribution_cols = named(
            base_value=literal(self.base_value), contributions=contributions_sql
        )
        return self._explained(df, listed=True).select(
            *df.columns, *driver_cols, *contribution_cols
        )


def feature_importance(contributions_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution, starting at 1.

    ``direction`` is the correlation of a feature's value with its contribution.
    """
    importance_df = contributions_df.groupBy("feature").agg(
        *named(
            importance="avg(abs(contribution))",
            direction=pearson("feature_value", "contribution"),
        )
    )
    ranking_df = importance_df.select(
        *named(
            ranking=ordered_list(
                "struct(feature, importance, direction)", "-importance"
            )
        )
    )
    return ranking_df.selectExpr("posexplode(ranking) AS (place, entry)").selectExpr(
        "place + 1 AS importance_rank", "entry.*"
    )
