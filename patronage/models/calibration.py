"""Isotonic calibration of scores."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql import to_column_map, named
from patronage.models.boosting import BoostedTrees
from patronage.plans.execution import materialize, run_concurrently

_KNOT_TOLERANCE = 1e-13


def _interpolate(
    knots: np.ndarray, levels: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Interpolate ``scores`` linearly between the knots and clip the result to [0, 1].

    A score within rounding error of a knot gets that knot's exact level, preserving ties at the edge of a flat segment.
    """
    edges = np.stack(
        [
            knots - _KNOT_TOLERANCE * np.abs(knots),
            knots + _KNOT_TOLERANCE * np.abs(knots),
        ],
        axis=1,
    ).ravel()
    return np.interp(scores, np.maximum.accumulate(edges), np.repeat(levels, 2)).clip(
        0, 1
    )


@dataclass(frozen=True)
class Calibrator:
    """An isotonic (non-decreasing least-squares) regression of an outcome on a score.

    The curve is linear between the scores seen in training and constant outside their range.
    """

    curve: IsotonicRegressionModel

    @classmethod
    def fit(cls, df: DataFrame, score: str, outcome: str) -> Calibrator:
        """Fit on one weighted row per distinct score; Spark ML pools each range partition in parallel."""
        grouped_df = df.groupBy(*named(features=score)).agg(
            *named(label=f"avg({outcome})", weight="double(count(*))")
        )
        return cls(IsotonicRegression(weightCol="weight").fit(materialize(grouped_df)))

    @cached_property
    def is_empty(self) -> bool:
        """Whether the calibrator was fitted on an empty dataset."""
        return not len(self.curve.boundaries)

    def apply(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add the calibrated score, which is null if the calibrator is empty."""
        if self.is_empty:
            return df.select("*", *named(**{output_col: "double(NULL)"}))
        calibrated_df = self.curve.transform(
            df,
            {self.curve.featuresCol: score_col, self.curve.predictionCol: output_col},
        )
        return calibrated_df.withColumns(
            to_column_map(**{output_col: f"greatest(0D, least(1D, {output_col}))"})
        )

    def as_function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that calibrates score arrays inside a task, or the identity if the calibrator is empty."""
        if self.is_empty:
            return np.asarray
        return partial(
            _interpolate,
            self.curve.boundaries.toArray(),
            self.curve.predictions.toArray(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted curve."""
        self.curve.write().session(spark).save(f"{path}/calibrator")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Calibrator:
        """Load a calibrator written by :meth:`save`."""
        return cls(
            IsotonicRegressionModel.read().session(spark).load(f"{path}/calibrator")
        )


@dataclass(frozen=True)
class CalibratedClassifier:
    """Boosted trees paired with a calibrator that maps their scores to probabilities."""

    trees: BoostedTrees
    calibrator: Calibrator

    def with_scores(
        self, df: DataFrame, raw_col: str = "raw_score", output_col: str = "probability"
    ) -> DataFrame:
        """Add the raw score and the calibrated probability, which are equal if the calibrator is empty."""
        scored_df = self.trees.with_probability(df, raw_col)
        if self.calibrator.is_empty:
            return scored_df.withColumn(output_col, scored_df[raw_col])
        return self.calibrator.apply(scored_df, raw_col, output_col)

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add only the calibrated probability."""
        return self.with_scores(df, "_raw", output_col).drop("_raw")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, their feature list and the calibrator."""
        run_concurrently(
            spark,
            lambda: self.trees.save(spark, path),
            lambda: self.calibrator.save(spark, path),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalibratedClassifier:
        """Load a classifier written by :meth:`save`."""
        return cls(
            *run_concurrently(
                spark,
                lambda: BoostedTrees.load(spark, path),
                lambda: Calibrator.load(spark, path),
            )
        )
