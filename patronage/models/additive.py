"""Additive models: the sum of an intercept, linear terms and trees.

These models are closed under scaling and addition. A blend of a logistic model and boosted trees, or a ranking
score converted to log-odds, is therefore a single model that is scored and explained like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from patronage.functions.sql import array_of, to_column_map, literal
from patronage.models.trees import Split, tree_to_sql, scale_tree, sum_tree_outputs
from patronage.sources import files

# At or above this tree count, row-by-row traversal costs more than transferring the features to NumPy.
MANY_TREES = 32


@dataclass(frozen=True)
class AdditiveModel:
    """An additive model. ``weights`` is keyed by a subset of ``features``; splits in ``roots`` use feature indices."""

    features: Sequence[str]
    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    roots: Sequence[Split | float] = ()

    def __add__(self, other: AdditiveModel) -> AdditiveModel:
        if list(self.features) != list(other.features):
            raise ValueError("only models of the same features can be added")
        weights = {
            name: self.weights.get(name, 0) + other.weights.get(name, 0)
            for name in self.weights | other.weights
        }
        return AdditiveModel(
            self.features,
            self.intercept + other.intercept,
            weights,
            [*self.roots, *other.roots],
        )

    def __rmul__(self, factor: float) -> AdditiveModel:
        weights = {name: factor * weight for name, weight in self.weights.items()}
        roots = [scale_tree(root, factor) for root in self.roots]
        return AdditiveModel(self.features, factor * self.intercept, weights, roots)

    def first_trees(self, num_trees: int) -> AdditiveModel:
        """Return the model truncated to its first ``num_trees`` trees."""
        return replace(self, roots=self.roots[:num_trees])

    def output(self) -> str:
        """Return the model's output as a SQL expression."""
        terms = (
            f"{literal(float(weight))} * {name}"
            for name, weight in self.weights.items()
        )
        linear_sql = " + ".join([literal(self.intercept), *terms])
        if len(self.roots) < MANY_TREES:
            return " + ".join(
                [linear_sql, *(tree_to_sql(root, self.features) for root in self.roots)]
            )
        # With a plain sum of this many trees, codegen would produce a single method too large for the JVM to compile.
        trees_sql = array_of(tree_to_sql(root, self.features) for root in self.roots)
        return f"aggregate({trees_sql}, {linear_sql}, (total, leaf) -> total + leaf)"

    def with_output(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's output column. Large ensembles use a vectorised UDF that matches the SQL result exactly."""
        if len(self.roots) < MANY_TREES:
            return df.withColumns(to_column_map(**{output_col: self.output()}))
        roots = self.roots

        @arrow_udf("double")
        def score_batch(linear: pa.Array, *features: pa.Array) -> pa.Array:
            offset, *columns = (
                values.to_numpy(zero_copy_only=False) for values in (linear, *features)
            )
            return pa.array(
                sum_tree_outputs(roots, columns, offset),
                mask=linear.is_null().to_numpy(zero_copy_only=False),
            )

        input_cols = (
            F.expr(f"double({expr})")
            for expr in (self.first_trees(0).output(), *self.features)
        )
        return df.withColumn(output_col, score_batch(*input_cols))

    def outputs(self, columns: np.ndarray) -> np.ndarray:
        """Compute the model's output inside a task, from an array of shape (features, rows)."""
        weights = np.array([self.weights.get(name, 0.0) for name in self.features])
        return (
            self.intercept + weights @ columns + sum_tree_outputs(self.roots, columns)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature list as a single JSON document."""
        files.write_json(spark, f"{path}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        """Load a model written by :meth:`save`."""
        model = cls(**files.read_json(spark, f"{path}/model.json"))
        return replace(model, roots=[scale_tree(root, 1.0) for root in model.roots])
