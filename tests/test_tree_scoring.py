"""Tests that batch scoring, used for large tree ensembles, matches SQL scoring of the same trees."""

import numpy as np
import pytest

from patronage.models.additive import MANY_TREES, AdditiveModel
from patronage.models.trees import Split, evaluate_tree, sum_tree_outputs

FEATURES = ["a", "b", "c"]


def build_random_tree(rng, depth):
    if not depth:
        return float(rng.normal())
    return Split(
        int(rng.integers(3)),
        float(rng.integers(9)),
        build_random_tree(rng, depth - 1),
        build_random_tree(rng, depth - 1),
    )


def test_large_ensemble_matches_sql_exactly_without_interpreted_lambdas(spark):
    rng = np.random.default_rng(0)
    model = AdditiveModel(
        FEATURES,
        0.3,
        {"a": 0.7},
        [build_random_tree(rng, i % 4) for i in range(MANY_TREES)],
    )
    feature_exprs = (
        "nullif(id % 11, 3) AS a",
        "nullif(id % 7, 2) AS b",
        "if(id % 5 = 0, double('NaN'), id % 13 / 2) AS c",
    )
    scored_df = model.with_output(spark.range(1000).selectExpr(*feature_exprs), "found")
    assert (
        "lambdafunction"
        not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    )
    actual, expected = zip(*scored_df.selectExpr("found", model.output()).collect())
    assert actual == expected and None in actual


@pytest.mark.parametrize("trees, depth", [(8, 3), (MANY_TREES - 1, 5)])
def test_small_ensemble_is_compiled_and_matches_batch_scoring_exactly(
    spark, trees, depth
):
    rng = np.random.default_rng(0)
    model = AdditiveModel(
        FEATURES, 0.3, {"a": 0.7}, [build_random_tree(rng, depth) for _ in range(trees)]
    )
    features_df = spark.range(1000).selectExpr(
        "id % 11 AS a", "nullif(id % 7, 2) AS b", "id % 13 / 2 AS c"
    )
    scored_df = model.with_output(features_df, "found")
    assert (
        "lambdafunction"
        not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    )
    *columns, actual = scored_df.toPandas().to_numpy(float).T
    np.testing.assert_array_equal(
        actual, sum_tree_outputs(model.roots, columns, 0.3 + 0.7 * columns[0])
    )


@pytest.mark.parametrize("depth", [0, 3, 8, 9])
def test_batch_scoring_matches_per_tree_evaluation_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    roots = [build_random_tree(rng, depth) for _ in range(3)]
    columns = rng.integers(0, 10, (3, 500)).astype(float)
    np.testing.assert_array_equal(
        sum_tree_outputs(roots, columns),
        sum(evaluate_tree(root, columns) for root in roots),
    )
