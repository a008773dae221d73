"""Tests Shapley lookup tables shared by multiple leaves against brute-force Shapley values."""

import itertools

import numpy as np
import pandas as pd

from patronage.models.additive import AdditiveModel
from patronage.models.shapley import Explainer
from tests.test_tree_scoring import FEATURES, build_random_tree


def test_adjacent_leaves_share_lookup_table_and_preserve_shapley_values(spark):
    rng = np.random.default_rng(0)
    model = AdditiveModel(
        FEATURES, roots=[build_random_tree(rng, 3) for _ in range(10)]
    )
    feature_matrix = rng.integers(0, 10, (20, 3)).astype(float)
    df = spark.createDataFrame(pd.DataFrame(feature_matrix, columns=FEATURES))
    explainer = Explainer(model, df)
    assert len(explainer._tables) <= 2 * len(model.roots)

    for row in explainer.with_contributions(df).collect():
        expected = np.zeros(3)
        for permutation in itertools.permutations(range(3)):
            masked_inputs = feature_matrix.T.copy()
            for feature in permutation:
                previous_mean = model.outputs(masked_inputs).mean()
                masked_inputs[feature] = row[feature]
                expected[feature] += (
                    model.outputs(masked_inputs).mean() - previous_mean
                ) / 6
        np.testing.assert_allclose(
            [entry.contribution for entry in row.contributions], expected, atol=1e-12
        )
