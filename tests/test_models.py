"""Tests the shared models, calibrator and Shapley explainer against their mathematical definitions."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from patronage.models.additive import AdditiveModel
from patronage.models.boosting import BoostedTrees, Boosting, prepare_training_rows
from patronage.models.calibration import Calibrator
from patronage.models.logistic import fit_logistic
from patronage.models.newton import finite_difference_derivatives, minimise
from patronage.models.shapley import Explainer, feature_importance
from patronage.operators.rules import DataCheckError
from tests.support import assert_additive

FEATURES = ["a", "b", "c", "constant"]
SMALL_BOOSTING_PARAMS = Boosting(
    trees=3, depth=4, rate=1.0, tolerance=None, min_leaf_rows=5
)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    a = rng.normal(size=8000)
    b = rng.integers(0, 2, 8000).astype(float)
    c = rng.uniform(0, 5000, 8000)
    label = (rng.random(8000) < 1 / (1 + np.exp(1 - 2 * a * b - c / 3000))).astype(int)
    return pd.DataFrame(
        {"id": range(8000), "a": a, "b": b, "c": c, "constant": 1.0, "label": label}
    )


@pytest.fixture(
    scope="module",
    params=[BoostedTrees.classifier, BoostedTrees.regressor],
    ids=["classifier", "regressor"],
)
def trees(request, spark, rows):
    return request.param(
        spark.createDataFrame(rows),
        ["id"],
        FEATURES,
        "label",
        boosting=SMALL_BOOSTING_PARAMS,
    )


def outputs(spark, model, rows):
    return (
        model.with_output(spark.createDataFrame(rows), "output")
        .toPandas()
        .output.to_numpy()
    )


@pytest.mark.parametrize("blended", [False, True], ids=["trees", "blend"])
def test_contributions_equal_shapley_values_over_all_coalitions(
    spark, rows, trees, blended
):
    if blended:
        trees = 0.7 * trees.terms + -2 * AdditiveModel(
            FEATURES, 3.0, {"a": 0.5, "c": -0.001}
        )
    background, instances = rows[:15], rows[100:104]
    contributions_df = Explainer(
        trees, spark.createDataFrame(background)
    ).contributions(spark.createDataFrame(instances), ["id"])
    contributions = contributions_df.toPandas()
    assert_additive(contributions, "id", FEATURES)

    coalitions = [
        frozenset(subset)
        for size in range(5)
        for subset in itertools.combinations(FEATURES, size)
    ]
    cases = list(itertools.product(instances.id, coalitions))
    masked_inputs = pd.concat(
        background.assign(**{name: rows[name][row_id] for name in subset})
        for row_id, subset in cases
    )
    coalition_values = dict(
        zip(
            cases,
            outputs(spark, trees, masked_inputs).reshape(len(cases), -1).mean(axis=1),
        )
    )
    for row in contributions.itertuples():
        weighted_marginals = [
            (
                coalition_values[row.id, subset | {row.feature}]
                - coalition_values[row.id, subset]
            )
            / (4 * math.comb(3, len(subset)))
            for subset in coalitions
            if row.feature not in subset
        ]
        assert row.contribution == pytest.approx(sum(weighted_marginals), abs=1e-12)
    assert feature_importance(contributions_df).collect()[-1][:3] == (4, "constant", 0)


def test_trees_parsed_from_node_table_match_spark_ml(spark, rows, trees):
    def predict_tree(node, values):
        while isinstance(node, tuple):
            node = (
                node.at_most if values[node.feature] <= node.threshold else node.above
            )
        return node

    predictions = [
        sum(predict_tree(root, values) for root in trees.roots)
        for values in rows[list(FEATURES)].to_numpy()
    ]
    np.testing.assert_allclose(predictions, outputs(spark, trees, rows), atol=1e-12)


def test_boosting_continues_while_validation_loss_improves_and_stops_early_on_noise(
    spark,
):
    df = spark.range(3000).selectExpr(
        "id", "id % 30 AS x", "pow(x, 2) AS curve", "hash(id) % 2 AS noise"
    )
    curve_tree_count, noise_tree_count = (
        BoostedTrees.regressor(
            df, ["id"], ["x"], label, Boosting(trees=12, depth=1)
        ).ensemble.getNumTrees
        for label in ("curve", "noise")
    )
    assert curve_tree_count == 12 and noise_tree_count < 6


def test_early_stopping_tolerates_loss_spike_and_selects_first_near_best_iteration():
    config = Boosting(patience=3, tolerance=0.01)
    losses = [9, 8, 8.5, 8.2, 7, 6.99, 7.1, 6.98]
    assert [
        config.has_levelled_off(losses[:num_trees]) for num_trees in range(1, 9)
    ] == [False] * 7 + [True]
    assert config.first_near_best(losses) == 4


def test_default_config_also_trains_on_validation_rows(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 20 AS x", "x + hash(id) % 3 AS y", "0 AS z"
    )
    validation_ids = [
        int(row.label)
        for row in prepare_training_rows(df, ["id"], ["x"], "id")
        .where("held_back")
        .collect()
    ]
    flagged_df = df.withColumn("z", df.id.isin(validation_ids[:40]).cast("int"))
    model = BoostedTrees.regressor(flagged_df, ["id"], ["x", "z"], "y + 9 * z")
    error = (
        model.with_output(flagged_df, "output")
        .where("z = 1")
        .selectExpr("avg(y + 9 - output)")
        .first()[0]
    )
    assert 5 < model.ensemble.getNumTrees < 300 and abs(error) < 2


def test_blended_model_predictions_match_in_sql_numpy_and_after_reload(
    spark, rows, trees, tmp_path
):
    blend = 2 * trees.terms + AdditiveModel(FEATURES, 1.0, {"a": -3.0})
    sample = rows[:50]
    blend.save(spark, str(tmp_path))
    expected = 2 * outputs(spark, trees, sample) + 1 - 3 * sample.a
    np.testing.assert_allclose(
        outputs(spark, AdditiveModel.load(spark, str(tmp_path)), sample),
        expected,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        blend.outputs(sample[FEATURES].to_numpy().T), expected, atol=1e-12
    )


def test_save_and_load_preserves_predictions(spark, rows, trees, tmp_path):
    trees.save(spark, str(tmp_path))
    assert (
        outputs(spark, BoostedTrees.load(spark, str(tmp_path)), rows[:50])
        == outputs(spark, trees, rows[:50])
    ).all()


def test_training_is_independent_of_partitioning(spark, rows):
    doubled = pd.concat([rows, rows.assign(id=rows.id + len(rows), a=-rows.a)])
    first, second = (
        BoostedTrees.classifier(
            spark.createDataFrame(ordered_rows).repartition(num_partitions),
            ["id"],
            FEATURES,
            "label",
            boosting=SMALL_BOOSTING_PARAMS,
        )
        for ordered_rows, num_partitions in ((doubled, 1), (doubled[::-1], 7))
    )
    np.testing.assert_allclose(
        outputs(spark, first, rows[:500]),
        outputs(spark, second, rows[:500]),
        atol=1e-12,
    )


def test_training_on_empty_input_raises(spark, rows):
    with pytest.raises(DataCheckError):
        BoostedTrees.classifier(
            spark.createDataFrame(rows).limit(0), ["id"], FEATURES, "label"
        )


def test_logistic_weights_zero_the_penalised_gradient(spark, rows):
    collinear = rows.assign(twin=rows.b)
    model = fit_logistic(spark.createDataFrame(collinear), [*FEATURES, "twin"], "label")
    probabilities = (
        spark.createDataFrame(collinear)
        .selectExpr(model.probability())
        .toPandas()
        .iloc[:, 0]
    )
    assert (probabilities - rows.label).sum() == pytest.approx(0, abs=1e-5)
    for feature, weight in model.weights.items():
        gradient = (probabilities - rows.label) @ collinear[feature] + weight
        assert gradient / collinear[feature].abs().max() == pytest.approx(0, abs=1e-5)


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_model_fit_on_single_class_predicts_that_class(spark, rows, label):
    df = spark.createDataFrame(rows[:5].assign(label=label))
    assert (
        df.selectExpr(fit_logistic(df, FEATURES, "label").probability()).first()[0]
        == label
    )


@pytest.mark.usefixtures("many_partitions")
def test_calibrator_matches_isotonic_max_min_formula(spark):
    rng = np.random.default_rng(1)
    scores = rng.integers(10, 50, 400) / 64
    samples = pd.DataFrame(
        {"score": scores, "outcome": (rng.random(400) < scores).astype(int)}
    )
    score_stats = samples.groupby("score").outcome.agg(["sum", "count"])
    positives = score_stats["sum"].to_numpy()
    counts = score_stats["count"].to_numpy()
    fitted = [
        max(
            min(
                positives[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, len(score_stats) + 1)
            )
            for low in range(i + 1)
        )
        for i in range(len(score_stats))
    ]
    calibrator = Calibrator.fit(spark.createDataFrame(samples), "score", "outcome")
    result = calibrator.apply(
        spark.range(129).selectExpr("id / 128 AS score"), "score", "calibrated"
    ).toPandas()
    np.testing.assert_allclose(
        result.calibrated,
        np.interp(result.score, score_stats.index, fitted),
        atol=1e-12,
    )


def test_calibrator_fit_on_empty_input_returns_null(spark, tmp_path):
    scores_df = spark.range(2).selectExpr("id / 2 AS score", "1 AS outcome")
    Calibrator.fit(scores_df.limit(0), "score", "outcome").save(spark, str(tmp_path))
    assert (
        Calibrator.load(spark, str(tmp_path))
        .apply(scores_df, "score", "calibrated")
        .first()
        .calibrated
        is None
    )


def test_newton_converges_on_rosenbrock_function():
    objective = finite_difference_derivatives(
        lambda points: (1 - points[:, 0]) ** 2
        + 10 * (points[:, 1] - points[:, 0] ** 2) ** 2
    )
    solution, converged = minimise(objective, np.array([-1.2, 2.0]), longest_step=1.0)
    assert converged and list(solution) == pytest.approx([1, 1], abs=1e-5)


def test_subsampled_trees_are_independent_of_row_order(spark, rows):
    config = Boosting(trees=3, row_share=0.8, feature_share=0.8)
    first, second = (
        BoostedTrees.classifier(
            spark.createDataFrame(ordered_rows),
            ["id"],
            FEATURES,
            "label",
            boosting=config,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first.roots == second.roots and first.ensemble.getSubsamplingRate() == 0.8
