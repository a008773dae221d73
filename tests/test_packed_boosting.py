"""Test gradient boosting on packed bins against Spark ML's implementation."""

from threading import Event

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier

from patronage.models.boosting import (
    BoostedTrees,
    Boosting,
    fit_ensembles,
    prepare_training_rows,
)
from patronage.models.packed_boosting import (
    PackedRows,
    _Booster,
    _Chunk,
    _Tree,
    _derive_sibling_histograms,
    packed,
)

FEATURES = ["wide", "positive", "steps", "flag", "constant"]


@pytest.mark.parametrize("count, kind", [(24_000, "classifier"), (3000, "regressor")])
def test_packed_boosting_matches_spark_ml_without_calling_its_fit(
    spark, monkeypatch, tmp_path, count, kind
):
    rng = np.random.default_rng(0)
    columns = [
        rng.normal(size=count),
        rng.lognormal(size=count),
        rng.integers(0, 40, count),
        rng.integers(0, 2, count),
        3,
    ]
    pdf = pd.DataFrame(dict(zip(FEATURES, columns))).reset_index()
    pdf["y"] = (
        np.sin(2 * pdf.wide)
        + pdf.flag * pdf.steps / 20
        - np.log(pdf.positive)
        + rng.normal(size=count)
    )
    df = spark.createDataFrame(pdf)
    config = Boosting(trees=10, patience=2, rate=0.4, tolerance=0.005)
    target_exprs = (
        ["int(y > 1)", "if(y > 1, 2.77, 1)"] if kind == "classifier" else ["y"]
    )

    def fit_model():
        return getattr(BoostedTrees, kind)(
            df, ["index"], FEATURES, *target_exprs, boosting=config
        )

    def predict(model):
        return model.with_output(df, "output").toPandas().sort_values("index").output

    expected = fit_model()
    monkeypatch.setattr("patronage.models.boosting._FEWEST_PACKED_ROWS", count)
    monkeypatch.delattr(Boosting, "_fit")
    fit_model().save(spark, str(tmp_path))
    actual = BoostedTrees.load(spark, str(tmp_path))
    assert actual.ensemble.getNumTrees == expected.ensemble.getNumTrees
    np.testing.assert_allclose(predict(actual), predict(expected), atol=1e-9)
    np.testing.assert_allclose(
        actual.terms.outputs(pdf[FEATURES].to_numpy().T), predict(expected), atol=1e-9
    )


def test_histogram_subtraction_aggregates_at_most_half_the_rows_below_root():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, 1000)
    weights = rng.random(1000)
    booster = _Booster([np.arange(7) + 0.5], classifies=False)
    chunk = _Chunk(
        False, bins[None].astype(np.uint16), bins**2.0, weights, np.zeros(1000)
    )
    ((_, root_histograms),) = booster.sums((), _Tree(), True, [chunk])
    tree = booster.deepened(_Tree(), root_histograms, 20)
    ((_, child_histograms),) = booster.sums((), tree, True, [chunk])
    assert 0 < child_histograms[0].sum() <= 500

    _, split_bin = tree.levels[0][0]
    row_stats = np.ones(1000), weights, 2 * weights * bins**2
    expected = [
        np.bincount(8 * (bins > split_bin) + bins, stat, 16).reshape(2, 1, 8)
        for stat in row_stats
    ]
    np.testing.assert_allclose(
        _derive_sibling_histograms(tree, child_histograms, root_histograms), expected
    )


def test_fit_ensembles_bins_rows_once_and_matches_separate_fits(spark, monkeypatch):
    monkeypatch.setattr("patronage.models.boosting._FEWEST_PACKED_ROWS", 0)
    df = spark.range(2000).selectExpr(
        "id",
        "id % 17 AS a",
        "id % 29 AS b",
        "int(id % 17 + id % 29 + id % 7 > 25) AS y",
    )
    train_df = prepare_training_rows(df, ["id"], ["a", "b"], "y")
    configs = [
        Boosting(trees=9, depth=1, rate=0.3, tolerance=None),
        Boosting(trees=3, depth=2, rate=0.1, tolerance=None),
    ]
    expected = [
        BoostedTrees(config.fit(GBTClassifier, train_df), ["a", "b"]).roots
        for config in configs
    ]

    original_chunks = _Booster.chunks
    binning_calls = []
    monkeypatch.setattr(
        _Booster,
        "chunks",
        lambda *args: binning_calls.append(1) or original_chunks(*args),
    )
    assert [
        BoostedTrees(ensemble, ["a", "b"]).roots
        for ensemble in fit_ensembles(configs, GBTClassifier, train_df)
    ] == expected
    assert len(binning_calls) == 1


@pytest.fixture(scope="module")
def noisy_frame(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, 12, (30_000, 3)), columns=["a", "b", "c"]
    ).reset_index()
    pdf["y"] = (
        np.sin(pdf.a) + pdf.b * pdf.c / 60 + rng.logistic(size=len(pdf)) > 1
    ).astype(int)
    return spark.createDataFrame(pdf)


def test_most_trees_take_a_single_pass(noisy_frame, monkeypatch):
    monkeypatch.setattr("patronage.models.boosting._FEWEST_PACKED_ROWS", 0)
    train_df = prepare_training_rows(noisy_frame, ["index"], ["a", "b", "c"], "y")
    original_collect = RDD.collect
    collect_calls = []
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collect_calls.append(1) or original_collect(rdd)
    )
    assert (
        Boosting(trees=20, depth=3, tolerance=None)
        .fit(GBTClassifier, train_df)
        .getNumTrees
        == 20
    )
    assert 20 < len(collect_calls) < 35


@pytest.mark.parametrize("depth", [1, 2, 3, 5])
def test_trees_match_spark_ml_despite_mispredicted_splits(
    noisy_frame, monkeypatch, depth
):
    def fit_and_predict():
        config = Boosting(trees=4, depth=depth, tolerance=None)
        model = BoostedTrees.classifier(
            noisy_frame, ["index"], ["a", "b", "c"], "y", boosting=config
        )
        return model.terms.outputs(np.indices((12, 12, 12)).reshape(3, -1))

    def make_random_histograms(_, tree):
        return 1e4 * rng.random((3, len(tree.values), 3, 16))

    expected = fit_and_predict()
    rng = np.random.default_rng(0)
    monkeypatch.setattr("patronage.models.boosting._FEWEST_PACKED_ROWS", 0)
    monkeypatch.setattr(
        "patronage.models.packed_boosting._Forecast._estimate", make_random_histograms
    )
    np.testing.assert_allclose(fit_and_predict(), expected, atol=1e-9)


def test_packing_uses_larger_partitions_to_limit_task_count(noisy_frame, monkeypatch):
    monkeypatch.setattr("patronage.models.packed_boosting._ROWS_PER_TASK", 2000)
    train_df = prepare_training_rows(
        noisy_frame, ["index"], ["a", "b", "c"], "y"
    ).repartition(16)
    with packed(train_df, True, False, 42) as packed_rows:
        assert packed_rows.chunks.getNumPartitions() == 12
        assert packed_rows.chunks.map(lambda chunk: len(chunk.margins)).sum() == 30_000


def test_ensembles_train_concurrently_with_early_stopping_and_use_its_tree_count(
    noisy_frame, monkeypatch
):
    monkeypatch.setattr("patronage.models.boosting._FEWEST_PACKED_ROWS", 20_000)
    features = ["a", "b", "c"]
    config = Boosting(trees=8, depth=2, patience=2, rate=0.5, tolerance=0.01)
    train_dfs = [
        prepare_training_rows(
            noisy_frame.where(f"index < {count}"), ["index"], features, "y"
        )
        for count in (30_000, 900)
    ]
    tuned_config = config.sized(GBTClassifier, train_dfs[0])
    expected = [
        BoostedTrees(tuned_config.fit(GBTClassifier, train_df), features).roots
        for train_df in train_dfs
    ]
    original_grow = PackedRows.grow
    final_fit_started = Event()

    def synchronised_grow(*args):
        for tree_index, (root, loss) in enumerate(original_grow(*args)):
            if loss is None:
                final_fit_started.set()
            assert not tree_index or final_fit_started.wait(60)
            yield root, loss

    monkeypatch.setattr(PackedRows, "grow", synchronised_grow)
    assert [
        BoostedTrees(ensemble, features).roots
        for ensemble in config.fit_alike(GBTClassifier, *train_dfs)
    ] == expected
    assert 1 < tuned_config.trees < 8


def test_early_stopping_failure_propagates_without_deadlock(noisy_frame, monkeypatch):
    monkeypatch.setattr(Boosting, "sized", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        BoostedTrees.classifier(noisy_frame, ["index"], ["a", "b", "c"], "y")
