"""Test the per-row overhead of scoring many what-if scenarios for every account."""

import numpy as np
import pytest

from patronage.churn.accounts import (
    BASE_FEATURES,
    CHURN_FEATURES,
    with_derived_features,
)
from patronage.churn.scenarios import compute_feature_sensitivity
from patronage.models.additive import MANY_TREES
from patronage.models.boosting import BoostedTrees, Boosting
from patronage.models.calibration import CalibratedClassifier, Calibrator
from patronage.session import configure_session


@pytest.fixture(scope="module")
def accounts(spark):
    """Accounts that are made up for the test."""
    feature_exprs = (
        f"pmod(hash(id, '{name}'), {70 if name == 'tenure' else 2}) AS {name}"
        for name in BASE_FEATURES
    )
    return with_derived_features(
        spark.range(0, 300, 1, 2).selectExpr(
            "string(id) AS subscriber_id", *feature_exprs
        )
    ).localCheckpoint()


@pytest.fixture(scope="module")
def model(accounts):
    label = "int(tenure < 20 + 30 * partner)"
    config = Boosting(trees=MANY_TREES, depth=1, tolerance=None)
    trees = BoostedTrees.classifier(
        accounts, ["subscriber_id"], CHURN_FEATURES, label, boosting=config
    )
    return CalibratedClassifier(
        trees, Calibrator.fit(trees.with_probability(accounts, "score"), "score", label)
    )


def test_large_ensemble_outputs_match_spark_ml(accounts, model, monkeypatch):
    def predict():
        return (
            model.trees.with_output(accounts, "output")
            .toPandas()
            .sort_values("subscriber_id")
            .output
        )

    actual = predict()
    monkeypatch.setattr("patronage.models.boosting.MANY_TREES", MANY_TREES + 1)
    np.testing.assert_allclose(actual, predict(), rtol=0, atol=1e-12)


def test_sensitivity_plan_builds_no_maps_or_vectors(accounts, model):
    plan = (
        compute_feature_sensitivity(accounts, model)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
    assert "CreateMap" not in plan and "VectorUDT" not in plan


def test_configure_session_caps_codegen_method_size_at_jit_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    configure_session(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
