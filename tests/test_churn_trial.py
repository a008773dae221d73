"""Tests that churn training runs the early-stopping trial alongside the model and stores its result for reuse."""

import pytest

from patronage.churn import stages
from patronage.models.boosting import Boosting
from patronage.plans.run import Run


def test_training_persists_early_stopping_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "patronage.churn.model.sized_for_churn",
        lambda *_: pytest.fail("a trial ran on its own"),
    )
    model = stages.churn_model(Run(spark, awkward_dir, str(tmp_path)))
    monkeypatch.setattr(
        Boosting, "sized", lambda *_: pytest.fail("a finished trial was run again")
    )
    stored_config = stages.boosting(Run(spark, awkward_dir, str(tmp_path)))
    assert (stored_config.trees, stored_config.tolerance) == (
        model.trees.ensemble.getNumTrees,
        None,
    )
