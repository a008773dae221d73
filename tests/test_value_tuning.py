"""Tests for CLV model hyperparameter tuning."""

import numpy as np
import pytest

from patronage.models.tuning import build_search_space
from patronage.value import jobs, tuning


def test_folds_are_stratified_by_revenue_and_deterministic(spark, many_partitions):
    customers = spark.range(50).selectExpr(
        "id AS customer_id", "double(greatest(id - 19, 0)) AS clv_12m"
    )
    assignments = (
        tuning.assign_stratified_folds(customers).orderBy("customer_id").toPandas()
    )
    assert list(assignments.fold[:20].value_counts()) == [4] * 5
    assert all(
        set(stratum) == set(tuning.FOLDS)
        for stratum in assignments.fold[20:].to_numpy().reshape(-1, 5)
    )
    assert assignments.equals(
        tuning.assign_stratified_folds(customers.repartition(7))
        .orderBy("customer_id")
        .toPandas()
    )
