"""Matrix factorisation test helpers with skewed feedback data, and a test of worker garbage collection setup."""

import gc

import numpy as np
import pyarrow as pa
import pytest
from patronage.plans.execution import settle_worker


@pytest.fixture(scope="module")
def weights():
    """Return a visitor-item weight matrix with four clusters; visitor 0 and item 0 are hot keys with no zero weights."""
    rng = np.random.default_rng(0)
    same_cluster = np.arange(120)[:, None] % 4 == np.arange(100) % 4
    matrix = (
        rng.random(same_cluster.shape) < np.where(same_cluster, 0.5, 0.01)
    ) * rng.integers(1, 4, same_cluster.shape)
    matrix[0, :] = matrix[:, 0] = 1
    return matrix


def make_feedback_df(spark, weights, visitor_id_offset=0):
    visitors, items = np.nonzero(weights)
    columns = {
        "visitor_id": visitors + visitor_id_offset,
        "item_id": items.copy(),
        "weight": weights[visitors, items],
    }
    return spark.createDataFrame(pa.table(columns))


def make_factors_df(spark, id_col, matrix):
    return spark.createDataFrame(
        pa.table(
            {id_col: range(len(matrix)), "factors": list(matrix.astype(np.float32))}
        )
    )


def collect_factor_matrix(factors_df):
    return np.array([row.factors for row in sorted(factors_df.collect())])


def test_gc_freeze_runs_only_on_workers(spark):
    def count_frozen_objects(_):
        gc.unfreeze()
        settle_worker.cache_clear()
        settle_worker()
        return gc.get_freeze_count()

    initial_freeze_count = gc.get_freeze_count()
    settle_worker()
    assert gc.get_freeze_count() <= initial_freeze_count
    assert (
        spark.sparkContext.parallelize([0], 1).map(count_frozen_objects).first()
        > 10_000
    )
