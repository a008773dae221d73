"""Tests for feature contributions returned as an array column."""

from patronage.models.additive import AdditiveModel
from patronage.models.shapley import Explainer


def test_contributions_are_ordered_by_feature_name_without_per_row_sort(spark):
    df = spark.range(5).selectExpr("id AS z", "2 * id AS a", "3 * id AS m")
    explained_df = Explainer(
        AdditiveModel(["z", "a", "m"], weights={"z": 9.0, "a": -1.0}), df
    ).with_contributions(df, 1)
    assert (
        "sort_array"
        not in explained_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert (
        dict(explained_df.dtypes)["contributions"]
        == "array<struct<feature:string,contribution:double>>"
    )
    last_row = explained_df.filter("z = 4").first()
    assert last_row.contributions == [
        ("a", -4.0),
        ("m", 0.0),
        ("z", 18.0),
    ] and last_row.drivers == [("z", 4.0, 18.0)]
