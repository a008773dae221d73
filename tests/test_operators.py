"""Test the generic operators against brute-force references, with skewed groups and many partitions."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from patronage.functions.money import to_micros, micros_to_rounded_amount
from patronage.functions.sql import literal
from patronage.functions.statistics import equal_frequency_bin, seeded_normal
from patronage.operators.correlation import compute_correlations, with_mean_ranks
from patronage.operators.drift import compute_baselines
from patronage.operators.intervals import (
    compute_narrowest_intervals,
    compute_narrowest_intervals_for_small_groups,
)
from patronage.operators.ordering import top_per_group, with_rank, with_running_totals
from patronage.operators.paging import page_filter
from patronage.operators.quantiles import (
    collect_percentiles,
    compute_grouped_percentiles,
)
from patronage.operators.search import find_substring_matches
from patronage.operators.splits import sample_rows, split_by_time, stratified_holdout

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with a dominant group, a single-row group and one value in about half of the rows."""
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "id": rng.permutation(3000),
            "team": [
                *rng.choice(["hot", "a", "b"], 2999, p=[0.8, 0.15, 0.05]).tolist(),
                "alone",
            ],
            "x": np.where(rng.random(3000) < 0.5, 0.25, rng.normal(size=3000).round(2)),
            "amount": rng.integers(0, 9, 3000),
        }
    )


@pytest.mark.parametrize("many_groups", [False, True])
def test_ranks_match_full_sort(spark, skewed, many_groups):
    ranked = with_rank(
        spark.createDataFrame(skewed), [desc("x"), "id"], ["team"], many_groups
    ).toPandas()
    ranked = ranked.sort_values(["x", "id"], ascending=[False, True])
    assert (ranked["rank"] == ranked.groupby("team").cumcount() + 1).all()
    assert (ranked.group_size == ranked.team.map(skewed.team.value_counts())).all()


def test_ranking_spreads_skewed_value_across_partitions(spark, skewed):
    ranked_df = with_rank(spark.createDataFrame(skewed), ["x", "id"])
    partition_sizes = Counter(
        row[0] for row in ranked_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < len(skewed) / 4


def test_ranking_treats_null_key_as_its_own_group(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 3)], "team string, id int")
    assert {
        row.id: row["rank"] for row in with_rank(df, ["id"], ["team"]).collect()
    } == {1: 1, 2: 2, 3: 1}


def test_running_totals_match_cumulative_sums(spark, skewed):
    totals = with_running_totals(
        spark.createDataFrame(skewed), ["x", "id"], ["amount"], ["team"]
    ).toPandas()
    amounts = totals.sort_values(["x", "id"]).groupby("team").amount
    assert (totals.running_amount == amounts.cumsum().sort_index()).all()
    assert (totals.total_amount == amounts.transform("sum").sort_index()).all()


def test_top_per_group_limits_rows_before_shuffle(spark, skewed):
    top_df = top_per_group(spark.createDataFrame(skewed), ["team"], "x DESC, id", 3)
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
    expected = (
        skewed.sort_values(["x", "id"], ascending=[False, True]).groupby("team").head(3)
    )
    assert {row.id for row in top_df.collect()} == set(expected.id)


def test_grouped_percentiles_match_numpy(spark, skewed):
    percents = [0, 1, 25, 50, 73, 99, 100]
    actual = compute_grouped_percentiles(
        spark.createDataFrame(skewed), ["team"], ["x", "amount"], percents
    ).collect()
    assert len(actual) == 8
    for row in actual:
        expected = np.percentile(skewed[skewed.team == row.team][row.measure], percents)
        np.testing.assert_allclose(row.percentiles, expected, atol=1e-12)


def test_column_percentiles_match_numpy_on_extreme_distributions(spark, skewed):
    rng, size = np.random.default_rng(2), len(skewed)
    pdf = skewed[["x", "amount"]].assign(
        wide=rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-300, 300, size),
        crowded=np.where(
            rng.random(size) < 0.98, 1e15 + rng.integers(0, 500, size), 1.01e15
        ),
        nested=1 + 0.5 ** rng.uniform(0, 52, size),
        gappy=np.where(
            rng.random(size) < 0.3, np.nan, rng.choice([-0.0, 0.0, -2.5], size)
        ),
    )
    percents = [0, 1, 25, 50, 73, 99, 100]
    for column, actual in collect_percentiles(
        spark.createDataFrame(pdf), list(pdf), percents
    ).items():
        np.testing.assert_allclose(
            actual,
            np.nanpercentile(pdf[column], percents),
            rtol=1e-11 if column == "wide" else 1e-15,
            atol=1e-13,
        )


def test_percentile_at_integer_rank_is_exact(spark):
    df = spark.range(11).selectExpr("id / 10 AS x", "double(NULL) AS nothing")
    assert collect_percentiles(df, ["x", "nothing"], [30, 70]) == {
        "x": [0.3, 0.7],
        "nothing": [None, None],
    }


def test_equal_frequency_bins_match_pandas_qcut(spark):
    for size in (1, 2, 7, 563):
        bins = (
            spark.range(1, size + 1)
            .selectExpr(equal_frequency_bin("id", str(size), 10))
            .toPandas()
            .iloc[:, 0]
        )
        assert list(bins) == (
            list(pd.qcut(np.arange(size), 10, labels=False) + 1) if size > 1 else [1]
        )


def test_narrowest_intervals_match_brute_force(spark, skewed):
    for row in compute_narrowest_intervals(
        spark.createDataFrame(skewed), ["team"], "x", ["id"], decimals=9
    ).collect():
        draws = sorted(skewed[skewed.team == row.team].x)
        span = 94 * len(draws) // 100
        _, low, high = min(
            (round(high - low, 9), low, high) for low, high in zip(draws, draws[span:])
        )
        assert (row.draws, row.low, row.high) == (len(draws), low, high)
        assert row.mean == pytest.approx(np.mean(draws))


def test_mean_ranks_and_correlations_match_pandas(spark, skewed):
    df = spark.createDataFrame(skewed.assign(flat=0.1))
    ranked = with_mean_ranks(df, ["x"], ["team"]).toPandas()
    assert (ranked.x_rank == ranked.groupby("team").x.rank()).all()
    actual = {
        (row.measure_a, row.measure_b): row.correlation
        for row in compute_correlations(df, ["x", "flat", "amount"]).collect()
    }
    assert actual == {
        ("amount", "flat"): None,
        ("flat", "x"): None,
        ("amount", "x"): pytest.approx(skewed.x.corr(skewed.amount)),
    }


def test_holdout_has_exact_size_and_ignores_row_order(spark, skewed):
    def collect_holdout(pdf, num_partitions):
        df = spark.createDataFrame(pdf).repartition(num_partitions)
        return set(
            stratified_holdout(df, "team", "id")
            .where("split = 'test'")
            .select("team", "id")
            .collect()
        )

    holdout = collect_holdout(skewed, 1)
    assert holdout == collect_holdout(skewed[::-1], 5)
    assert Counter(row.team for row in holdout) == +Counter(
        {team: round(n / 5) for team, n in Counter(skewed.team).items()}
    )


def test_sampling_is_deterministic_by_key(spark):
    def sample(num_rows, num_partitions):
        return sample_rows(
            spark.range(num_rows, numPartitions=num_partitions), ["id"], 40
        ).collect()

    assert sample(50_000, 1) == sample(50_000, 9)
    assert [len(sample(num_rows, 3)) for num_rows in (0, 7, 50_000)] == [0, 7, 40]


def test_time_split_clamps_to_month_end_and_assigns_midpoint_to_validation(spark):
    expected = {
        datetime(2020, 1, 31, 9): "train",
        datetime(2020, 2, 29, 8): "train",
        datetime(2020, 2, 29, 9): "validation",
        datetime(2020, 3, 1, 9): "validation",
        datetime(2020, 3, 2, 9): "test",
        datetime(2020, 3, 31, 9): "unused",
    }
    times_df = spark.createDataFrame(
        [(str(time),) for time in expected], "text string"
    ).selectExpr("text", "timestamp(text) AS time")
    actual = split_by_time(times_df, "time", 1, 2).collect()
    assert {datetime.fromisoformat(row.text): row.split for row in actual} == expected


def test_substring_search_returns_each_key_once(spark):
    texts = {f"k{number:03d}": f"{number * number}a{number}" for number in range(200)}
    fragments = ["", "1", "00", "a1", "zz", "1" * 40]
    matches_df = find_substring_matches(
        spark.createDataFrame(
            [(fragment,) for fragment in [*fragments, "1", None]], "fragment string"
        ),
        spark.createDataFrame(list(texts.items()), "key string, text string"),
        count=7,
    )
    expected = {
        fragment: [key for key, text in texts.items() if fragment in text][:7]
        for fragment in fragments
    }
    assert dict(matches_df.collect()) == {
        fragment: keys for fragment, keys in expected.items() if keys
    }


def test_psi_is_zero_on_baseline_and_increases_with_shift(spark, skewed):
    df = spark.createDataFrame(skewed)
    baseline = compute_baselines(df, ["x"])["x"]
    psi_same, psi_near, psi_far = df.selectExpr(
        *(baseline.psi(f"(x + {shift})") for shift in (0, 0.05, 1))
    ).first()
    assert psi_same == 0 < psi_near < psi_far


@pytest.mark.parametrize("listing, page_no", [("Nobody", 1), ("all", 0)])
def test_page_filter_rejects_invalid_listing_or_page(listing, page_no):
    with pytest.raises(ValueError):
        page_filter(["Loyal"], listing, page_no)


def test_literals_round_trip_with_quotes_and_backslashes(spark):
    values = ["it's", "a\\b", "\\'", "two\nlines", 1e-300, 0.1, 2**62, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_money_sums_round_exact_half_cents_up(spark):
    assert (
        spark.range(1005)
        .selectExpr(micros_to_rounded_amount(f"sum({to_micros('0.001D')})"))
        .first()[0]
        == 1.01
    )


def test_seeded_normal_follows_standard_normal_distribution(spark):
    samples_df = spark.range(50_000).selectExpr(f"{seeded_normal(42, 'id')} AS z")
    assert list(
        samples_df.selectExpr("avg(z)", "stddev(z)", "avg(int(z > 1.96))").first()
    ) == pytest.approx([0, 1, 0.025], abs=0.012)


def test_small_group_intervals_match_rank_based_intervals_with_nulls(spark):
    samples_df = spark.range(600).selectExpr(
        "id",
        "int(log2(id + 1)) AS team",
        "if(id % 41 = 0, NULL, hash(id) % 50 / 4) AS x",
    )
    expected = compute_narrowest_intervals(samples_df, ["team"], "x", ["id"])
    assert sorted(
        compute_narrowest_intervals_for_small_groups(
            samples_df, ["team"], "x"
        ).collect()
    ) == sorted(expected.collect())
