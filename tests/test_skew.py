"""Tests that AQE splits skewed join partitions, with auto-broadcast off and thresholds scaled to the test data."""

import pytest

from patronage.churn.lookup import resolve_accounts
from patronage.offers import events
from patronage.operators.correlation import with_mean_ranks
from patronage.operators.skew import broadcast_if_small, join_skewed_dimension
from patronage.send_time.engagement import look_up_customers

NUM_ROWS = 30_000
SKEWED_KEY_EXPR = "if(id % 3 = 0, 1, id)"


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    for size_setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{size_setting}", "4k")
    return session


def numbers(session, *columns):
    return session.range(NUM_ROWS, numPartitions=6).selectExpr(*columns)


def get_executed_plan(df, expected_rows=NUM_ROWS):
    assert len(df.toArrow()) == expected_rows
    return df._jdf.queryExecution().executedPlan().toString()


def assert_skew_join_applied(df, expected_rows=NUM_ROWS):
    assert "skew=true" in get_executed_plan(df, expected_rows)


@pytest.mark.parametrize("width, is_broadcast", [(5, True), (50, False)])
def test_broadcast_depends_on_size_in_bytes(cluster, width, is_broadcast):
    keys_df = numbers(cluster, f"lpad(id, {width}, '0') AS key")
    joined_df = keys_df.join(broadcast_if_small(keys_df, limit=40 * NUM_ROWS), "key")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_skew_join_applies_to_unmaterialized_aggregate(cluster):
    facts_df = numbers(cluster, f"{SKEWED_KEY_EXPR} AS key", "xxhash64(id) AS payload")
    assert_skew_join_applied(
        join_skewed_dimension(facts_df, facts_df.groupBy("key").count(), "key")
    )


def test_implicit_feedback_handles_skewed_visitor_id(cluster):
    count_exprs = ("id % 7 AS views", "id % 5 + 1 AS carts", "id % 2 AS purchases")
    assert_skew_join_applied(
        events.build_implicit_feedback(
            numbers(
                cluster,
                f"{SKEWED_KEY_EXPR} AS visitor_id",
                "id AS item_id",
                *count_exprs,
                "id AS last_ms",
            )
        )
    )


def test_customer_lookup_handles_skewed_customer_id(cluster):
    requests_df = numbers(
        cluster, "xxhash64(id) AS request_id", f"string({SKEWED_KEY_EXPR}) AS typed_id"
    )
    segments_df = numbers(
        cluster,
        "id AS customer_id",
        "'Loyal' AS rfm_segment",
        "1 AS recency_days",
        "9 AS frequency",
    )
    sends_df = numbers(
        cluster, "id AS customer_id", "1 AS opened", "0 AS clicked", "0 AS purchased"
    )
    assert_skew_join_applied(look_up_customers(requests_df, segments_df, sends_df))


def test_account_lookup_handles_skewed_subscriber_id(cluster):
    requests_df = numbers(
        cluster,
        "xxhash64(id) AS request_id",
        f"format_string('0000-%05d', {SKEWED_KEY_EXPR}) AS typed_id",
    )
    assert_skew_join_applied(
        resolve_accounts(
            requests_df,
            numbers(cluster, "format_string('0000-%05d', id) AS subscriber_id"),
        )
    )


def test_mean_ranks_handle_skewed_values(cluster):
    assert_skew_join_applied(
        with_mean_ranks(
            numbers(
                cluster, "xxhash64(id) AS customer_id", f"{SKEWED_KEY_EXPR} AS spend"
            ),
            ["spend"],
        )
    )
