"""Tests for the one-pass send log cleaning shared by the monthly send-time versions."""

import datetime

import pytest
from patronage.send_time.sends import get_earliest_valid_sends


def test_deduplication_keeps_earliest_valid_send_per_campaign_id(spark):
    timestamps = [
        datetime.datetime(2010, 5, 3, 9),
        None,
        datetime.datetime(2010, 1, 4, 9),
    ]
    sends_df = spark.createDataFrame(
        [("c1", 7, timestamp, 9, 0, 0, 0, 0, "email") for timestamp in timestamps],
        "campaign_id string, customer_id long, send_datetime timestamp, send_hour int, send_dow int, "
        "opened int, clicked int, purchased int, channel string",
    )
    assert [
        send.send_datetime for send in get_earliest_valid_sends(sends_df).collect()
    ] == timestamps[-1:]
