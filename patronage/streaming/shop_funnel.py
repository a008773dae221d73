"""Hourly shop funnel aggregation with watermark-bounded state and a side table for late events.

The state store holds the distinct events of open hourly windows and evicts a window once the watermark passes its end.
Spark silently drops events for closed windows, so each micro-batch also includes the raw events; any that are missing
from the stateful branch are late. Only late events are checked against storage, to separate new events from
duplicates, and the lookup reads only their weekly partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from patronage.functions.calendar import DAY_MS
from patronage.functions.sql import named, safe_divide
from patronage.offers.events import EVENT_COUNTS
from patronage.operators.skew import join_skewed_dimension
from patronage.plans.execution import materialize, run_concurrently
from patronage.sources.schemas import TABLE_SCHEMAS, to_ddl
from patronage.sources.upserts import UpsertTable
from patronage.streaming.sink import added_to_stored, work_off

_EVENT_COLUMNS = list(TABLE_SCHEMAS["visitor_events"])
_HOURLY_SCHEMA = {
    "window_start": "timestamp",
    **dict.fromkeys([*EVENT_COUNTS, "late_events"], "bigint"),
}
_WEEK_EXPR = f"event_ms div {7 * DAY_MS}"


def _flag_new_events(events_df: DataFrame, watermark_delay: str) -> DataFrame:
    """Union the deduplicated on-time events, flagged with ``is_new``, with the raw events, where ``is_new`` is null."""
    timestamped_df = events_df.select(
        "*",
        *named(
            event_time="timestamp_millis(event_ms)", batch_time="current_timestamp()"
        ),
    )
    grouped = timestamped_df.withWatermark("event_time", watermark_delay).groupBy(
        window("event_time", "1 hour"), *_EVENT_COLUMNS
    )
    on_time_df = grouped.agg(*named(is_new="min(batch_time) = max(batch_time)")).drop(
        "window"
    )
    return on_time_df.unionByName(
        events_df.select(*_EVENT_COLUMNS), allowMissingColumns=True
    )


class ShopFunnel:
    """Maintains the funnel tables under ``path``: hourly aggregates, on-time events and late events."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        log_schema = to_ddl({**TABLE_SCHEMAS["visitor_events"], "batch": "bigint"})
        self._on_time = UpsertTable(
            spark, f"{path}/on_time_events", log_schema, part=_WEEK_EXPR
        )
        self._late = UpsertTable(
            spark, f"{path}/late_events", log_schema, part=_WEEK_EXPR
        )
        self._hours = UpsertTable(
            spark,
            f"{path}/hours",
            to_ddl(_HOURLY_SCHEMA),
            ["window_start"],
            "year(window_start)",
        )

    def catch_up(self, events_df: DataFrame, watermark_delay: str = "1 hour") -> list:
        """Process all available events with the given ``watermark_delay`` and return the progress reports."""
        return work_off(
            _flag_new_events(events_df, watermark_delay), self._path, self._deliver
        )

    def hours(self) -> DataFrame:
        """Return hourly distinct event counts (including late events), late event counts and conversion rates."""
        rate_cols = named(
            cart_rate=safe_divide("carts", "views"),
            purchase_rate=safe_divide("purchases", "carts"),
        )
        return self._hours.read().select("*", *rate_cols)

    def late_events(self) -> DataFrame:
        """Return the events first seen after their window closed, with the ``batch`` they arrived in."""
        return self._late.read()

    def _unknown(self, late_df: DataFrame, batch_id: int) -> DataFrame:
        """Return late events not seen in earlier batches, ignoring rows left by a failed attempt of this batch."""
        event_times_df = late_df.select("event_ms")
        join_key = named(event=f"struct({', '.join(_EVENT_COLUMNS)})")
        log_dfs = run_concurrently(
            self._spark,
            lambda: self._on_time.read(event_times_df),
            lambda: self._late.read(event_times_df),
        )
        existing_df = (
            DataFrame.union(*log_dfs).filter(f"batch < {batch_id}").select(*join_key)
        )
        return materialize(
            join_skewed_dimension(
                late_df.select("*", *join_key), existing_df, "event", "left_anti"
            ).drop("event")
        )

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = materialize(
            batch_df.groupBy(*_EVENT_COLUMNS).agg(*named(is_new="max(is_new)"))
        )
        log_exprs = [*_EVENT_COLUMNS, f"{batch_id}L AS batch"]
        on_time_df, late_df = (
            deduplicated_df.filter(condition).selectExpr(*log_exprs)
            for condition in ("is_new", "is_new IS NULL")
        )
        late_df = late_df if late_df.isEmpty() else self._unknown(late_df, batch_id)
        new_events_df = on_time_df.selectExpr("*", "false AS is_late").union(
            late_df.selectExpr("*", "true")
        )
        by_hour = new_events_df.groupBy(
            *named(window_start="date_trunc('hour', timestamp_millis(event_ms))")
        )
        increments_df = by_hour.agg(
            *named(**EVENT_COUNTS, late_events="count_if(is_late)")
        )
        if not new_events_df.isEmpty():
            run_concurrently(
                self._spark,
                lambda: self._on_time.upsert(batch_id, on_time_df),
                lambda: self._late.upsert(batch_id, late_df),
                lambda: self._hours.upsert(
                    batch_id, added_to_stored(self._hours, increments_df)
                ),
            )
