"""Day indexing and visitor-item activity aggregates for the shop's event log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from patronage.functions.calendar import DAY_MS
from patronage.functions.sql import named
from patronage.operators.skew import join_skewed_dimension

IS_VIEW, IS_CART, IS_PURCHASE = (
    f"event_type = '{event_type}'"
    for event_type in ("view", "addtocart", "transaction")
)
EVENT_COUNTS = {
    "views": f"count_if({IS_VIEW})",
    "carts": f"count_if({IS_CART})",
    "purchases": f"count_if({IS_PURCHASE})",
}
SUMMED_COUNTS = {name: f"sum({name})" for name in EVENT_COUNTS}
VISITOR_ITEM_KEY = ["visitor_id", "item_id"]

HISTORY_DAYS, OUTCOME_DAYS = 120, 15
IS_COLD_START = "views + carts + purchases < 5"


@dataclass(frozen=True)
class ShopCalendar:
    """Indexes the UTC dates of an event log, with day 1 being the date of the earliest event."""

    start_ms: int

    @classmethod
    def of(cls, events_df: DataFrame) -> ShopCalendar:
        """Build the calendar for an event log."""
        (earliest_ms,) = events_df.selectExpr("coalesce(min(event_ms), 0)").first()
        return cls(earliest_ms - earliest_ms % DAY_MS)

    def end_of(self, day: int) -> int:
        """Return the exclusive end of ``day`` in epoch milliseconds."""
        return self.start_ms + day * DAY_MS

    def days(self, first_day: int, last_day: int) -> str:
        """Return a SQL predicate matching events from ``first_day`` to ``last_day``, inclusive."""
        return f"event_ms >= {self.end_of(first_day - 1)} AND event_ms < {self.end_of(last_day)}"


def latest_event_time(events_df: DataFrame) -> Column:
    """Return the timestamp of the latest event as a scalar subquery."""
    return events_df.selectExpr("max(event_ms)").scalar()


def filter_last_days(events_df: DataFrame, days: int) -> DataFrame:
    """Keep events within ``days`` 24-hour periods of the latest event. The cutoff is pushed down to the file scan."""
    (latest_ms,) = events_df.selectExpr("coalesce(max(event_ms), 0)").first()
    return events_df.filter(f"event_ms >= {latest_ms - days * DAY_MS}")


def aggregate_pair_activity(events_df: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate their counts and timestamps per visitor-item pair."""
    last_event_exprs = {
        f"last_{name}_ms": f"max(if({condition}, event_ms, NULL))"
        for name, condition in (
            ("view", IS_VIEW),
            ("cart", IS_CART),
            ("purchase", IS_PURCHASE),
        )
    }
    return (
        events_df.distinct()
        .groupBy(*VISITOR_ITEM_KEY)
        .agg(
            *named(
                **EVENT_COUNTS,
                first_ms="min(event_ms)",
                last_ms="max(event_ms)",
                **last_event_exprs,
            )
        )
    )


def merge_pair_activity(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the :func:`aggregate_pair_activity` results of two non-overlapping periods."""
    last_event_exprs = {
        name: f"max({name})" for name in earlier.columns if name.startswith("last_")
    }
    return (
        earlier.unionByName(later)
        .groupBy(*VISITOR_ITEM_KEY)
        .agg(*named(**SUMMED_COUNTS, first_ms="min(first_ms)", **last_event_exprs))
    )


def get_active_visitors(activity_df: DataFrame) -> DataFrame:
    """Return the IDs of visitors with at least five views, or any add-to-cart or purchase."""
    totals_df = activity_df.groupBy("visitor_id").agg(*named(**SUMMED_COUNTS))
    return totals_df.filter("views >= 5 OR carts + purchases > 0").select("visitor_id")


def build_implicit_feedback(activity_df: DataFrame) -> DataFrame:
    """Return weighted visitor-item interactions for active visitors. Reads ``activity_df`` twice."""
    return join_skewed_dimension(
        activity_df, get_active_visitors(activity_df), "visitor_id", "left_semi"
    ).select(
        *VISITOR_ITEM_KEY,
        *EVENT_COUNTS,
        *named(
            weight="views + 2 * carts + 3 * purchases",
            last_seen="timestamp_millis(last_ms)",
        ),
    )


def get_purchased_pairs(events_df: DataFrame) -> DataFrame:
    """Return the distinct visitor-item pairs with a purchase."""
    return events_df.filter(IS_PURCHASE).select(*VISITOR_ITEM_KEY).distinct()
