"""Data skew mitigation for hot keys and heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import named

BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 24


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size of a materialized key table, using a full scan."""
    size_exprs = [
        f"coalesce(octet_length(string({column})), 0)" for column in df.columns
    ]
    (total_bytes,) = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)} + {_ROW_OVERHEAD_BYTES}), 0)"
    ).first()
    return total_bytes


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Deduplicate a materialized key table and add a broadcast hint if its estimated size is at most ``limit`` bytes.

    Broadcasting avoids shuffling the other side of the join. A larger table gets a sort-merge join hint.
    """
    return df.distinct().hint(
        "broadcast" if estimate_broadcast_bytes(df) <= limit else "merge"
    )


def join_skewed_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension that has just been aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, and it would otherwise reuse the aggregation's partitioning. Rebalancing adds one shuffle
    of the small side and enables the split. A side that is small enough is still broadcast.
    """
    return fact_df.join(dimension_df.hint("rebalance"), on, how)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the update output mode.

    Streaming ``distinct`` sends all duplicates of a row to one task, whereas an aggregation combines them map-side.
    All rows in a micro-batch share one timestamp, which stays the same if the batch is replayed.
    """
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS _batch_time")
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        *named(_is_new="min(_batch_time) = max(_batch_time)")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
