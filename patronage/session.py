"""SparkSession creation and configuration for this library's jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_TIME_ZONE_KEY = "spark.sql.session.timeZone"
_UTC_ALIASES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")

# Required for correct results, skew handling and performance on wide rows. All can be set on a running session.
REQUIRED_SETTINGS = {
    # Stored timestamps are timezone-naive UTC, so derived hours and dates are only correct in a UTC session.
    _TIME_ZONE_KEY: "UTC",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this bytecode size, so make Spark fall back to smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Multi-stage jobs generate more than the 100 classes that Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming deduplication keeps every distinct row in state, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure_session(spark: SparkSession) -> None:
    """Apply the required settings. Pipeline runs and readers call this so that jobs work in any session.

    A session time zone that is an alias of UTC is left unchanged. Any other is switched to UTC with a warning.
    """
    time_zone = spark.conf.get(_TIME_ZONE_KEY)
    if time_zone not in _UTC_ALIASES:
        logger.warning(
            "switching the session from %s to UTC; pass spark.newSession() to keep yours as it is",
            time_zone,
        )
        time_zone = "UTC"
    for key, value in {**REQUIRED_SETTINGS, _TIME_ZONE_KEY: time_zone}.items():
        spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended settings."""
    builder = SparkSession.builder.appName("patronage").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
