"""Versioned storage that never deletes or overwrites existing data.

Each write goes to a new directory ``v1``, ``v2``, ... and is committed only once a small manifest ``v1.json``,
``v2.json``, ... is written next to it. If a write fails or is interrupted, readers still see the previous
version. Concurrent writers are not supported. Cleanup of old versions is left to the owner's retention policy.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.sources import files

_VERSION_PATTERN = re.compile(r"v(\d+)(\.json)?")


class VersionStore:
    """Manages the versions under a path. ``receipt`` holds the latest published version's manifest, or ``None``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        matches = map(_VERSION_PATTERN.fullmatch, files.children(spark, path))
        versions = sorted({int(match[1]) for match in matches if match}, reverse=True)
        manifests = (
            files.read_json(spark, f"{path}/v{version}.json") for version in versions
        )
        self._last = versions[0] if versions else 0
        self.receipt = next(filter(None, manifests), None)

    @property
    def current(self) -> str:
        """The directory of the latest published version."""
        if not self.receipt:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return self.folder(self.receipt["version"])

    def folder(self, version: int) -> str:
        """Return the data directory for a version."""
        return f"{self.path}/v{version}"

    def reserve(self) -> int:
        """Allocate a version number not used by any earlier write, committed or not."""
        self._last += 1
        return self._last

    def publish(self, version: int, **metadata) -> None:
        """Commit a version by writing its manifest, making it the current version."""
        now = datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds")
        files.write_json(
            self.spark,
            f"{self.folder(version)}.json",
            {"version": version, "published": now, **metadata},
        )
        self.receipt = files.read_json(self.spark, f"{self.folder(version)}.json")


def find_published_stores(spark: SparkSession, root_dir: str) -> Iterator[VersionStore]:
    """Recursively yield each store under ``root_dir`` that has a published version, in path order."""
    store = VersionStore(spark, root_dir)
    if store.receipt:
        yield store
        return
    for name in files.list_subfolders(spark, root_dir):
        if not _VERSION_PATTERN.fullmatch(name):
            yield from find_published_stores(spark, f"{root_dir}/{name}")


def replace_partitions(df: DataFrame, path: str, partition_expr: str) -> DataFrame:
    """Atomically replace the partitions present in ``df``, keep all others, and return the full table.

    ``partition_expr`` is the SQL expression that computes each row's partition value.
    """
    spark = df.sparkSession
    store = VersionStore(spark, path)
    version = store.reserve()
    df.selectExpr("*", f"{partition_expr} AS part").write.parquet(
        store.folder(version), partitionBy="part"
    )
    written_partitions = [
        name
        for name in files.children(spark, store.folder(version))
        if name.startswith("part=")
    ]
    partition_versions = (
        store.receipt["partitions"] if store.receipt else {}
    ) | dict.fromkeys(written_partitions, version)
    store.publish(version, partitions=partition_versions)
    return read_partitions(spark, path, df.schema)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the current partitions of a table written by :func:`replace_partitions`."""
    store = VersionStore(spark, path)
    if not store.receipt:
        raise FileNotFoundError(f"nothing has been published under {path}")
    partition_paths = [
        f"{store.folder(version)}/{name}"
        for name, version in store.receipt["partitions"].items()
    ]
    return spark.read.schema(schema).parquet(*partition_paths, recursiveFileLookup=True)
