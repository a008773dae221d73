"""Checkpointing, parallelism and concurrent Spark actions."""

from __future__ import annotations

import atexit
import gc
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import RDD, StorageLevel, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from patronage.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CONCURRENT_ACTIONS = 12
_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary directory, which is removed at process exit.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="patronage-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint, to avoid recomputation or truncate a long lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """A reliable checkpoint for iterative algorithms that keeps only the latest state on disk."""

    def __init__(self, spark: SparkSession):
        get_shared_dir(spark)
        self._spark, self._written = spark, None

    def advance(self, state_rdd: RDD, shuffled_rdd: RDD | None = None) -> None:
        """Checkpoint ``state_rdd``, then delete the previous checkpoint and the shuffle files ``shuffled_rdd`` depends on."""
        state_rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        state_rdd.count()
        state_rdd.unpersist()
        if shuffled_rdd is not None:
            shuffled_rdd.cleanShuffleDependencies(blocking=True)
        if self._written:
            files.remove(self._spark, self._written)
        self._written = state_rdd.getCheckpointFile()


@cache
def settle_worker() -> None:
    """Exclude this Python worker's existing objects from garbage collection. Runs once per process, inside a task.

    Workers run garbage collection after every task. Traversing all loaded libraries takes longer than a short
    task itself, and an iterative algorithm would pay that cost on each of hundreds of passes.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions for a compute-heavy stage.

    It never equals ``spark.sql.shuffle.partitions``, because Spark would skip repartitioning data
    that was just shuffled on the same keys, and then coalesce that shuffle's partitions.
    """
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")) + 1,
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before work that is expensive relative to its input size.

    Adaptive query execution sizes partitions by bytes, so it would run such work in very few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


@contextmanager
def described_as(spark: SparkSession, description: str) -> Iterator[None]:
    """Temporarily set this thread's Spark job description, so the event log attributes jobs to their pipeline stage."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
