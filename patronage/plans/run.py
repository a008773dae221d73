"""Execution context for a job run: input and output paths, dependency tracking and stage caching."""

from __future__ import annotations

import copy
import json
import threading
from collections.abc import Callable
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from patronage import settings
from patronage.functions.sql import literal, named
from patronage.plans.execution import new_scratch_path, run_concurrently
from patronage.session import configure_session
from patronage.sources import files
from patronage.sources.tables import read_table, resolve_table_path
from patronage.sources.versions import VersionStore


class Run:
    """The context in which stages (see :mod:`patronage.plans.stage`) are built and persisted.

    A later run with the same output directory reuses completed stages, which lets a job resume after
    an interruption and lets jobs share a trained model. ``reuse`` sets the policy: 'same_input' (while
    the stage's input tables and settings are unchanged), 'always' or 'never'.
    Without ``output_dir``, stages are written to a new directory under ``spark.checkpoint.dir``.

    Each stage receives a shallow copy of the run whose ``inputs`` track only the tables and settings
    that the stage depends on, directly or through upstream stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        reuse: Literal["same_input", "always", "never"] = "same_input",
    ):
        configure_session(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.reuse = reuse
        self.output_dir = output_dir or new_scratch_path(spark)
        self.inputs: dict[str, str] = {}
        self._results: dict[str, tuple[Any, dict[str, str]]] = {}
        self._locks: dict[str, threading.Lock] = {}

    def read(self, table: str, verify: bool = False) -> DataFrame:
        """Read an input table and record it as a dependency of the calling stage."""
        self.inputs[table] = self._fingerprint(table)
        return read_table(self.spark, self.data_dir, table, verify)

    def read_periods(
        self, table: str, period: str, last: str, first: str = "0001-01-01"
    ) -> DataFrame:
        """Read the rows whose ``period``, a SQL date expression, is between ``first`` and ``last`` inclusive.

        The calling stage depends on a checksum of only these rows, so it stays valid when other periods
        change and is rebuilt when late data arrives within its range.
        """
        name = json.dumps([table, period, first, last])
        self.inputs[name] = self._fingerprint(name)
        df = read_table(self.spark, self.data_dir, table)
        return df.filter(
            f"{period} BETWEEN DATE{literal(first)} AND DATE{literal(last)}"
        )

    def setting(self, name: str) -> Any:
        """Return a library setting and record it as a dependency of the calling stage."""
        self.inputs[name] = self._fingerprint(name)
        return settings.setting(self.spark, name)

    def path(self, name: str) -> str:
        """Return the directory that holds an output's versions."""
        return f"{self.output_dir}/{name}"

    def together(self, *stages: Callable[[Run], Any]) -> list:
        """Run stages concurrently and return their results. Shared upstream stages are built once."""
        return run_concurrently(self.spark, *(partial(stage, self) for stage in stages))

    def produce(
        self, main_stage: Callable[[Run], Any], *other_stages: Callable[[Run], Any]
    ) -> Any:
        """Run the stages concurrently and return the result of ``main_stage`` once all have completed."""
        return self.together(main_stage, *other_stages)[0]

    def accepts(self, store: VersionStore) -> bool:
        """Return whether a stage's current version, published by an earlier run, can be reused."""
        if not store.receipt or self.reuse == "never":
            return False
        recorded_inputs = store.receipt["inputs"].items()
        return self.reuse == "always" or all(
            self._fingerprint(name) == fingerprint
            for name, fingerprint in recorded_inputs
        )

    def has(self, name: str) -> bool:
        """Return whether the named stage has completed in this run or has a reusable version."""
        return name in self._results or self.accepts(
            VersionStore(self.spark, self.path(name))
        )

    def once(self, name: str, compute_fn: Callable[[Run], Any]) -> Any:
        """Memoize the result of ``compute_fn`` under ``name``. The first thread computes it while the others block.

        Every caller inherits the input dependencies recorded during the computation.
        """
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                scoped_run = copy.copy(self)
                scoped_run.inputs = {}
                self._results[name] = compute_fn(scoped_run), scoped_run.inputs
        result, inputs = self._results[name]
        self.inputs.update(inputs)
        return result

    def _checksum(self, table: str, period: str, first: str, last: str) -> str:
        def compute_checksums(_: Run) -> list:
            by_period = read_table(self.spark, self.data_dir, table).groupBy(
                *named(period=f"string({period})")
            )
            return (
                by_period.agg(*named(checksum="sum(cast(xxhash64(*) AS decimal(28)))"))
                .dropna()
                .collect()
            )

        checksums = self.once(f"checksums of {table} by {period}", compute_checksums)
        return str(
            sum(int(checksum) for date, checksum in checksums if first <= date <= last)
        )

    def _fingerprint(self, name: str) -> str:
        def compute_fingerprint(_: Run) -> str:
            if name.startswith("["):
                return self._checksum(*json.loads(name))
            if name in settings.DEFAULTS:
                return str(settings.setting(self.spark, name))
            return files.fingerprint(
                self.spark, resolve_table_path(self.spark, self.data_dir, name)
            )

        return self.once(f"fingerprint of {name}", compute_fingerprint)
