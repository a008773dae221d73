"""Decorators that turn a function taking a ``Run`` into a persisted pipeline stage.

::

    @stage.table("churn/features", rules={"complete": "tenure IS NULL"})
    def features(run):
        return derive_features(clean_accounts(run))

Calling ``features(run)`` builds, validates and publishes the table unless the run already has it, and
returns the persisted DataFrame. Stages declare dependencies by calling upstream stages. A stage name may
contain placeholders for the function's keyword arguments, as in ``"offers/day_{day}/activity"``.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from patronage.functions.sql import named
from patronage.operators.rules import (
    require_columns,
    require_no_violations,
    violation_counters,
)
from patronage.plans.execution import described_as
from patronage.plans.run import Run
from patronage.sources.tables import CSV_WRITE_OPTIONS
from patronage.sources.versions import VersionStore

logger = logging.getLogger(__name__)


@dataclass
class Stage(ABC):
    """A named pipeline step whose result is versioned and published in the run's output directory."""

    name: str
    build: Callable[..., Any]

    def __call__(self, run: Run, **arguments) -> Any:
        """Return the stage's result, building it only if no cached or reusable result exists."""
        name = self.name.format(**arguments)
        return run.once(name, partial(self._obtain, name=name, arguments=arguments))

    def _obtain(self, run: Run, name: str, arguments: dict) -> Any:
        store = VersionStore(run.spark, run.path(name))
        if run.accepts(store):
            logger.info("%s: taking over version %d", name, store.receipt["version"])
            run.inputs.update(store.receipt["inputs"])
            return self.open(run, store)
        start_time = time.monotonic()
        result = self.build(run, **arguments)
        version = store.reserve()
        with described_as(run.spark, name):
            metadata = self.write(run, result, store.folder(version))
        store.publish(version, inputs=run.inputs, **metadata)
        logger.info(
            "%s: published version %d after %.1f s",
            name,
            version,
            time.monotonic() - start_time,
        )
        return self.open(run, store, result)

    def finished(self, run: Run, **arguments) -> bool:
        """Return whether the result is available without building it."""
        return run.has(self.name.format(**arguments))

    @abstractmethod
    def write(self, run: Run, result: Any, path: str) -> dict:
        """Write and validate the result, and return the metadata for its version manifest."""

    @abstractmethod
    def open(self, run: Run, store: VersionStore, result: Any = None) -> Any:
        """Return the current version's output. ``result`` is passed if this run has just built it."""


@dataclass
class _TableOutput(Stage):
    rules: Mapping[str, str]
    columns: Sequence[str] | None
    check: Callable[[Run, DataFrame], None] | None

    def write(self, run: Run, result: DataFrame, path: str) -> dict:
        if self.columns:
            require_columns(result, self.columns)
        observation = Observation()
        result.observe(
            observation, *named(_rows="count(*)"), *violation_counters(self.rules)
        ).write.parquet(path)
        metrics = observation.get
        row_count = metrics.pop("_rows", 0)
        require_no_violations(path, metrics)
        if self.check:
            self.check(run, run.spark.read.schema(result.schema).parquet(path))
        return {"rows": row_count, "schema": result.schema.jsonValue()}

    def open(self, run: Run, store: VersionStore, result: Any = None) -> DataFrame:
        return run.spark.read.schema(
            StructType.fromJson(store.receipt["schema"])
        ).parquet(store.current)


@dataclass
class _FileOutput(Stage):
    options: Mapping[str, Any]

    def write(self, run: Run, result: DataFrame, path: str) -> dict:
        result.write.save(path, **self.options)
        return {"schema": result.schema.jsonValue()}

    def open(self, run: Run, store: VersionStore, result: Any = None) -> str:
        return store.current


@dataclass
class _JsonStage(Stage):
    kind: type | None

    def write(self, run: Run, result: Any, path: str) -> dict:
        return {"content": asdict(result) if self.kind else result}

    def open(self, run: Run, store: VersionStore, result: Any = None) -> Any:
        return (
            self.kind(**store.receipt["content"])
            if self.kind
            else store.receipt["content"]
        )


@dataclass
class ModelStage(Stage):
    """A stage that persists a model of class ``kind``, which must implement ``save`` and ``load``."""

    kind: type

    def write(self, run: Run, result: Any, path: str) -> dict:
        """Save the model."""
        result.save(run.spark, path)
        return {}

    def open(self, run: Run, store: VersionStore, result: Any = None) -> Any:
        """Return the newly fitted model if given, otherwise load the saved one."""
        return result or self.kind.load(run.spark, store.current)

    def saved(self, run: Run, **arguments) -> Any:
        """Load the model from storage, even if this run fitted it."""
        self(run, **arguments)
        return self.open(
            run, VersionStore(run.spark, run.path(self.name.format(**arguments)))
        )


def table(
    name: str,
    rules: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    check: Callable[[Run, DataFrame], None] | None = None,
) -> Callable[[Callable], Stage]:
    """Define a stage that writes a DataFrame as Parquet and publishes it only if validation passes.

    ``rules`` maps names to predicates that no row may match; violations are counted during the write, with no
    extra scan. ``columns`` lists the exact expected columns. ``check`` receives the written table and may raise.
    """
    return partial(_TableOutput, name, rules=rules or {}, columns=columns, check=check)


def report(name: str) -> Callable[[Callable], Stage]:
    """Define a stage that writes a DataFrame as JSON Lines for analysts and dashboards, and returns the output path."""
    return partial(
        _FileOutput, name, options={"format": "json", "ignoreNullFields": False}
    )


def csv_stage(name: str) -> Callable[[Callable], Stage]:
    """Define a stage that writes a DataFrame as CSV for downstream systems, and returns the output path."""
    return partial(_FileOutput, name, options={"format": "csv", **CSV_WRITE_OPTIONS})


def json_stage(name: str, kind: type | None = None) -> Callable[[Callable], Stage]:
    """Define a stage that round-trips a small value or ``kind`` dataclass through its JSON manifest's ``content``."""
    return partial(_JsonStage, name, kind=kind)


def model(name: str, kind: type) -> Callable[[Callable], ModelStage]:
    """Define a stage that persists a fitted model."""
    return partial(ModelStage, name, kind=kind)
