"""Persisted stages for the audit log jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from patronage.models.calibration import Calibrator
from patronage.operators.drift import Baseline
from patronage.plans import stage
from patronage.plans.run import Run
from patronage.scores.cases import decided_cases
from patronage.scores.monitoring import compute_first_month_baseline
from patronage.sources.versions import VersionStore


@stage.json_stage("scores/baseline", Baseline)
def baseline(run: Run) -> Baseline:
    """Compute the score bin edges and proportions for the log's first month."""
    return compute_first_month_baseline(run.read("risk_log"))


def load_baseline(spark: SparkSession, output_dir: str) -> Baseline:
    """Load the baseline published by an earlier run, for consumers that do not have the full log."""
    manifest = VersionStore(spark, f"{output_dir}/{baseline.name}").receipt
    if not manifest:
        raise FileNotFoundError(
            f"{output_dir} holds no score baseline; run score_stability_index first"
        )
    return Baseline(**manifest["content"])


@stage.model("scores/calibration", Calibrator)
def calibrator(run: Run) -> Calibrator:
    """Fit an isotonic calibrator on the log's labeled cases."""
    return Calibrator.fit(decided_cases(run.read("risk_log")), "score", "outcome")
