"""Render a subject's published reports as one Markdown document for model sign-off."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from patronage.sources.versions import VersionStore, find_published_stores


def _format_cell(value) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return f"{value:,.2f}" if abs(value) >= 100 else f"{value:.4g}"
    if isinstance(value, list):
        return ", ".join(map(_format_cell, value))
    return " ".join(str(value).replace("|", "\\|").split())


def _render_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    lines = [header, ["---"] * len(header), *rows]
    return "\n".join(f"| {' | '.join(map(_format_cell, line))} |" for line in lines)


def _flatten_metrics(
    metrics: Mapping, prefix: str = ""
) -> Iterator[tuple[str, object]]:
    for name, value in metrics.items():
        if isinstance(value, Mapping):
            yield from _flatten_metrics(value, f"{prefix}{name}.")
        else:
            yield prefix + name, value


def _render_section(store: VersionStore, max_rows: int) -> Iterator[str]:
    manifest = store.receipt
    yield "## " + store.path.rpartition("/")[2].replace("_", " ").capitalize()
    yield f"Version {manifest['version']}, published {manifest['published']}."
    if "content" in manifest:
        yield _render_table(["figure", "value"], _flatten_metrics(manifest["content"]))
        return
    report_df = store.spark.read.json(
        store.current, StructType.fromJson(manifest["schema"])
    )
    rows = report_df.orderBy(*report_df.columns).limit(max_rows + 1).collect()
    yield _render_table(report_df.columns, rows[:max_rows])
    if len(rows) > max_rows:
        yield f"These are the first {max_rows} rows; all of them are in `{store.current}`."


def render_validation_report(
    spark: SparkSession, output_dir: str, subject: str, max_rows: int = 100
) -> str:
    """Render the model metadata and all published reports for a subject, such as 'churn', as Markdown."""
    directories = (
        f"{output_dir}/{subject}/{subdir}" for subdir in ("metadata", "reports")
    )
    published_stores = [
        store
        for directory in directories
        for store in find_published_stores(spark, directory)
    ]
    if not published_stores:
        raise FileNotFoundError(f"{output_dir} holds no reports on {subject}")
    blocks = (
        block
        for store in published_stores
        for block in _render_section(store, max_rows)
    )
    return "\n\n".join([f"# Validation report: {subject}", *blocks])
