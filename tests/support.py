"""Test helpers for building small input tables and comparing results."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from patronage.plans.statements import expand_sql_references
from patronage.sources.schemas import TABLE_SCHEMAS


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named table's schema. Omitted columns are null."""
    column_types = {
        column: dtype.replace("<", "(").replace(">", ")").replace(":", " ")
        for column, dtype in TABLE_SCHEMAS[name].items()
    }
    select_list = ", ".join(
        f"NULL::{dtype} AS {column}" for column, dtype in column_types.items()
    )
    return pa.Table.from_pylist(
        list(rows),
        duckdb.connect().sql(f"SELECT {select_list}").to_arrow_table().schema,
    )


def write_tables(data_dir, **tables):
    """Write input tables to a directory as Parquet and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    duck = duckdb.connect()
    duck.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            duck.sql(f"CREATE VIEW {name} AS FROM '{path}'")
    return duck


def run_query(duck, sql):
    """Run a query, expanding references to the library's SQL statements, and return a pandas DataFrame."""
    return duck.sql(expand_sql_references(sql)).df()


def assert_same_rows(duck, actual, sql):
    """Assert that an Arrow table matches the query result, ignoring row order, with a 1e-9 tolerance for floats."""
    expected = duck.sql(expand_sql_references(sql)).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in fields_floats_last)
    for view, table in (("actual_rows", actual), ("expected_rows", expected)):
        duck.register(view, duck.from_arrow(table).order(order_by).to_arrow_table())
    for field in actual.schema:
        actual_col = f'a."{field.name}"'
        expected_col = f'e."{field.name}"'
        predicate = f"{actual_col} IS DISTINCT FROM {expected_col}"
        if pa.types.is_floating(field.type):
            predicate += f" AND (abs({actual_col} - {expected_col}) <= 1e-9 * (1 + abs({expected_col}))) IS NOT TRUE"
        elif pa.types.is_list(field.type) and pa.types.is_floating(
            field.type.value_type
        ):
            predicate += f" AND (list_distance({actual_col}, {expected_col}) <= 1e-9) IS NOT TRUE"
        diff = duck.sql(
            f"SELECT a, e FROM actual_rows AS a POSITIONAL JOIN expected_rows AS e WHERE {predicate}"
        )
        mismatches = diff.limit(2).fetchall()
        assert not mismatches, f"{field.name} differs: {mismatches}"


def get_stage_path(output_dir, stage):
    """Return the directory of a stage's latest published version."""
    return max(
        (Path(output_dir) / stage).glob("v*.json"),
        key=lambda manifest: int(manifest.stem[1:]),
    ).with_suffix("")


def read_stage(output_dir, stage):
    """Read a stage stored as Parquet into a pandas DataFrame."""
    return pd.read_parquet(get_stage_path(output_dir, stage))


def read_report(output_dir, stage):
    """Read the rows of a stage stored as JSON Lines."""
    part_files = sorted(get_stage_path(output_dir, stage).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def read_document(output_dir, stage):
    """Read a stage stored as a single JSON document."""
    return json.loads(
        get_stage_path(output_dir, stage).with_suffix(".json").read_text()
    )["content"]


def auc(labels, scores):
    """Compute the area under the ROC curve using the rank-sum formula."""
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def assert_drivers_sorted(drivers, count=5):
    """Assert that the drivers cover `count` distinct features, sorted by descending absolute contribution."""
    magnitudes = [abs(driver["contribution"]) for driver in drivers]
    assert len({driver["feature"] for driver in drivers}) == count
    assert magnitudes == sorted(magnitudes, reverse=True)


def assert_additive(contributions, key, features):
    """Assert that each key has one ranked row per feature and base value plus contributions equals model output."""
    ordered = contributions.assign(size=-contributions.contribution.abs()).sort_values(
        [key, "size", "feature"]
    )
    assert (
        ordered.driver_rank.to_numpy().reshape(-1, len(features))
        == np.arange(1, len(features) + 1)
    ).all()
    assert set(contributions.feature) == set(features)
    (base_value,) = contributions.base_value.unique()
    totals = contributions.groupby(key).agg(
        total=("contribution", "sum"), output=("model_output", "first")
    )
    np.testing.assert_allclose(base_value + totals.total, totals.output, atol=1e-9)
