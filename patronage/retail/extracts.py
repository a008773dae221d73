"""Ingest CSV extracts of invoice lines into a single typed table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql import literal
from patronage.functions.text import full_match
from patronage.operators.rules import any_null
from patronage.sources.schemas import HEADER_ALIASES, TABLE_SCHEMAS
from patronage.sources.tables import read_csv
from patronage.sources.versions import replace_partitions

LINE_SCHEMA = TABLE_SCHEMAS["retail_lines"]


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read one extract, a CSV file or a directory of CSV files, as typed invoice lines.

    Spreadsheets export customer IDs like ``20001.0``. They are read as strings so that long IDs do not
    lose precision. A non-integer ID fails the job, as does any unparseable value.
    """
    lines_df = read_csv(
        spark,
        path,
        {**LINE_SCHEMA, "customer_id": "string"},
        HEADER_ALIASES["retail_lines"],
    )
    customer_id_expr = f"""CASE
        WHEN {any_null(["quantity", "invoice_date", "price"])} OR isnan(price - price)
            THEN raise_error(concat_ws(' ', 'unreadable quantity, time or price on invoice', invoice))
        WHEN customer_id IS NULL OR customer_id = '' THEN NULL
        WHEN {full_match("customer_id", r"-?[0-9]+(\.0*)?")}
            THEN coalesce(try_cast(split_part(customer_id, '.', 1) AS bigint), raise_error('customer id too long'))
        ELSE raise_error(concat('customer id is not a whole number: ', customer_id))
    END AS customer_id"""
    return lines_df.selectExpr(
        *(
            customer_id_expr if column == "customer_id" else column
            for column in LINE_SCHEMA
        )
    )


def load_extracts(
    spark: SparkSession, extract_paths: Mapping[str, str], table_path: str
) -> DataFrame:
    """Load the extracts, given as a mapping of name to path, into one table and return it.

    Each extract is one partition, replaced only after the whole load succeeds. A failed load therefore
    publishes nothing, and reloading an extract is idempotent.
    """
    extract_dfs = [
        read_extract(spark, path).selectExpr("*", f"{literal(name)} AS source")
        for name, path in extract_paths.items()
    ]
    return replace_partitions(
        reduce(DataFrame.unionByName, extract_dfs), table_path, "source"
    ).drop("source")
