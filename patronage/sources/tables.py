"""Readers that load input tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql import listed, literal
from patronage.operators.rules import DataCheckError
from patronage.session import configure_session
from patronage.settings import setting
from patronage.sources import files
from patronage.sources.schemas import HEADER_ALIASES, TABLE_SCHEMAS, to_ddl
from patronage.sources.versions import read_partitions

# RFC 4180 quoting. An unquoted empty field is null. Setting nullValue to a sentinel that never occurs
# in real data stops Spark from also reading quoted empty strings as null.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\ufffenull\ufffe",
    "enforceSchema": False,
    "mode": "FAILFAST",
}
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    aliases: Mapping[str, str],
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory using ``column_types``, failing on malformed values or missing columns.

    Headers may appear in any order and are matched to column names or ``aliases``, ignoring case, spaces and
    underscores. Extra columns are dropped. ``multiline`` allows line breaks in values, but prevents Spark from
    splitting a large file across tasks.
    """
    configure_session(spark)
    options = {**CSV_READ_OPTIONS, "multiLine": multiline}
    header_to_column = {
        _normalize_header(header): column
        for header, column in {
            **{column: column for column in column_types},
            **aliases,
        }.items()
    }
    headers = spark.read.csv(path, **options).columns
    columns = [
        header_to_column.get(_normalize_header(header), header) for header in headers
    ]
    missing_or_duplicate = [
        column for column in column_types if columns.count(column) != 1
    ]
    if missing_or_duplicate:
        raise DataCheckError(
            f"{path} must have exactly one header for each of {missing_or_duplicate}"
        )
    schema = to_ddl(
        {
            header: column_types.get(column, "string")
            for header, column in zip(headers, columns)
        }
    )
    return (
        spark.read.schema(schema)
        .csv(path, **options)
        .toDF(*columns)
        .select(*column_types)
    )


def _normalize_header(header: str) -> str:
    return header.lower().replace(" ", "").replace("_", "")


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``.

    Checks ``<name>.parquet``, then ``<name>.csv`` (each a file or a directory), then ``<name>``
    (a versioned table loaded from extracts), and returns the first that exists.
    """
    for suffix in (".parquet", ".csv", ""):
        if files.exists(spark, path := f"{data_dir}/{name}{suffix}"):
            return path
    raise FileNotFoundError(
        f"{data_dir} holds none of {name}.parquet, {name}.csv and {name}"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read an input table from ``data_dir``.

    If ``verify`` is set, validate the Parquet schema against the declared schema. Without this check, a
    missing column is silently read as nulls.
    """
    configure_session(spark)
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        multiline = name in setting(spark, "csv.freeTextTables").split(",")
        return read_csv(
            spark, path, TABLE_SCHEMAS[name], HEADER_ALIASES.get(name, {}), multiline
        )
    if not path.endswith(".parquet"):
        return read_partitions(spark, path, to_ddl(TABLE_SCHEMAS[name]))
    if verify:
        actual_schema = {
            column: dtype.replace("_ntz", "")
            for column, dtype in spark.read.parquet(path).dtypes
        }
        if actual_schema != TABLE_SCHEMAS[name]:
            mismatches = sorted(
                set(actual_schema.items()) ^ set(TABLE_SCHEMAS[name].items())
            )
            raise DataCheckError(
                f"{name} differs from its declared schema in {mismatches}"
            )
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)


def read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the scoring requests of the given ``kind``."""
    return read_table(spark, data_dir, "scoring_requests").filter(
        f"request_kind = {literal(kind)}"
    )


def read_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``source_dir``, limiting the files per micro-batch."""
    configure_session(spark)
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def create_literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as the labels a report must always include."""
    values = ", ".join(f"({listed(row)})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS fixed({', '.join(columns)})")
