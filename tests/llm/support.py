"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def words(count, seed):
    """Generate ``count`` random words; each seed gives a different sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def prose(count, seed):
    return " ".join(words(count, seed))


def documents(spark, rows, clashing=()):
    """Build a DataFrame of (doc_id, text) rows in up to two partitions, with an extra column per ``clashing`` name."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .selectExpr("*", *(f"'mine' AS `{name}`" for name in clashing))
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
