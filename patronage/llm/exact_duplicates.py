"""Find exact duplicate texts with most-significant-digit (MSD) radix partitioning.

Each pass splits every group of documents by their next chunk of bytes. A group is final once it has one
member or its texts are exhausted. Raw bytes are compared, so there are no hash collisions. The chunk size
grows geometrically: nearly all documents are resolved in the first pass, and a gigabyte takes seven passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from patronage.functions.sql import named
from patronage.plans.execution import materialize

_ADDED_COLUMNS = ("keep_id", "group_size", "kept")
_MAX_CHUNK_BYTES = 2**30


def _split_by_prefix(df: DataFrame, width: int) -> DataFrame:
    """Split each ``branch`` by the first ``width`` bytes of ``rest``, setting ``rest`` to null for final groups."""
    prefixes = df.selectExpr(
        "doc",
        "branch",
        f"substring(rest, 1, {width}) AS digit",
        f"substring(rest, {width + 1}) AS rest",
    )
    # With map-side partial aggregation, even a hot key with a third of all rows shuffles only one row per task.
    group_sizes = prefixes.groupBy("branch", "digit").agg(
        *named(size="count(*)", last_id="max(doc.doc_id)")
    )
    shared_prefixes = materialize(
        group_sizes.filter("size > 1").withColumn(
            "child", monotonically_increasing_id()
        )
    )
    return materialize(
        prefixes.join(shared_prefixes, ["branch", "digit"], "left").select(
            "doc",
            *named(
                branch="child",
                keep_id="coalesce(last_id, doc.doc_id)",
                group_size="coalesce(size, 1)",
                rest=f"if(size > 1 AND length(digit) = {width}, rest, NULL)",
            ),
        )
    )


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), first_width: int = 256, growth: int = 16
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept``, and ``carry`` columns.

    Texts are compared byte for byte, with null treated as empty. The largest id in each group is kept. Duplicate
    rows are each counted and get the same result. A row with a null id is kept only if all ids in its group are null.
    Columns not in ``carry``, or whose names clash with output columns, are ignored. Empty input returns no rows.
    """
    passthrough_columns = [
        name for name in carry if name not in ("doc_id", *_ADDED_COLUMNS)
    ]
    pending = docs.select(
        struct("doc_id", *passthrough_columns).alias("doc"),
        *named(branch="0L", rest="binary(coalesce(text, ''))"),
    )
    resolved, width = [], first_width
    while not resolved or not pending.isEmpty():
        split = _split_by_prefix(pending, width)
        resolved.append(split.filter("rest IS NULL"))
        pending = split.filter("rest IS NOT NULL")
        width = min(width * growth, _MAX_CHUNK_BYTES)
    return reduce(DataFrame.union, resolved).select(
        "doc.doc_id",
        "keep_id",
        "group_size",
        expr("doc.doc_id <=> keep_id AS kept"),
        *(col("doc")[name].alias(name) for name in passthrough_columns),
    )
