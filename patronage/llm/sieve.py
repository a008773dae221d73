"""Semi and anti joins against a materialized table of integer keys, without shuffling definite non-matches.

Keys are broadcast if their estimated size is small enough. Otherwise a fixed-size split-block Bloom filter
(Putze et al., 2007) is broadcast instead, and only rows that pass it are shuffled for the exact join. The false
positive rate is about 0.2% at 15 million keys and 12.5% at 60 million; a saturated filter passes every row.
Results are exact either way. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from patronage.functions.sql import named
from patronage.operators.skew import BROADCAST_BYTES, estimate_broadcast_bytes
from patronage.plans.execution import materialize

# A block is one row of four 64-bit lanes. It takes 64 bytes in a broadcast table, so the filter is at most 64 MB.
_BLOCKS = 2**20
_LANE_BITS = {
    f"lane_{i}": f"shiftleft(1L, int(shiftright(hash, {58 - 6 * i}) & 63))"
    for i in range(4)
}


def _with_hash_and_block(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "xxhash64(key) AS hash").selectExpr(
        "*", f"int(pmod(hash, {_BLOCKS})) AS block"
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return rejected and candidate rows as ``row`` structs; ``listed`` marks the candidates that really match."""
    key = named(key=f"bigint({keys.columns[0]})")
    lanes = named(**{lane: f"bit_or({bit})" for lane, bit in _LANE_BITS.items()})
    blocks = materialize(
        _with_hash_and_block(keys.select(*key)).groupBy("block").agg(*lanes)
    )
    probed = _with_hash_and_block(rows.select(struct("*").alias("row"), *key)).join(
        broadcast(blocks), "block", "left"
    )
    passes = expr(
        " AND ".join(
            f"(coalesce({lane}, 0) & {bit}) != 0" for lane, bit in _LANE_BITS.items()
        )
    )
    # Avoid a semi or anti join here, because Spark would push it below the Bloom filter.
    lookup = (
        keys.select(*key, *named(listed="true"))
        .distinct()
        .hint("rebalance")
        .hint("merge")
    )
    return probed.filter(~passes).select("row"), probed.filter(passes).select(
        "row", "key"
    ).join(lookup, "key", "left")


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys``, whose only column is named as in ``rows``. Null keys never match."""
    if estimate_broadcast_bytes(keys) <= BROADCAST_BYTES:
        return rows.join(broadcast(keys.distinct()), keys.columns, "left_semi").select(
            rows["*"]
        )
    _, candidates = _split_by_bloom_filter(rows, keys)
    return candidates.filter("listed").select("row.*")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_keys` excludes. Scans ``rows`` twice if ``keys`` is too large to broadcast."""
    if estimate_broadcast_bytes(keys) <= BROADCAST_BYTES:
        return rows.join(broadcast(keys.distinct()), keys.columns, "left_anti").select(
            rows["*"]
        )
    rejected, candidates = _split_by_bloom_filter(rows, keys)
    return rejected.union(candidates.filter("listed IS NULL").select("row")).select(
        "row.*"
    )
