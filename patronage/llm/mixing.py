"""Mix sources to target weights using balanced sampling.

If a source's target is 2.4 times its size, every document is sampled twice, and a third time with probability 0.4.
Independent draws would miss the target by the size of a few long documents. The :mod:`~patronage.llm.cube`
method has the same inclusion probabilities but matches each source's token and document counts almost exactly.

The flight phase preserves both totals within any subset of the documents, so a source of any size can be sharded.
The few documents left undecided in each shard are merged for the next round, and the landing phase runs only on
the source's final shard.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, struct

from patronage.functions.sql import to_column_map, literal, named, safe_divide
from patronage.llm.arrays import splitmix64
from patronage.llm.corpus import WORD_PATTERN
from patronage.llm.cube import (
    MAX_LANDING_DOCUMENTS,
    run_flight_phase,
    run_landing_phase,
)
from patronage.operators.ordering import first_per_group, with_rank, with_running_totals
from patronage.operators.skew import broadcast_if_small, join_skewed_dimension
from patronage.operators.splits import SEED
from patronage.plans.execution import materialize, repartition_for_compute

WORD_COUNT = f"regexp_count(text, {literal(WORD_PATTERN)})"
_FINGERPRINT = "xxhash64(bigint(doc_id), source IS NULL, source, coalesce(text, ''))"
_DOCUMENT_COLUMNS = ["doc_id", "source", "size", "fingerprint"]


def measure_documents(docs: DataFrame, size: str = WORD_COUNT) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source``, ``size`` and ``fingerprint`` without shuffling the text.

    ``size`` is a SQL expression, such as a token count column; null or negative values count as 0. Null or empty
    texts therefore have no words, and long texts are counted in full. Null sources and ids are treated as regular
    values. Rows are deduplicated on id, source and text. Other columns are ignored, and empty input produces
    empty output.
    """
    derived_columns = named(
        size=f"greatest(bigint({size}), 0)", fingerprint=_FINGERPRINT
    )
    return materialize(docs.select("doc_id", "source", *derived_columns).distinct())


def assign_cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    ranked = with_rank(
        doc_sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    return ranked.select(
        "source", *named(weight=f"{literal(weights)}[int((rank - 1) % {len(weights)})]")
    )


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Return ``documents``, ``source_size`` and ``target`` per ``source``, allocating ``share`` of the total size.

    Targets are proportional to the weights and capped at ``max_repeats`` times the source's size. The excess is
    redistributed to the other sources, or left unallocated once all are capped. Multiple weights for one source are
    summed, and a missing, null or negative weight counts as 0. Scales to any number of sources.
    """
    weight_rows = weights.selectExpr(
        "source", "0L", "0L", "greatest(double(weight), 0D)"
    )
    sources = (
        doc_sizes.selectExpr("source", "1L AS documents", "size", "0D AS weight")
        .union(weight_rows)
        .groupBy("source")
        .agg(
            *named(
                documents="sum(documents)",
                source_size="sum(size)",
                weight="sum(weight)",
            )
        )
        .filter("documents > 0")
        .select(
            "*",
            *named(
                ceiling=f"if(weight > 0, source_size * {literal(float(max_repeats))}, 0D)"
            ),
        )
    )
    # Water-filling: sources reach their caps in this order. Assuming all earlier sources are capped, each row gives
    # a lower bound on the size per unit of weight, and the highest bound is the actual fill level.
    fill_order = [expr(safe_divide("ceiling", "weight")), "source"]
    totals = with_running_totals(
        sources, fill_order, ["source_size", "ceiling", "weight"]
    )
    remaining_budget = (
        f"{literal(float(share))} * total_source_size - (running_ceiling - ceiling)"
    )
    lower_bound = safe_divide(
        remaining_budget, "total_weight - running_weight + weight"
    )
    (fill_level,) = (
        totals.filter("weight > 0")
        .selectExpr(f"coalesce(max({lower_bound}), 0D)")
        .first()
    )
    return totals.selectExpr(
        "source",
        "documents",
        "source_size",
        f"least(ceiling, {literal(fill_level)} * weight) target",
    )


def _run_cube_sampling_round(pending: DataFrame, round_index: int) -> DataFrame:
    """Run the flight phase on every shard, followed by the landing phase for sources with a single shard."""

    def sample_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("size", "descending"), ("lot", "ascending")])
        sizes = shard["size"].to_numpy()
        probs = run_flight_phase(
            shard["chance"].to_numpy(),
            sizes,
            splitmix64(shard["lot"].to_numpy(), round_index),
        )
        if shard["shards"][0].as_py() == 1:
            probs = run_landing_phase(probs, sizes)
        return shard.set_column(
            shard.column_names.index("chance"), "chance", pa.array(probs)
        )

    sharded = repartition_for_compute(
        pending.selectExpr("*", "pmod(lot, shards) AS shard"), "source", "shard"
    )
    schema = sharded.schema.toNullable()
    return materialize(
        sharded.groupBy("source", "shard")
        .applyInArrow(sample_shard, schema)
        .drop("shard")
    )


def sample_mix(
    doc_sizes: DataFrame,
    targets: DataFrame,
    seed: int = SEED,
    shard_documents: int = 2048,
) -> DataFrame:
    """Return each document with its source's size and ``target``, its ``copies`` and their total size, ``taken``.

    The copy count is the source's target divided by its size, rounded down or up. Its expected value is exactly that
    ratio, except for at most ten documents per source, which the landing phase rounds to best match the target.
    The remaining error is at most half the size of the largest of those. Ties on size are broken by a seeded hash,
    so the result depends only on the rows and ``seed``. Nothing is sampled from a source of size 0.
    """
    fan_in = shard_documents // MAX_LANDING_DOCUMENTS
    if fan_in < 2:
        raise ValueError(
            f"a shard must hold at least {2 * MAX_LANDING_DOCUMENTS} documents"
        )
    quotas = materialize(
        targets.select(
            "source_size",
            "target",
            *named(
                stratum="struct(source)",
                rate=safe_divide("target", "source_size"),
                shards=f"ceil(documents / {shard_documents})",
            ),
        )
    )
    with_rates = join_skewed_dimension(
        doc_sizes.selectExpr(*_DOCUMENT_COLUMNS, "struct(source) AS stratum"),
        broadcast_if_small(quotas),
        "stratum",
    )
    pending = with_rates.selectExpr(
        "* EXCEPT (stratum)",
        "rate % 1 AS chance",
        f"xxhash64({seed}, fingerprint) AS lot",
    )
    (max_shards,), decided = quotas.selectExpr("coalesce(max(shards), 1)").first(), []
    for round_index in itertools.count():
        round_result = _run_cube_sampling_round(pending, round_index)
        decided.append(round_result.filter("chance IN (0, 1)"))
        if fan_in**round_index >= max_shards:
            break
        pending = round_result.filter("chance NOT IN (0, 1)").withColumns(
            to_column_map(shards=f"ceil(shards / {fan_in})")
        )
    sampled = reduce(DataFrame.union, decided).selectExpr(
        "*", "floor(rate) + bigint(chance) AS copies"
    )
    return sampled.selectExpr(
        *_DOCUMENT_COLUMNS, "source_size", "target", "copies", "copies * size AS taken"
    )


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to its copy count in ``mix``, numbering the copies from 1 in ``copy``.

    An existing ``copy`` column is overwritten. Duplicate rows of one document are reduced to an arbitrary one.
    Rows are replicated only after the single shuffle of the text.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        *named(key=f"struct(doc_id, {_FINGERPRINT} AS fingerprint)"),
    )
    copy_counts = mix.filter("copies > 0").selectExpr(
        "struct(doc_id, fingerprint) AS key", "copies"
    )
    sampled_docs = first_per_group(keyed_docs, ["key"], "key").join(copy_counts, "key")
    replicated = sampled_docs.selectExpr("row", "explode(sequence(1, copies)) AS copy")
    return replicated.select(
        col("row").withField("copy", col("copy")).alias("row")
    ).select("row.*")
