"""Pack tokenized documents into as few training sequences as possible, without splitting them unnecessarily."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from patronage.llm.arrays import sizes_to_offsets
from patronage.llm.bin_completion import pack_by_bin_completion
from patronage.operators.ordering import ordered_list
from patronage.operators.rules import DataCheckError
from patronage.plans.execution import materialize, get_parallelism

_ADDED_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 200,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Every piece must have a ``length`` from 1 to ``capacity``, otherwise :class:`DataCheckError` is raised. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are packed
    separately, and empty input produces empty output.

    A full-length piece forms its own sequence and is not shuffled. The rest are hash-partitioned into shards of
    about ``shard_pieces``, regardless of source or length, and each shard is packed by bin completion.
    ``steps_per_piece`` limits the search for a better packing; every piece is placed regardless.
    """
    input_pieces = pieces.drop(*_ADDED_COLUMNS)
    # Row ids become sequence ids, so materialize them before anything depends on their values.
    rows = materialize(
        input_pieces.select(
            struct("*").alias("piece"),
            expr("bigint(length) AS length"),
            monotonically_increasing_id().alias("row"),
        )
    )
    num_invalid, num_partial = rows.selectExpr(
        f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
        f"count_if(length < {capacity})",
    ).first()
    if num_invalid:
        raise DataCheckError(
            f"{num_invalid} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        length_counts = np.bincount(shard["length"].to_numpy(), minlength=capacity + 1)
        sequences = pack_by_bin_completion(
            length_counts.tolist(), steps_per_piece * max(len(shard), capacity)
        )
        slot_lengths = np.concatenate(sequences)
        piece_counts = [len(sequence) for sequence in sequences]
        # Assign the n-th shortest piece to the n-th shortest slot.
        by_length = np.lexsort([shard["row"].to_numpy(), shard["length"].to_numpy()])
        placed = shard.take(
            by_length[np.argsort(np.argsort(slot_lengths, kind="stable"))]
        )
        first_slots = np.repeat(sizes_to_offsets(piece_counts)[:-1], piece_counts)
        offsets = sizes_to_offsets(slot_lengths)[:-1]
        return pa.table(
            [
                placed["piece"],
                placed["row"].take(first_slots),
                offsets - offsets[first_slots],
            ],
            ["piece", *_ADDED_COLUMNS],
        )

    full_pieces = rows.filter(f"length = {capacity}").selectExpr(
        "piece", "row AS sequence_id", "0L AS offset"
    )
    num_shards = max(1, -(-num_partial // shard_pieces))
    sharded = rows.filter(f"length < {capacity}").withColumn(
        "shard", expr(f"int(pmod(xxhash64(row), {num_shards}))")
    )
    repartitioned = sharded.repartitionById(
        min(num_shards, get_parallelism(pieces.sparkSession)), "shard"
    )
    packed = repartitioned.groupBy("shard").applyInArrow(pack_shard, full_pieces.schema)
    return full_pieces.union(packed).select("piece.*", *_ADDED_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masking.

    Offsets are unique within a sequence, so the order is deterministic. Null and duplicate ``doc_id`` values are
    preserved, one per piece. Other columns are ignored, and empty input produces empty output.
    """
    return packed.groupBy("sequence_id").agg(
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset) AS token_ids"),
        expr(f"{ordered_list('doc_id', 'offset')} AS doc_ids"),
        expr("sort_array(collect_list(offset)) AS offsets"),
    )
