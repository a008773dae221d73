"""Hashed word shingle sets for documents, and exact Jaccard similarity checks between them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from patronage.llm.arrays import (
    encode_words,
    rebatch_by_size,
    sizes_to_offsets,
    concat_ranges,
)
from patronage.llm.corpus import select_texts

_COLUMN_BATCH_SIZE = 2048
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hash_arrays) -> np.ndarray:
    """Combine arrays of hashes element-wise into 64-bit hashes. The result depends on the order of the arrays."""
    combined = np.zeros(len(hash_arrays[0]), np.uint64)
    for hashes in hash_arrays:
        combined = (combined ^ (combined >> 29) ^ hashes) * _GOLDEN_RATIO
    return combined.view(np.int64)


def iter_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer words forms a single shingle.
    """
    vocabulary, word_ids, row_ids = encode_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        word_ids
    ]
    padded = np.append(word_hashes, np.zeros(size, np.uint64))
    shingles = combine_hashes([padded[i : i + len(word_hashes)] for i in range(size)])
    for start, end in pairwise(
        sizes_to_offsets(np.bincount(row_ids, minlength=len(texts))).tolist()
    ):
        if end - start >= size:
            sorted_shingles = np.sort(shingles[start : end - size + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            yield (
                combine_hashes(word_hashes[start:end, None])
                if end > start
                else shingles[:0]
            )


def with_shingles(docs: DataFrame, size: int) -> DataFrame:
    """Return the ``doc_id`` and full set of ``shingles`` for each document."""

    def compute_shingles(batches):
        for batch in rebatch_by_size(batches, "text"):
            sets = pa.array(
                iter_shingle_sets(batch["text"], size), pa.list_(pa.int64())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

    return select_texts(docs).mapInArrow(
        compute_shingles, "doc_id long, shingles array<long>"
    )


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose shingle sets have a Jaccard similarity of at least ``percent`` percent."""
    joined = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    overlap = "bigint(size(array_intersect(of_a, of_b)))"
    return joined.filter(
        f"{100 + percent} * {overlap} >= {percent}L * (size(of_a) + size(of_b))"
    ).select("a", "b")


def compute_match_matrix(
    left: pa.ChunkedArray, right: pa.ChunkedArray, percent: int
) -> np.ndarray:
    """Test every left/right pair of sets against the Jaccard threshold, using a matrix product over common shingles."""
    sizes = [
        pc.list_value_length(sets).to_numpy().astype(np.int64) for sets in (left, right)
    ]
    sides = []
    for sets, size in zip((left, right), sizes):
        shingles = pc.list_flatten(sets).to_numpy()
        order = np.argsort(shingles)
        sides.append(
            (shingles[order], np.repeat(np.arange(len(sets)), size)[order], len(sets))
        )

    def build_incidence(
        columns: np.ndarray, shingles: np.ndarray, rows: np.ndarray, num_rows: int
    ) -> np.ndarray:
        starts, ends = (
            np.searchsorted(shingles, columns, side) for side in ("left", "right")
        )
        matrix = np.zeros((num_rows, len(columns)), np.float32)
        matrix[
            rows[concat_ranges(starts, ends - starts)],
            np.repeat(np.arange(len(columns)), ends - starts),
        ] = 1
        return matrix

    common = np.intersect1d(sides[0][0], sides[1][0])
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        left_block, right_block = (
            build_incidence(common[start : start + _COLUMN_BATCH_SIZE], *side)
            for side in sides
        )
        overlaps += left_block @ right_block.T
    return (100 + percent) * overlaps >= percent * np.add.outer(*sizes)
