"""Arrow and NumPy helpers for the work that is done inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TARGET_BATCH_BYTES = 2 * 2**20


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches with about 2 MB of ``column``, which bounds a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // _TARGET_BATCH_BYTES, prepend=-1)
        )
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, laid end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of a flat array between successive offsets, as binary values that share its memory."""
    bounds = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], pa.py_buffer(data)]
    )


def encode_words(word_lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, every non-empty word as an index into them, and the row that each belongs to."""
    words = word_lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    rows = np.repeat(
        np.arange(len(word_lists)),
        pc.list_value_length(word_lists).fill_null(0).to_numpy(),
    )
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[filled], rows[filled]


def splitmix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Unsigned 64-bit hashes of 64-bit keys, independent for each seed (the SplitMix64 finaliser)."""
    mixed = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)
