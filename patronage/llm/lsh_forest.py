"""An LSH forest (Bawa et al., 2005) over MinHash signatures, stored as one range-partitioned sorted table.

Each tree sorts the documents by its own sequence of MinHash values. The first few values form the ``stem``,
a bucket key that two documents must share to be compared. One byte from each remaining value forms the
``path``. Documents with a long common prefix are therefore adjacent in sort order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from patronage.llm.arrays import rebatch_by_size
from patronage.llm.corpus import select_texts
from patronage.llm.shingles import combine_hashes, iter_shingle_sets

_PATH_BYTES = 4
_SHINGLE_BATCH_SIZE = 1024


def _common_prefix_depths(stems: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the common prefix depth of adjacent rows: 0 if the stems differ, else 1 + the equal leading path bytes."""
    diff_bits = (paths[1:] ^ paths[:-1]).view(np.uint32)
    equal_bytes = sum(
        (diff_bits >> (8 * i) == 0).astype(np.int8) for i in range(_PATH_BYTES)
    )
    return np.where(stems[1:] == stems[:-1], 1 + equal_bytes, 0)


@dataclass(frozen=True)
class LSHForest:
    """A MinHash index that generates candidate pairs of similar documents.

    Two documents with Jaccard similarity ``s`` share no stem with probability ``(1 - s ** stem_depth) ** trees``.
    With the defaults, that is 5e-6 at a similarity of 0.75 and 5e-8 at 0.8.
    """

    trees: int = 32
    stem_depth: int = 4
    leaf_size: int = 4
    seed: int = 1

    @cached_property
    def _multipliers(self) -> np.ndarray:
        num_hashes = self.trees * (self.stem_depth + _PATH_BYTES)
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        hashes = (shingles >> 32).astype(np.uint32) | 1
        minhashes = np.full_like(self._multipliers, 2**32 - 1)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        return minhashes

    def sign(self, docs: DataFrame, shingle_words: int) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest``, ``stems`` and ``paths``."""

        def compute_signatures(batches):
            for batch in rebatch_by_size(batches, "text"):
                shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
                levels = (
                    np.array([self._minima(s) for s in shingle_sets])
                    .reshape(len(shingle_sets) * self.trees, -1)
                    .T
                )
                tree_ids = np.tile(
                    np.arange(self.trees, dtype=np.uint64), len(shingle_sets)
                )
                stems = combine_hashes([tree_ids, *levels[: self.stem_depth]])
                paths = np.ascontiguousarray(
                    (levels[self.stem_depth :].T >> 1).astype(np.uint8)
                ).view(np.int32)
                offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * self.trees
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": [len(s) for s in shingle_sets],
                        "digest": [
                            xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets
                        ],
                        "stems": pa.ListArray.from_arrays(offsets, stems),
                        "paths": pa.ListArray.from_arrays(offsets, paths.ravel()),
                    }
                )

        schema = "doc_id long, n_shingles long, digest binary, stems array<long>, paths array<int>"
        return select_texts(docs).mapInArrow(compute_signatures, schema)

    def _neighbours_in(self, rows: pa.Table) -> pa.RecordBatch:
        ids = rows["doc_id"].to_numpy()
        # prefix_depths[step - 1][i] is the common prefix depth of rows i and i + step.
        prefix_depths = [
            _common_prefix_depths(rows["stem"].to_numpy(), rows["path"].to_numpy())
        ]
        for step in range(1, self.leaf_size):
            prefix_depths.append(
                np.minimum(prefix_depths[-1][:-1], prefix_depths[0][step:])
            )
        # Depth of each row's longest prefix shared by more than leaf_size rows; its region is one level deeper.
        overflow_depths = np.zeros(len(ids), np.int8)
        for start in range(self.leaf_size + 1):
            window = overflow_depths[start : start + len(prefix_depths[-1])]
            np.maximum(window, prefix_depths[-1], out=window)
        left_ids = [ids[overflow_depths > 0]]
        right_ids = [ids[overflow_depths > 0]]
        for step, depths in enumerate(prefix_depths, 1):
            same_path_as_next = (depths > _PATH_BYTES) & (step == 1)
            matches = np.flatnonzero(
                (depths > overflow_depths[: len(depths)]) | same_path_as_next
            )
            matches = matches[ids[matches] != ids[matches + step]]
            left_ids.append(ids[matches])
            right_ids.append(ids[matches + step])
        pairs = np.sort([np.concatenate(left_ids), np.concatenate(right_ids)], axis=0)
        return pa.record_batch({"a": pairs[0], "b": pairs[1]})

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return candidate pairs ``a < b``, fewer than ``leaf_size`` per document and tree.

        A document's region is its shortest prefix shared by at most ``leaf_size`` documents, so the depth adapts
        to the local density. Each document is paired within its region, or with the next one if their stems and
        paths are identical. A self-pair ``a = b`` flags an oversized stem bucket where some candidates were skipped.

        The id is the last sort key, so any number of identical signatures spreads evenly across partitions.
        A region that crosses a partition boundary is split in that tree only.
        """

        def generate_pairs(batches):
            overlap = []
            for batch in batches:
                rows = pa.Table.from_batches([*overlap, batch])
                yield self._neighbours_in(rows)
                overlap = rows.slice(max(len(rows) - self.leaf_size, 0)).to_batches()

        entries = signatures.selectExpr(
            "inline(arrays_zip(stems, paths)) AS (stem, path)", "doc_id"
        )
        sorted_entries = entries.repartitionByRange(
            *entries.columns
        ).sortWithinPartitions(*entries.columns)
        return sorted_entries.mapInArrow(generate_pairs, "a long, b long").distinct()
