"""Gradient-boosted tree training that matches Spark ML at a fraction of its per-row cost.

Spark ML visits every feature of every row, as objects, for each level of each tree. Here the bin indices of several
features are bit-packed into one small integer (a pack), and the cached partitions hold arrays of those. Each task
builds a joint histogram per pack and marginalizes it into per-feature histograms; only these fixed-size histograms
reach the driver. Thresholds, residuals and split selection follow Spark ML, so the trees are identical up to rounding,
and the ensemble can be extended incrementally.

Each pass builds leaf histograms under speculative splits for the tree's upper levels. These aggregate to the levels
above, so every split is still chosen from all rows, and a misprediction only costs an extra pass. Below finalized
splits, only the smaller child's histogram is built; its sibling's is derived by subtraction from the parent's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from patronage.models.trees import Split
from patronage.plans.execution import settle_worker

_BINS, _SAMPLED_ROWS = 32, 10_000
_PACK_BITS = 11
_BATCHES_PER_CHUNK = 12
_TREES_BETWEEN_UPDATES = 8
_SPECULATIVE_LEVELS = 2
# Every pass pays the startup cost of every task, so beyond a few tasks, increase task size before task count.
_FEW_TASKS = 12
_ROWS_PER_TASK = 500_000
_ROWS_PER_LARGE_TASK = 2_000_000
_INVALID_INPUT_MESSAGE = (
    "training needs finite features, valid labels and weights of at least 0"
)
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK


class _Chunk(NamedTuple):
    """A block of rows with their packed bins (one array row per pack) and ``margins`` under the current ensemble.

    A label or weight that is constant across the chunk is stored as a single element.
    """

    held_back: bool
    packs: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    def at(self, rows: np.ndarray) -> _Chunk:
        labels, weights = (
            array.take(rows) if len(array) > 1 else array
            for array in (self.labels, self.weights)
        )
        return _Chunk(
            self.held_back,
            self.packs.take(rows, 1),
            labels,
            weights,
            self.margins.take(rows),
        )


class _Tree(NamedTuple):
    """A tree stored as per-level splits plus leaf values.

    Each level maps a node n, with children 2n and 2n + 1, to its split feature and last left bin. ``counted`` marks
    the leaves whose histograms are built directly: either all of them, or the smaller of each sibling pair.
    """

    levels: tuple[dict[int, tuple[int, int]], ...] = ()
    values: np.ndarray = np.zeros(1)
    counted: np.ndarray = np.ones(1, bool)

    @property
    def key(self) -> tuple:
        return tuple(tuple(splits.items()) for splits in self.levels)

    def top(self, depth: int) -> _Tree:
        """Return the tree truncated to ``depth`` levels, with all leaves marked as counted."""
        return _Tree(self.levels[:depth], np.zeros(2**depth), np.ones(2**depth, bool))


def _collapse_if_constant(array: np.ndarray) -> np.ndarray:
    return array[:1] if (array == array[0]).all() else array


def _derive_sibling_histograms(
    tree: _Tree, counted: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return all leaf histograms, deriving siblings by subtracting the ``counted`` ones from their ``parents``."""
    siblings = parents - counted
    siblings[1:, siblings[1] <= 1e-12 * parents[1]] = 0
    return np.where(
        tree.counted[:, None, None],
        counted.repeat(2, axis=1),
        siblings.repeat(2, axis=1),
    )


def _aggregate_to_level(histograms: np.ndarray, level: int) -> np.ndarray:
    """Sum the leaf histograms into one histogram per node at ``level``."""
    return histograms.reshape(3, 2**level, -1, *histograms.shape[2:]).sum(axis=2)


def _compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split a sample into bins of similar weight; zeros get the rest of ``expected_weight``."""
    distinct, inverse = np.unique(np.append(values, 0.0), return_inverse=True)
    value_weights = np.bincount(inverse[:-1], weights * (values != 0), len(distinct))
    value_weights[inverse[-1]] = expected_weight - value_weights.sum()
    mask = (distinct != 0) | (
        value_weights > 100 * np.finfo(float).eps * np.count_nonzero(values)
    )
    midpoints = (distinct[mask][:-1] + distinct[mask][1:]) / 2
    cumulative = np.cumsum(value_weights[mask]).tolist()
    if len(midpoints) < _BINS:
        return midpoints
    thresholds, target = [], expected_weight / _BINS
    for midpoint, before, after in zip(midpoints.tolist(), cumulative, cumulative[1:]):
        if abs(before - target) < abs(after - target):
            thresholds.append(midpoint)
            target += expected_weight / _BINS
    return np.array(thresholds)


def _sample(rows: DataFrame, fraction: float, seed: int) -> pa.RecordBatch:
    """Sample the same ``fraction`` of rows that Spark ML uses to compute thresholds with this seed."""
    spark = rows.sparkSession
    if fraction < 1:
        # Only the JVM RDD sampler reproduces Spark ML's sample; the DataFrame and Python samplers pick different rows.
        sampler_seed = getattr(
            spark._jvm, "org.apache.spark.util.random.XORShiftRandom"
        )(seed).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sampler_seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    return pa.concat_batches(rows.toArrow().to_batches())


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return batch["numbers"].flatten().to_numpy().reshape(len(batch), -1).T.copy()


@dataclass(frozen=True)
class _Booster:
    """Executor-side binning and histogram building, and driver-side split selection. Class labels are -1 and 1."""

    thresholds: Sequence[np.ndarray]
    classifies: bool

    @cached_property
    def fields(self) -> dict[int, tuple[int, int, int]]:
        """The pack index, bit offset and bit width of each feature."""
        fields, used_bits = {}, [0] * len(self.thresholds)
        for feature, thresholds in sorted(
            enumerate(self.thresholds), key=lambda entry: -len(entry[1])
        ):
            bits = len(thresholds).bit_length()
            pack = next(
                pack for pack, used in enumerate(used_bits) if used + bits <= _PACK_BITS
            )
            fields[feature] = pack, used_bits[pack], bits
            used_bits[pack] += bits
        return fields

    @property
    def pack_count(self) -> int:
        return 1 + max(pack for pack, *_ in self.fields.values())

    def _packs(self, batch: pa.RecordBatch) -> np.ndarray:
        columns = _columns(batch)
        if not np.isfinite(columns).all():
            raise ValueError(_INVALID_INPUT_MESSAGE)
        packs = np.zeros((self.pack_count, len(batch)), np.uint16)
        for feature, (pack, shift, _) in self.fields.items():
            packs[pack] |= (columns[feature] > self.thresholds[feature][:, None]).sum(
                axis=0, dtype=np.uint16
            ) << shift
        return packs

    def _pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("label", "weight", "held_back")
        binned = (
            [self._packs(batch), *(np.array(batch[name]) for name in names)]
            for batch in filter(len, batches)
        )
        for batch_group in batched(binned, _BATCHES_PER_CHUNK):
            packs, labels, weights, is_holdout = map(np.hstack, zip(*batch_group))
            is_valid = (weights >= 0) & (
                np.isin(labels, (0, 1)) if self.classifies else np.isfinite(labels)
            )
            if not (np.isfinite(weights).all() and is_valid.all()):
                raise ValueError(_INVALID_INPUT_MESSAGE)
            labels, group_keys = (
                (2 * labels - 1, is_holdout + 2 * labels)
                if self.classifies
                else (labels, is_holdout)
            )
            for group_key in np.unique(group_keys):
                rows = np.flatnonzero(group_keys == group_key)
                arrays = (
                    packs.take(rows, 1),
                    _collapse_if_constant(labels[rows]),
                    _collapse_if_constant(weights[rows]),
                )
                yield pa.record_batch(
                    {
                        "held_back": [bool(is_holdout[rows[0]])],
                        "arrays": [[a.tobytes() for a in arrays]],
                    }
                )

    def chunk(self, batch: pa.RecordBatch) -> _Chunk:
        """Convert a small batch into a single training chunk, without regrouping its rows."""
        labels, weights = (batch[name].to_numpy() for name in ("label", "weight"))
        return _Chunk(
            False,
            self._packs(batch),
            2 * labels - 1 if self.classifies else labels,
            weights,
            0 * labels,
        )

    def chunks(self, rows: DataFrame, max_tasks: int) -> RDD:
        """Pack the rows in a deterministic order. Packed data is small, so use at most ``max_tasks`` partitions."""

        def unpack(row) -> _Chunk:
            packs = np.frombuffer(row.arrays[0], np.uint16).reshape(self.pack_count, -1)
            return _Chunk(
                row.held_back,
                packs,
                *map(np.frombuffer, row.arrays[1:]),
                np.zeros(packs.shape[1]),
            )

        packed_df = rows.mapInArrow(
            self._pack, "held_back boolean, arrays array<binary>"
        )
        if max_tasks < packed_df.rdd.getNumPartitions():
            indexed_df = packed_df.selectExpr(
                "*",
                "monotonically_increasing_id() place",
                f"spark_partition_id() % {max_tasks} task",
            )
            packed_df = indexed_df.repartitionById(
                max_tasks, "task"
            ).sortWithinPartitions("place")
        return packed_df.rdd.map(unpack)

    def _leaves(self, tree: _Tree, chunk: _Chunk) -> np.ndarray:
        nodes = np.zeros(len(chunk.margins), np.min_scalar_type(len(tree.values)))
        for splits in tree.levels:
            children = 2 * nodes
            for node, (feature, split_bin) in splits.items():
                pack, shift, bits = self.fields[feature]
                goes_right = (
                    chunk.packs[pack] & (2**bits - 1) << shift
                ) > split_bin << shift
                children += ((nodes == node) & goes_right).view(np.uint8)
            nodes = children
        return nodes.astype(np.intp)

    def updated(self, trees: Sequence[_Tree], chunk: _Chunk) -> _Chunk:
        margins = chunk.margins.copy()
        for tree in trees:
            margins += tree.values.take(self._leaves(tree, chunk), mode="clip")
        return chunk._replace(margins=margins)

    def sums(
        self,
        pending_trees: Sequence[_Tree],
        tree: _Tree,
        with_counts: bool,
        chunks: Iterable[_Chunk],
    ) -> Iterator[tuple]:
        """Yield the holdout loss and weight, and the training count, weight and residual by counted leaf, feature and bin.

        The loss is computed only if all leaves are counted; counts and weights only if ``with_counts`` is set.
        """
        settle_worker()
        num_leaves = int(tree.counted.sum())
        holdout_totals = np.zeros(2)
        joint_histograms = np.zeros((self.pack_count, 3, num_leaves << _PACK_BITS))
        for chunk in chunks:
            if tree.counted.all():
                offsets = (
                    None if chunk.held_back else self._leaves(tree, chunk) << _PACK_BITS
                )
            elif chunk.held_back:
                continue
            else:
                nodes = self._leaves(tree, chunk)
                rows = np.flatnonzero(tree.counted.take(nodes, mode="clip"))
                chunk = chunk.at(rows)
                offsets = nodes.take(rows) >> 1 << _PACK_BITS
            _, packs, labels, weights, margins = self.updated(pending_trees, chunk)
            if chunk.held_back:
                losses = (
                    2 * np.logaddexp(0, -2 * labels * margins)
                    if self.classifies
                    else (labels - margins) ** 2
                )
                holdout_totals += (weights * losses).sum(), weights.mean() * len(losses)
                continue
            residuals = (
                4 * labels / (1 + np.exp(2 * labels * margins))
                if self.classifies
                else 2 * (labels - margins)
            )
            residuals *= weights
            for pack, (counts, weight_sums, residual_sums) in zip(
                packs, joint_histograms
            ):
                cells = offsets + pack
                residual_sums += np.bincount(cells, residuals, len(residual_sums))
                if with_counts:
                    counts += (chunk_counts := np.bincount(cells, None, len(counts)))
                    weight_sums += (
                        chunk_counts * weights
                        if len(weights) == 1
                        else np.bincount(cells, weights, len(weight_sums))
                    )
        histograms = np.zeros(
            (
                3,
                num_leaves,
                len(self.fields),
                2 ** max(1, *(bits for *_, bits in self.fields.values())),
            )
        )
        for feature, (pack, shift, bits) in self.fields.items():
            by_bin = joint_histograms[pack].reshape(
                3, num_leaves, -1, 2**bits, 2**shift
            )
            histograms[:, :, feature, : 2**bits] = np.einsum("alhbs->alb", by_bin)
        yield holdout_totals, histograms

    def deepened(
        self, tree: _Tree, histograms: np.ndarray, min_leaf_rows: int
    ) -> _Tree:
        """Add a level to the tree, choosing for each leaf the split that most reduces the residual variance."""
        left = histograms.cumsum(axis=3)[..., :-1]
        right = histograms[..., ::-1].cumsum(axis=3)[..., -2::-1]
        means = [
            np.divide(side[2], side[1], np.zeros_like(side[2]), where=side[1] > 0)
            for side in (left, right, left + right)
        ]
        gains = left[1] * right[1] * (means[0] - means[1]) ** 2
        gains[
            (np.minimum(left[0], right[0]) < min_leaf_rows)
            | np.isclose(means[0], means[1], 1e-10, 0)
        ] = 0
        splits = {}
        values = np.repeat(means[2][:, 0, 0], 2)
        counted = np.tile([False, True], len(gains))
        for leaf, leaf_gains in enumerate(gains):
            if leaf_gains.max() > 0:
                # Treat gains that differ only by rounding error as ties and take the first split.
                splits[leaf] = divmod(
                    int(np.argmax(leaf_gains >= leaf_gains.max() * (1 - 1e-10))),
                    leaf_gains.shape[1],
                )
                values[2 * leaf : 2 * leaf + 2] = [
                    side[leaf][splits[leaf]] for side in means[:2]
                ]
                if left[0, leaf][splits[leaf]] < right[0, leaf][splits[leaf]]:
                    counted[2 * leaf : 2 * leaf + 2] = True, False
        return _Tree((*tree.levels, splits), values, counted)

    def root(self, tree: _Tree, level: int = 0, node: int = 0) -> Split | float:
        if level == len(tree.levels):
            return float(tree.values[node])
        if node not in tree.levels[level]:
            return self.root(tree, level + 1, 2 * node)
        feature, split_bin = tree.levels[level][node]
        children = (self.root(tree, level + 1, 2 * node + side) for side in (0, 1))
        return Split(feature, float(self.thresholds[feature][split_bin]), *children)


class _Forecast:
    """Predicts a tree's upper splits from a ``sample`` in which each row represents ``scale`` rows.

    A sample is too noisy to identify the best split, but it tracks how a histogram changes from tree to tree. Its
    error is therefore recorded whenever a full pass covers a set of nodes, and subtracted when those nodes recur.
    """

    def __init__(self, booster: _Booster, sample: _Chunk, scale: float):
        self._booster = booster
        self._sample = sample
        self._scale = scale
        self._errors: dict[tuple, np.ndarray] = {}

    def _estimate(self, tree: _Tree) -> np.ndarray:
        ((_, histograms),) = self._booster.sums((), tree, True, [self._sample])
        return self._scale * histograms

    def extended(self, tree: _Tree, depth: int, min_leaf_rows: int) -> _Tree:
        """Extend the tree to ``depth`` levels with predicted splits."""
        for level in range(len(tree.levels), depth):
            histograms = self._estimate(tree.top(level)) - self._errors.get(tree.key, 0)
            tree = self._booster.deepened(tree, histograms, min_leaf_rows)
        return tree.top(depth)

    def correct(self, speculative_tree: _Tree, histograms: np.ndarray) -> None:
        """Record the sampling error against the exact leaf ``histograms`` of a speculative tree."""
        errors = self._estimate(speculative_tree) - histograms
        self._errors |= {
            speculative_tree.key[:level]: _aggregate_to_level(errors, level)
            for level in range(len(speculative_tree.levels))
        }

    def add(self, tree: _Tree) -> None:
        """Update the sample's margins with a tree that was added to the ensemble."""
        self._sample = self._booster.updated([tree], self._sample)


@dataclass(frozen=True)
class PackedRows:
    """Binned training data that can be reused to train multiple ensembles, including concurrently."""

    spark: SparkSession
    booster: _Booster
    chunks: RDD
    sample: _Chunk
    sampled_share: float

    def grow(
        self, depth: int, learning_rate: float, min_leaf_rows: int
    ) -> Iterator[tuple[Split | float, float | None]]:
        """Yield trees until the iterator is closed; their outputs sum to the margin.

        Each tree is paired with the mean holdout loss of the ensemble so far, or None if there are no holdout rows.
        """
        booster = self.booster
        current_rdd = self.chunks
        cached_rdds = []
        pending_trees = ()
        last_root = None
        tree = _Tree()
        forecast = _Forecast(booster, self.sample, 1 / self.sampled_share)
        speculative_depth = min(depth - 1, _SPECULATIVE_LEVELS)
        histograms, count_cache = None, {}
        try:
            while True:
                is_finalized = len(tree.levels) >= max(speculative_depth, 1)
                pass_tree = (
                    tree
                    if is_finalized
                    else forecast.extended(tree, speculative_depth, min_leaf_rows)
                )
                with_counts = is_finalized or pass_tree.key not in count_cache
                partition_sums = current_rdd.mapPartitions(
                    partial(booster.sums, pending_trees, pass_tree, with_counts)
                ).collect()
                (loss, weight), leaf_histograms = map(sum, zip(*partition_sums))
                if is_finalized:
                    leaf_histograms = _derive_sibling_histograms(
                        tree, leaf_histograms, histograms
                    )
                else:
                    # Identical splits select the same rows, so reuse counts and weights; only residuals change.
                    leaf_histograms[:2] = count_cache.setdefault(
                        pass_tree.key, leaf_histograms[:2]
                    )
                    forecast.correct(pass_tree, leaf_histograms)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                if last_root is not None and not tree.levels:
                    yield last_root, loss / weight if weight else None
                while tree.levels == pass_tree.levels[: len(tree.levels)]:
                    histograms = _aggregate_to_level(leaf_histograms, len(tree.levels))
                    tree = booster.deepened(tree, histograms, min_leaf_rows)
                if len(tree.levels) == depth:
                    # The first tree fits the labels at full weight; they equal half the residuals of an empty model.
                    pending_trees += (
                        tree._replace(
                            values=(0.5 if last_root is None else learning_rate)
                            * tree.values
                        ),
                    )
                    forecast.add(pending_trees[-1])
                    last_root, tree = booster.root(pending_trees[-1]), _Tree()
                if len(pending_trees) == _TREES_BETWEEN_UPDATES:
                    cached_rdds.append(
                        current_rdd := current_rdd.map(
                            partial(booster.updated, pending_trees)
                        ).persist(_STORAGE_LEVEL)
                    )
                    pending_trees = ()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()


@contextmanager
def packed(
    rows: DataFrame, classifies: bool, holds_back: bool, seed: int
) -> Iterator[PackedRows]:
    """Bin and cache the rows for the duration of the context. If ``holds_back``, flagged rows form the holdout set."""
    spark = rows.sparkSession
    is_holdout = rows["held_back"] & holds_back
    rows = rows.select("numbers", "label", "weight", is_holdout.alias("held_back"))
    train_df = rows.filter("NOT held_back")
    count, total_weight = train_df.selectExpr("count(*)", "sum(weight)").first()
    sample = _sample(train_df, fraction := min(_SAMPLED_ROWS / count, 1.0), seed)
    weights = sample["weight"].to_numpy(zero_copy_only=False)
    booster = _Booster(
        [
            _compute_bin_thresholds(column, weights, fraction * total_weight)
            for column in _columns(sample)
        ],
        classifies,
    )
    max_tasks = max(
        min(count // _ROWS_PER_TASK + 1, _FEW_TASKS), count // _ROWS_PER_LARGE_TASK
    )
    chunks = booster.chunks(rows, max_tasks).persist(_STORAGE_LEVEL)
    try:
        chunks.count()
        yield PackedRows(spark, booster, chunks, booster.chunk(sample), fraction)
    finally:
        chunks.unpersist()
