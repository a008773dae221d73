"""Build a trie of conversation prefixes to find shared prefixes and measure the savings from deduplicating them.

Each node is keyed by a 128-bit digest of its turns, so texts are read once and never shuffled. Within a shard, a
minimal perfect hash maps nodes to slots in flat arrays, and subtree sums are accumulated bottom-up through an array
of parent slots.

To avoid skew, a single shard must not hold every descendant of a common prefix. The trie is therefore partitioned
into subtrees (the ``piece`` column) wherever the conversation count drops below a power of ``fan``, and after every
``band`` levels. Each piece then has fewer than ``fan`` nodes on each of its ``band`` levels, regardless of the data.
Totals from descendant pieces are pre-aggregated at the nodes they attach to (``inflows``), so all shards can be
processed in parallel.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.functions.sql import to_column_map, literal, named
from patronage.llm.arrays import to_byte_buffer, rebatch_by_size
from patronage.llm.perfect_hash import PerfectHash
from patronage.operators.ordering import with_rank, with_running_totals
from patronage.operators.skew import broadcast_if_small, join_skewed_dimension
from patronage.plans.execution import (
    materialize,
    get_parallelism,
    repartition_for_compute,
)

_HASH_LANE_COLUMNS = [f"lane_{i}" for i in range(4)]
_ROOT_DIGEST = f"unhex('{'00' * 16}')"
_SUBTREE_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
_NODES_PER_SHARD = 250_000
_IDS_PER_CHUNK = 1024
_CHECKSUMS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, and its ``endings``, which map each ``conv_id`` to the ``node`` where it ends.

    Each node has its digest ``node``, its ``parent`` digest, its ``depth``, the smallest ``conv_id`` passing through
    it and through its parent (``parent_conv_id``), the number of conversations that pass through it (``n_convs``) and
    that end at it (``n_ends``), and ``n_children``. Two columns are sums over its subtree, including the node itself:
    the leaf count ``n_leaves``, and ``saved_tokens``, the size of each node's last turn times ``n_convs - 1``.
    """

    nodes: DataFrame
    endings: DataFrame


def _lanes_to_digest(lanes: Iterable[str]) -> str:
    return "unhex(concat({}))".format(
        ", ".join(f"lpad(hex(({lane}) & {2**32 - 1}), 8, '0')" for lane in lanes)
    )


def _explode_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None, size: str
) -> DataFrame:
    """Return one row per conversation and node on its path, including the root.

    A prefix's digest is the sum of its turn hashes, each of which includes the turn's depth. Unlike a hash chain,
    a running sum can be split across tasks, no matter how long a conversation is.
    """
    hashed = turns.select(
        *named(
            conv_id="bigint(conv_id)",
            turn="turn",
            size=f"coalesce(bigint({size}), 0)",
            role="coalesce(role, '')",
            text="sha2(coalesce(text, ''), 256)",
        )
    )
    ranked = with_rank(
        materialize(hashed),
        ["turn", "role", "text", "size"],
        ["conv_id"],
        many_groups=True,
    )
    turn_hashes = ranked.selectExpr(
        "conv_id",
        "size",
        "rank AS depth",
        "sha2(concat(rank, ' ', text, role), 256) AS hash",
    )
    lanes = named(
        **{
            lane: f"bigint(conv(substr(hash, {8 * i + 1}, 8), 16, 10))"
            for i, lane in enumerate(_HASH_LANE_COLUMNS)
        }
    )
    turn_lanes = turn_hashes.select(
        "conv_id", "size", "depth", *lanes, *named(turns="1L")
    )
    prefixes = with_running_totals(
        turn_lanes,
        ["depth"],
        [*_HASH_LANE_COLUMNS, "turns"],
        ["conv_id"],
        many_groups=True,
    ).select(
        "conv_id",
        "depth",
        "size",
        *named(
            node=_lanes_to_digest(f"running_{lane}" for lane in _HASH_LANE_COLUMNS),
            parent=_lanes_to_digest(
                f"running_{lane} - {lane}" for lane in _HASH_LANE_COLUMNS
            ),
            is_end="depth = total_turns",
        ),
    )
    root_rows = turn_hashes.filter("depth = 1").selectExpr("conv_id", "false AS is_end")
    if conv_ids is not None:
        all_convs = root_rows.union(conv_ids.selectExpr("bigint(conv_id)", "true"))
        root_rows = all_convs.groupBy("conv_id").agg(*named(is_end="min(is_end)"))
    return materialize(
        prefixes.union(
            root_rows.selectExpr(
                "conv_id", "0L", "0L", _ROOT_DIGEST, "binary(NULL)", "is_end"
            )
        )
    )


def _find_split_nodes(prefixes: DataFrame, fan: int, band: int) -> DataFrame:
    """Return the few nodes a child piece can attach to, with ``tier``, the floor of log base ``fan`` of their count."""
    powers = literal([fan**power for power in range(1, 62 // fan.bit_length() + 1)])
    node_counts = prefixes.groupBy("node", "depth").agg(
        *named(members="count(*)", first_member="min(conv_id)")
    )
    split_nodes = node_counts.filter(f"members >= {fan} OR (depth + 1) % {band} = 0")
    return materialize(
        split_nodes.selectExpr(
            "node", "first_member", f"size(filter({powers}, p -> p <= members)) AS tier"
        )
    )


def _assign_subtrees(
    prefixes: DataFrame, split_nodes: DataFrame, band: int
) -> DataFrame:
    """Add ``piece`` to each prefix: the digest of the root of the subtree it is assigned to."""
    tiered = join_skewed_dimension(
        prefixes, broadcast_if_small(split_nodes.select("node", "tier")), "node", "left"
    )
    window_spec = (
        f"PARTITION BY conv_id, depth div {band}, coalesce(tier, 0) ORDER BY depth"
    )
    return materialize(
        tiered.selectExpr(
            *prefixes.columns, f"first(node) OVER ({window_spec}) AS piece"
        )
    )


def _compute_node_counts(prefixes: DataFrame) -> DataFrame:
    """Return the distinct nodes, each with its own contribution to the subtree sums."""
    nodes = prefixes.groupBy("piece", "node", "parent", "depth").agg(
        *named(
            conv_id="min(conv_id)",
            n_convs="count(*)",
            n_ends="count_if(is_end)",
            size="max(size)",
        )
    )
    initial_counts = named(
        n_children="0L",
        n_leaves="bigint(n_ends = n_convs)",
        saved_tokens="(n_convs - 1) * size",
    )
    return materialize(nodes.select("*", *initial_counts).drop("size"))


def _aggregate_child_subtrees(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each ``node`` with child pieces, return their count and the sums over them and all their descendants.

    A piece's sums propagate up the path of its smallest ``conv_id``, so they reach each ancestor piece exactly once.
    """
    totals = nodes.groupBy("piece").agg(
        *named(
            conv_id="min(conv_id)",
            **{name: f"sum({name})" for name in _SUBTREE_SUM_COLUMNS},
        )
    )
    keyed_totals = totals.selectExpr(
        "struct(conv_id, piece) AS entry", "1L AS n_children", *_SUBTREE_SUM_COLUMNS
    )
    piece_roots = prefixes.filter("node = piece").selectExpr(
        "*", "struct(conv_id, piece) AS entry"
    )
    bottom_up_window = "OVER (PARTITION BY conv_id ORDER BY depth DESC)"
    running_totals = piece_roots.join(keyed_totals, "entry", "left").selectExpr(
        f"lead(piece) {bottom_up_window} AS piece",
        "parent AS node",
        "n_children",
        *(f"sum({name}) {bottom_up_window} AS {name}" for name in _SUBTREE_SUM_COLUMNS),
    )
    sums = named(
        **{name: f"sum({name})" for name in ("n_children", *_SUBTREE_SUM_COLUMNS)}
    )
    return running_totals.filter("node IS NOT NULL").groupBy("piece", "node").agg(*sums)


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return (
        to_byte_buffer(digests.combine_chunks())[0]
        .copy()
        .view(np.uint64)
        .reshape(-1, 2)
    )


def _accumulate_subtree_sums(nodes: pa.Table, inflows: pa.Table) -> pa.Table:
    """Compute child counts and subtree sums for one shard, and ``parent_conv_id`` for parents in the same piece."""
    hash_table = PerfectHash(_digests_to_keys(nodes["node"]))
    row_by_slot = np.empty(len(nodes), np.int64)
    row_by_slot[hash_table.slots(_digests_to_keys(nodes["node"]))] = np.arange(
        len(nodes)
    )
    nodes = nodes.take(row_by_slot)

    non_roots = np.flatnonzero(
        (_digests_to_keys(nodes["node"]) != _digests_to_keys(nodes["piece"])).any(
            axis=1
        )
    )
    parents = np.full(len(nodes), -1)
    parents[non_roots] = hash_table.slots(
        _digests_to_keys(nodes["parent"].take(non_roots))
    )
    split_slots = hash_table.slots(_digests_to_keys(inflows["node"]))
    if (parents[non_roots] < 0).any() or (split_slots < 0).any():
        raise ValueError(
            "a node's parent is missing from its piece, so two prefixes share a digest"
        )

    counts = {
        name: nodes[name].to_numpy().copy()
        for name in ("n_children", *_SUBTREE_SUM_COLUMNS)
    }
    for name, values in counts.items():
        values[split_slots] += inflows[name].to_numpy()
    np.add.at(counts["n_children"], parents[non_roots], 1)
    depths = nodes["depth"].to_numpy()
    deepest_first = non_roots[np.argsort(-depths[non_roots])]
    for level in np.split(
        deepest_first, np.flatnonzero(np.diff(depths[deepest_first])) + 1
    ):
        for name in _SUBTREE_SUM_COLUMNS:
            np.add.at(counts[name], parents[level], counts[name][level])

    passthrough = {
        name: nodes[name]
        for name in ("node", "parent", "depth", "conv_id", "n_convs", "n_ends")
    }
    return pa.table(
        {
            **passthrough,
            **counts,
            "parent_conv_id": nodes["conv_id"].take(
                pa.array(parents, mask=parents < 0)
            ),
        }
    )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: str = "octet_length(text)",
    fan: int = 64,
    band: int = 1024,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. ``size`` is a SQL
    expression for the cost of a turn, in bytes by default. ``fan`` and ``band`` affect partitioning, not results.

    Turns are ordered by ``turn`` (nulls first), then role, then the SHA-256 of the text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and long texts are not truncated. Rows with a null
    ``conv_id`` form one conversation, which is a node's smallest ``conv_id`` only if no other passes through the node.
    Extra columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    if fan < 2 or band < 1:
        raise ValueError("fan must be at least 2 and band at least 1")
    prefixes = _explode_prefixes(turns, conv_ids, size)
    split_nodes = _find_split_nodes(prefixes, fan, band)
    prefixes = _assign_subtrees(prefixes, split_nodes, band)
    node_counts = _compute_node_counts(prefixes)

    num_shards = max(
        4 * get_parallelism(turns.sparkSession), node_counts.count() // _NODES_PER_SHARD
    )
    nodes, inflows = (
        repartition_for_compute(
            df.selectExpr("*", f"pmod(xxhash64(piece), {num_shards}) AS shard"), "shard"
        ).groupBy("shard")
        for df in (node_counts, _aggregate_child_subtrees(prefixes, node_counts))
    )
    schema = (
        node_counts.drop("piece")
        .selectExpr("*", "conv_id AS parent_conv_id")
        .schema.toNullable()
    )
    subtree_sums = nodes.cogroup(inflows).applyInArrow(_accumulate_subtree_sums, schema)
    parent_lookup = broadcast_if_small(
        split_nodes.selectExpr("node AS parent", "first_member")
    )
    trie_nodes = join_skewed_dimension(
        subtree_sums, parent_lookup, "parent", "left"
    ).withColumns(
        to_column_map(parent_conv_id="coalesce(parent_conv_id, first_member)")
    )
    return PrefixTrie(
        trie_nodes.select(*schema.names),
        prefixes.filter("is_end").select("conv_id", "node"),
    )


def _hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_checksum(chunks: Iterable[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256()
        for i, (_, ids) in enumerate(chunks):
            hasher.update(f",{ids}".encode() if i else ids.encode())
        return hasher.hexdigest()

    rows = (
        row
        for input_batch in rebatch_by_size(batches, "ids")
        for row in zip(*input_batch.to_pydict().values())
    )
    checksums = (
        (node, compute_checksum(chunks))
        for node, chunks in itertools.groupby(rows, itemgetter(0))
    )
    for batch in itertools.batched(checksums, _CHECKSUMS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch))), ["node", "ends_sha256"])


def with_ending_checksums(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated non-null ids that end there.

    Ids are concatenated in parallel, one chunk per id range. SHA-256 cannot be parallelized, so each node's chunks
    are then streamed through it in order, and the full id list is never held in memory.
    """
    chunks = (
        trie.endings.dropna()
        .groupBy("node", *named(chunk=f"conv_id div {_IDS_PER_CHUNK}"))
        .agg(
            *named(
                ids="array_join(cast(sort_array(collect_list(conv_id)) AS array<string>), ',')"
            )
        )
    )
    sorted_chunks = (
        chunks.repartition("node")
        .sortWithinPartitions("node", "chunk")
        .select("node", "ids")
    )
    checksums = sorted_chunks.mapInArrow(
        _hash_chunks, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(checksums, "node", "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )
