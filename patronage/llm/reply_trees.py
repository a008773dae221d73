"""Extract conversations from reply trees by selecting the highest-scoring root-to-leaf paths.

Uses pointer jumping: every message points to an ancestor and each self-join doubles the distance, so the
number of joins is logarithmic in tree depth for any tree shape. Paths are scored before they are expanded,
and only ids are shuffled until the selected paths are joined back to their texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from patronage.functions.sql import to_column_map, named
from patronage.llm.sieve import with_keys, anti_join_keys
from patronage.operators.ordering import first_per_group, top_per_group
from patronage.plans.execution import materialize

_CONTENT_EXPRS = {"role": "coalesce(role, '')", "text": "coalesce(text, '')"}
_BRANCH_POSITION_COLUMNS = [
    "branch.branch",
    "branch.branch_score",
    "depth - 1 AS turn",
    "node.message_id",
]


def _key(messages: DataFrame, id_col: str) -> str:
    """Return SQL for a struct join key. Struct fields compare null-safely, so a null ``conv_id`` is a valid tree id."""
    key_type = messages.select("conv_id", "message_id").schema.simpleString()
    return f"if({id_col} IS NULL, NULL, cast(struct(conv_id, {id_col}) AS {key_type}))"


def _run_pointer_jumping(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and ``total`` score of each node's path to its root, and its ancestors 1, 2, 4, ... steps up."""
    paths = nodes.select("node", "ancestor", *named(depth="1L", total="score"))
    jumps, prev_count = [], None
    # If no node reaches a root during an iteration, the remaining nodes are in or descend from a cycle.
    while (unresolved_count := paths.filter("ancestor IS NOT NULL").count()) not in (
        0,
        prev_count,
    ):
        prev_count = unresolved_count
        unresolved = paths.filter("ancestor IS NOT NULL")
        jumps.append(unresolved.select("node", "ancestor"))
        ancestor_paths = paths.toDF("ancestor", "further", "more_depth", "more_total")
        extended_paths = unresolved.join(ancestor_paths, "ancestor", "left").selectExpr(
            "node",
            "further",
            "depth + coalesce(more_depth, 0)",
            "total + coalesce(more_total, 0)",
        )
        paths = materialize(paths.filter("ancestor IS NULL").union(extended_paths))
    return paths.filter("ancestor IS NULL").drop("ancestor"), jumps


def _add_ancestors(members: DataFrame, jump: tuple[int, DataFrame]) -> DataFrame:
    power, ancestors = jump
    node_and_ancestor = f"inline(array(struct(node, depth), struct(ancestor AS node, depth - {2**power} AS depth)))"
    return (
        members.join(ancestors, "node", "left")
        .selectExpr("branch", node_and_ancestor)
        .filter("node IS NOT NULL AND depth > 0")
    )


def _messages_to_nodes(messages: DataFrame, **extra_columns: str) -> DataFrame:
    node = _key(messages, "message_id")
    ancestor = _key(messages, "parent_id")
    columns = named(
        node=node,
        ancestor=ancestor,
        score="nanvl(coalesce(double(score), 0D), 0D)",
        **extra_columns,
    )
    return messages.filter("message_id IS NOT NULL").select(*columns)


def _find_best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return each ``node`` on the best paths of its tree, with the ``branch`` and the node's ``depth`` in it."""
    edges = materialize(
        first_per_group(_messages_to_nodes(messages), ["node"], "score DESC, ancestor")
    )
    paths, jumps = _run_pointer_jumping(edges)
    leaves = paths.join(
        edges.selectExpr("ancestor AS node").distinct(), "node", "left_anti"
    )
    scored = leaves.selectExpr(
        "node", "node.conv_id", "depth", "round(total / depth, 9) AS branch_score"
    )
    top_leaves = top_per_group(
        scored, ["conv_id"], "branch_score DESC, depth DESC, node", branches
    )
    branch_leaves = top_leaves.selectExpr(
        "struct(rank AS branch, branch_score) AS branch", "node", "depth"
    )
    return reduce(_add_ancestors, reversed(list(enumerate(jumps))), branch_leaves)


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` paths of each ``conv_id``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths are
    ranked by highest mean score, then longest path, then smallest leaf id. The result has ``conv_id``,
    ``branch`` (the 1-based rank), ``branch_score``, ``turn`` (0-based), ``message_id``, ``role`` and ``text``.

    A message with a null or missing parent is a root. Messages that have no id, are in a cycle or descend from
    one are dropped. Duplicate ids keep the highest-scoring row. A null score is treated as 0, and a null role
    or text as empty. Extra columns are ignored, and empty input gives empty output.
    """
    nodes = first_per_group(
        _messages_to_nodes(messages, **_CONTENT_EXPRS),
        ["node"],
        "score DESC, ancestor, role, text",
    )
    return (
        _find_best_paths(messages, branches)
        .join(nodes, "node")
        .selectExpr("node.conv_id", *_BRANCH_POSITION_COLUMNS, *_CONTENT_EXPRS)
    )


def _assign_message_ids(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``content`` and ``message_id``, shuffling text only where it breaks a tie."""
    keyed_turns = turns.selectExpr("*", "xxhash64(conv_id, turn, role) AS slot")
    tie_flags = keyed_turns.groupBy("slot").agg(
        *named(is_tied="min(content) < max(content)")
    )
    tied_keys = materialize(tie_flags.filter("is_tied").select("slot"))
    pruned_turns = with_keys(keyed_turns, tied_keys).union(
        anti_join_keys(keyed_turns, tied_keys).withColumns(to_column_map(text="''"))
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)"
    )
    return materialize(
        pruned_turns.select("conv_id", "content", *named(message_id=row_number_expr))
    )


def build_linear_branches(turns: DataFrame) -> DataFrame:
    """Like :func:`select_best_branches`, for conversations where each row replies to the previous one by ``turn``.

    All rows are kept, including duplicates: null turns sort last, and ties are broken by role and text. Since every
    text is on its conversation's path, it is shuffled only once, directly to the partition that formats it.
    """
    hashed_turns = turns.select("conv_id", "turn", *named(**_CONTENT_EXPRS)).selectExpr(
        "*", "xxhash64(role, text) AS content"
    )
    messages = _assign_message_ids(hashed_turns).select(
        "*", *named(parent_id="nullif(message_id - 1, 0)", score="0D")
    )
    paths = _find_best_paths(messages, 1).join(
        _messages_to_nodes(messages, content="content"), "node"
    )
    positions = paths.selectExpr(
        "node.conv_id",
        "content",
        f"struct({', '.join(_BRANCH_POSITION_COLUMNS)}) AS place",
    )
    combined = positions.unionByName(
        hashed_turns.selectExpr("conv_id", "content", "struct(role, text) AS said"),
        True,
    )
    fill_expr = "first(said) OVER (PARTITION BY conv_id, content ORDER BY said IS NULL ROWS UNBOUNDED PRECEDING)"
    filled = combined.repartition("conv_id").withColumns(to_column_map(said=fill_expr))
    return filled.filter("place IS NOT NULL").select("conv_id", "place.*", "said.*")
