"""The conversation trie against one spelled out prefix by prefix. All turns are made up for the tests."""

import hashlib
import random

import duckdb
import numpy as np
import pytest

from patronage.llm import jobs
from patronage.llm.perfect_hash import PerfectHash
from patronage.llm.prefix_trie import (
    _assign_subtrees,
    _find_split_nodes,
    _explode_prefixes,
    build_prefix_trie,
    with_ending_checksums,
)
from patronage.llm.statements import CONVERSATION_PREFIXES_SQL
from tests.llm.support import sort_rows, prose, collect_sorted_rows
from tests.support import assert_same_rows
from tests.test_recovery import inject_first_attempt_failure, lose_shuffle_files

TRIE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def flatten_chats(chats):
    return [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]


def build_trie_brute_force(chats):
    ids_by_prefix = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    leaves = ids_by_prefix.keys() - set(parents)

    def get_min_conv_id(prefix):
        return min(set(ids_by_prefix[prefix]) - {None}, default=None)

    def build_node_row(prefix):
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        ending_ids = sorted(
            c
            for c in set(ids_by_prefix[prefix]) - {None}
            if len(chats[c]) == len(prefix)
        )
        return (
            get_min_conv_id(prefix),
            len(prefix),
            get_min_conv_id(prefix[:-1]) if prefix else None,
            len(ids_by_prefix[prefix]),
            parents.count(prefix),
            len(leaves.intersection(subtree)),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            sha256(",".join(map(str, ending_ids))),
        )

    return sort_rows(map(build_node_row, ids_by_prefix))


def make_branching_chats():
    """Generate chats from a few distinct turns so prefixes are shared at every depth. A third are identical."""
    rng = random.Random(3)

    def random_turn():
        return rng.choice(["user", "user", "assistant"]), rng.choice(
            ["hi", "hi", "hi", "größer", ""]
        )

    chats = {
        97 * n - 500: [random_turn() for _ in range(rng.randint(0, 7))]
        for n in range(240)
    }
    chats |= {97 * n + 1: [("user", "hi"), ("assistant", "hello")] for n in range(120)}
    return chats | {
        7: [("user", "hi")] * 40,
        8: [("user", "hi")] * 33 + [("user", "bye")],
    }


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_misses_unknown_keys(count):
    keys = np.column_stack([np.arange(2 * count) % 7, np.arange(2 * count)]).astype(
        np.uint64
    )
    table = PerfectHash(keys[:count])
    assert (
        sorted(table.slots(keys[:count])) == list(range(count))
        and (table.slots(keys[count:]) == -1).all()
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="equal"):
        PerfectHash(np.array([[1, 2], [3, 4], [1, 2]], np.uint64))


@pytest.mark.parametrize("fan, band", [(64, 1024), (2, 3), (5, 1)])
def test_trie_matches_brute_force_regardless_of_partitioning(
    spark, many_partitions, fan, band
):
    chats = make_branching_chats()
    conv_ids_df = spark.createDataFrame(zip(chats), "conv_id long").coalesce(1)
    trie = build_prefix_trie(
        inject_first_attempt_failure(conversations(spark, flatten_chats(chats))),
        conv_ids_df,
        fan=fan,
        band=band,
    )
    lose_shuffle_files(spark)
    assert collect_sorted_rows(
        with_ending_checksums(trie), *TRIE_COLUMNS
    ) == build_trie_brute_force(chats)
    assert collect_sorted_rows(trie.endings, "conv_id") == sort_rows(zip(chats))


def test_subtree_size_is_bounded_under_shared_prefix(spark):
    chats = {
        n: [
            ("system", "be kind"),
            ("user", f"topic {n % 30}"),
            ("user", f"question {n}"),
        ]
        for n in range(600)
    }
    prefixes_df = _explode_prefixes(
        conversations(spark, flatten_chats(chats | {600: [("user", "again")] * 900})),
        None,
        "0",
    )
    subtree_sizes_df = (
        _assign_subtrees(prefixes_df, _find_split_nodes(prefixes_df, 8, 4), 4)
        .select("piece", "node")
        .distinct()
        .groupBy("piece")
        .count()
    )
    assert subtree_sizes_df.selectExpr("max(count)").first()[0] <= 8 * 4


def test_report_handles_nulls_ties_and_duplicate_turns(spark):
    long_text, (first, second) = prose(100_000, "long"), sorted(["x", "y"], key=sha256)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (None, 0, "", None),
    ]
    rows += [
        (3, 0, "user", second),
        (3, 0, "user", first),
        (3, 0, "user", first),
        (3, 0, "assistant", "z"),
    ]
    rows += [(4, 0, "us", "erx"), (5, 0, "user", "x"), (None, 1, "user", "alone")]
    conflicting_cols = [
        f"'mine' AS {name}" for name in ("rank", "size", "depth", "node", "hash")
    ]
    chats = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text)],
        3: [("assistant", "z"), ("user", first), ("user", first), ("user", second)],
        4: [("us", "erx")],
        5: [("user", "x")],
        None: [("", ""), ("user", "alone")],
    }
    assert collect_sorted_rows(
        jobs.prefix_report(
            conversations(spark, rows).selectExpr("*", *conflicting_cols)
        )
    ) == build_trie_brute_force(chats)


def test_empty_input_returns_no_nodes(spark):
    assert jobs.prefix_report(conversations(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, data_dir):
    duck = duckdb.connect()
    duck.sql(f"CREATE VIEW conversations AS FROM '{data_dir}/conversations.parquet'")
    assert_same_rows(
        duck,
        jobs.conversation_prefixes(spark, data_dir).toArrow(),
        CONVERSATION_PREFIXES_SQL,
    )
