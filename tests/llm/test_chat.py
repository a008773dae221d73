"""Test branch selection against a brute-force traversal, and chat template round trips. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa

from patronage.llm.chat_template import (
    TURN_END,
    TURN_START,
    format_conversations,
    compute_round_trip_digests,
    extract_loss_texts,
    parse_turns,
)
from patronage.llm.reply_trees import select_best_branches, build_linear_branches
from tests.llm.support import sort_rows, collect_sorted_rows

MESSAGE_SCHEMA = {
    "conv_id": "int64",
    "message_id": "int64",
    "parent_id": "int64",
    "score": "float64",
}
TURN_SCHEMA = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}


def table(spark, columns, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def make_messages_df(spark, rows):
    extra_cols = "'user' AS role", "string(NULL) AS text", "0 AS node", "0 AS turn"
    return table(spark, MESSAGE_SCHEMA, rows).selectExpr("*", *extra_cols)


def get_branch_paths(branches_df):
    paths = defaultdict(list)
    for row in branches_df.orderBy("turn").collect():
        assert row.turn == len(paths[row.conv_id, row.branch])
        paths[row.conv_id, row.branch].append(row.message_id)
    return paths


def test_best_branches_match_brute_force_traversal(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(25):
        paths, scores = {}, {}
        for message_id in range(rng.randint(1, 30)):
            parent_id = (
                rng.randint(max(message_id - 3, 0), message_id - 1)
                if message_id
                else None
            )
            paths[message_id], scores[message_id] = [
                *paths.get(parent_id, []),
                message_id,
            ], rng.randint(0, 2)
            rows.append((conv_id, message_id, parent_id, scores[message_id]))
        leaf_paths = [
            path
            for leaf, path in paths.items()
            if not any(other[-2:-1] == [leaf] for other in paths.values())
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:3], 1)
        }
    assert (
        get_branch_paths(
            select_best_branches(make_messages_df(spark, rows), branches=3)
        )
        == expected
    )


def test_best_branches_handle_cycles_orphans_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 2, 9),
        (1, 2, 1, 9),
        (1, 3, 2, 9),
        (1, 4, 4, 9),
        (1, 5, 77, None),
        (1, 6, 5, 1),
        (1, None, 6, 9),
    ]
    rows += [
        (None, 1, None, 0),
        (None, 2, 1, 1),
        (None, 2, 1, 1),
        (None, 3, 1, 0),
        (None, 3, 2, 5),
    ]
    assert get_branch_paths(
        select_best_branches(make_messages_df(spark, rows), branches=5)
    ) == {(1, 1): [5, 6], (None, 1): [1, 2, 3]}


def test_round_trip_preserves_adversarial_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "\r",
        "%0A",
        "$1",
        "🙂",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(400)
    ]
    rows += [
        (None, 1, "assistant", None),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 2, "user", letter) for letter in "abcdef"] + [
        (None, None, None, "é" * 300_000)
    ]
    formatted_df = format_conversations(
        build_linear_branches(table(spark, TURN_SCHEMA, rng.sample(rows, len(rows))))
    )
    parsed_cols = parse_turns("formatted"), extract_loss_texts(
        "formatted", "loss_spans"
    )
    results = formatted_df.select("conv_id", "formatted", *parsed_cols).collect()
    assert len(results) == 101
    for conv_id, text, turns, loss_texts in results:
        expected_turns = [
            (role or "", content or "")
            for row_conv_id, _, role, content in rows
            if row_conv_id == conv_id
        ]
        assert list(map(tuple, turns)) == expected_turns and text.count(
            "<|"
        ) == 2 * len(expected_turns)
        assert loss_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]


def test_template_and_loss_mask_match_expected_output(spark):
    turns_df = table(
        spark, TURN_SCHEMA, [(1, 0, "user", "Hi <|"), (1, 1, "assistant", "Yes")]
    )
    formatted_df = format_conversations(
        turns_df.selectExpr("*", "1 AS branch"), learn_to_stop=True
    )
    expected_text = (
        "<|im_start|>user\nHi <\\|<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    )
    assert collect_sorted_rows(formatted_df, "formatted", "loss_spans") == sort_rows(
        [(expected_text, [(expected_text.index("Yes"), 13)])]
    )


def test_digests_handle_null_duplicate_and_tied_turns(spark):
    rows = [
        (1, None, "assistant", "é<|"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        *[(1, 1, "assistant", "a")] * 2,
    ]
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, rows).selectExpr("*", "1 AS branch", "0 AS whole")
    )
    transcript = "\n\nassistant\na\nassistant\na\nuser\nb\nassistant\né<|\n"
    loss_text = "aaé<|"
    ((*digests, formatted_length),) = compute_round_trip_digests(formatted_df).collect()
    assert digests == [
        1,
        5,
        sha256(transcript.encode()).hexdigest(),
        5,
        sha256(loss_text.encode()).hexdigest(),
    ]
    assert formatted_length == len(transcript) + 5 * len(TURN_START + TURN_END) + 1


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(select_best_branches(make_messages_df(spark, []))).count()
        == 0
    )
    assert build_linear_branches(table(spark, TURN_SCHEMA, [])).count() == 0
