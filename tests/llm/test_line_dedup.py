"""Tests for the bit-parallel edit distance and the segment join against a naive all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest

from patronage.llm.edit_distance import within_edit_distance
from patronage.llm.line_dedup import get_residual_passages, remove_repeated_lines
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows


def is_within_edit_distance(left, right, max_edits):
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    if not (left and right and max_edits):
        return max(len(left), len(right)) <= max_edits
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def mutate_line(line, num_edits, rng, alphabet):
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *rng.sample(alphabet, 2)])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices("abé🙂", k=rng.choice([0, 1, 3, 9, 80])))
        for _ in range(3000)
    ]
    pairs = pd.DataFrame(
        {
            "a": originals,
            "b": [
                mutate_line(a, rng.randint(0, limit + 4), rng, "abé🙂")
                for a in originals
            ],
        }
    )
    result = spark.createDataFrame(pairs).selectExpr(
        within_edit_distance("a", "b", limit), f"levenshtein(a, b) <= {limit}"
    )
    assert set(collect_sorted_rows(result)) == {(True, True), (False, False)}


@pytest.mark.parametrize("max_edits, crowd", [(1, 512), (2, 2), (3, 12)])
def test_removed_lines_match_brute_force(spark, max_edits, crowd):
    rng = random.Random(max_edits)
    alphabet = "abcdefg é語"
    base_lines = [
        "".join(rng.choices(alphabet, k=size))
        for size in (2, 5, 8, 12, 31, 32, 47, 48, 63, 64, 71, 72, 96, 200)
    ]
    docs = [
        [
            mutate_line(rng.choice(base_lines), rng.randint(0, 5), rng, alphabet)
            for _ in range(6)
        ]
        for _ in range(80)
    ]
    seen_long, seen_short, expected = [], set(), []
    for doc_id, lines in enumerate(docs):
        kept_lines = []
        for line in lines:
            if len(line) < 6:
                kept_lines += [line] * (line not in seen_short or not line.strip())
                seen_short.add(line)
            elif not any(
                is_within_edit_distance(line, other, max_edits) for other in seen_long
            ):
                kept_lines.append(line)
            seen_long += [line] * (len(line) >= 6)
        expected.append((doc_id, "\n".join(kept_lines), len(lines) - len(kept_lines)))
    result = remove_repeated_lines(
        documents(spark, enumerate(map("\n".join, docs))), max_edits, 6, crowd
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_handles_edge_cases_without_python_udfs(spark):
    line, long_line = prose(8, 1), prose(20_000, 2)
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (None, line, line, 0),
        (3, f"\n{line}\nshort\n{line}\n", f"\n{line}\nshort\n", 1),
        (3, f"\n{line}\nshort\n{line}\n", f"\n{line}\nshort\n", 1),
        (4, f"short\n{long_line}", long_line, 1),
        (4, f"{line}!", "", 1),
        (5, f"#{long_line}#\nend", "end", 1),
    ]
    docs = documents(
        spark,
        [case[:2] for case in cases],
        clashing=["lines", "version", "doc", "lines_removed"],
    )
    result = remove_repeated_lines(docs)
    assert collect_sorted_rows(result) == sort_rows(
        (doc_id, text, *["mine"] * 3, removed) for doc_id, _, text, removed in cases
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_short_lines_by_exact_match_and_keeps_blank_lines(spark):
    cases = [
        (1, "Back to top\n\n \nx\nx\nPage 1", "Back to top\n\n \nx\nPage 1", 1),
        (2, "Page 2\n\n \nBack to top", "Page 2\n\n ", 1),
        (3, "Back to top\nPage 2\nx", "", 3),
    ]
    result = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert collect_sorted_rows(result) == [
        (doc_id, text, removed) for doc_id, _, text, removed in cases
    ]


def test_residual_passage_matches_quote_after_short_inner_lines_are_removed(spark):
    first, last = prose(8, "first"), prose(8, "last")
    quote = f"{first}\n(a) one\n\n(b) two\n{last}"
    docs = documents(
        spark, [(n, f"{prose(5, n)} {quote} {prose(5, -n)}") for n in (1, 2)]
    )
    assert collect_sorted_rows(
        get_residual_passages(documents(spark, [(0, quote)])), "text"
    ) == [(f"{first}\n\n{last}",)]
    assert (
        f"{first}\n\n{last}"
        in remove_repeated_lines(docs).where("doc_id = 2").first().text
    )


def test_templated_lines_avoid_all_pairs_comparison(spark):
    text_expr = "concat(repeat('Your order has been received. ', 4), sha2(string(id div 2), 256), id % 2) AS text"
    result = remove_repeated_lines(
        spark.range(20_000).selectExpr("id AS doc_id", text_expr)
    )
    assert result.where("lines_removed = doc_id % 2").count() == 20_000


def test_templates_with_short_field_match_deletion_neighbourhood_search(spark):
    rng = random.Random(0)
    deletion_index = defaultdict(list)
    rows = []
    expected = set()
    for doc_id in range(30_000):
        order_number, suffix = (
            f"{rng.randrange(10**9):09}",
            ("is on its way to you.", "was refunded in full.")[doc_id % 2],
        )
        rows.append(
            (
                doc_id,
                f"Thank you for shopping with us. Your order with the number {order_number} {suffix}",
            )
        )
        deletion_keys = {(suffix, *digits) for digits in combinations(order_number, 7)}
        if any(
            is_within_edit_distance(order_number, other, 2)
            for key in deletion_keys
            for other in deletion_index[key]
        ):
            expected.add((doc_id,))
        for key in deletion_keys:
            deletion_index[key].append(order_number)
    assert (
        set(
            collect_sorted_rows(
                remove_repeated_lines(documents(spark, rows)).where(
                    "lines_removed = 1"
                ),
                "doc_id",
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
