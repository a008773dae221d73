"""Tests for exact duplicate detection by radix partitioning."""

from collections import defaultdict

import pytest

from patronage.llm.exact_duplicates import find_exact_duplicates
from tests.llm.support import documents, sort_rows, collect_sorted_rows


@pytest.mark.parametrize("first_width, growth, long", [(2, 2, 14), (256, 16, 300_000)])
def test_duplicate_groups_match_in_memory_grouping(spark, first_width, growth, long):
    texts = [
        "",
        None,
        " ",
        "a",
        "A",
        "é",
        "e\u0301",
        "é" * 3,
        "a\0",
        *("a" * n for n in (2, 3, 6, 7, 256)),
    ]
    texts += ["b" * long, "b" * long + "c", "b" * (long - 1) + "c"]
    rows = list(enumerate(texts * 2 + ["alone", "b" * long + "d"]))
    rows += [(3, "a"), (4, "other"), (None, "a"), (None, "nameless")]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        keep_id = max(set(ids) - {None}, default=None)
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, "mine") for doc_id in ids
        ]
    docs = documents(spark, rows, clashing=["rest", "kept", "branch"])
    assert collect_sorted_rows(
        find_exact_duplicates(docs, ["rest", "kept"], first_width, growth)
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
