"""Test that operators that assign row numbers or truncate lineage tolerate task failures and shuffle file loss."""

import pytest

from patronage.llm.exact_duplicates import find_exact_duplicates
from patronage.llm.line_dedup import remove_repeated_lines
from patronage.llm.near_duplicates import find_near_duplicates
from patronage.llm.packing import pack_pieces
from patronage.llm.tokens import tokenize_into_pieces
from tests.llm.support import documents, prose, collect_sorted_rows
from tests.test_recovery import inject_first_attempt_failure, lose_shuffle_files


def pack(docs):
    return pack_pieces(tokenize_into_pieces(docs, 64, 2), 64, shard_pieces=20)


@pytest.mark.parametrize(
    "operator",
    [find_exact_duplicates, find_near_duplicates, remove_repeated_lines, pack],
)
def test_results_unchanged_after_task_failure_and_shuffle_loss(spark, operator):
    docs = documents(spark, [(n, prose(60 + n % 3, n % 20)) for n in range(100)])
    expected = collect_sorted_rows(operator(docs))
    retried_df = operator(inject_first_attempt_failure(docs))
    lose_shuffle_files(spark)
    assert collect_sorted_rows(retried_df) == expected
