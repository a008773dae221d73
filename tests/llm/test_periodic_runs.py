"""Test periodic run detection against a brute-force reference that compares each text with itself at every lag."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import jobs
from patronage.llm.periodic_runs import (
    _iter_earlier_occurrences,
    _find_and_collapse_runs,
    with_periodic_runs,
)
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows
from tests.support import read_rows


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_brute_force(words, min_length=24, min_repeats=3):
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(word_ids[lag:] == word_ids[:-lag], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + lag >= max(min_length, min_repeats * lag)
        ].tolist():
            periods.setdefault((start, end + lag - start), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def build_expected_report_row(doc_id, text):
    runs = find_runs_brute_force(split(text))
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed = " ".join(remove_repeated_runs(split(text), runs))
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(part.encode()).hexdigest() for part in (runs_csv, collapsed)),
    )


def repeated(parts):
    return st.tuples(st.lists(parts, min_size=1, max_size=3), st.integers(1, 5)).map(
        lambda p: "".join(p[0]) * p[1]
    )


NESTED_REPEATS_STRATEGY = st.recursive(
    st.text("abc", max_size=4), repeated, max_leaves=8
).map(lambda text: " ".join(text[:400]))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(NESTED_REPEATS_STRATEGY, min_size=1, max_size=4),
    st.sampled_from([3, 8, 24]),
    st.integers(3, 5),
)
def test_nested_and_overlapping_runs_match_brute_force(texts, min_length, min_repeats):
    for text, result in zip(
        texts,
        _find_and_collapse_runs(pa.array(texts), min_length, min_repeats).to_pylist(),
    ):
        expected_runs, result = find_runs_brute_force(
            split(text), min_length, min_repeats
        ), result or {"runs": [], "collapsed": text}
        assert [tuple(run.values()) for run in result["runs"]] == expected_runs
        assert split(result["collapsed"]) == remove_repeated_runs(
            split(text), expected_runs
        )


@pytest.mark.parametrize("period", [1, 7, 8, 9, 63, 64, 65, 1025])
def test_detects_run_at_min_length_but_not_below(period):
    words = [f"w{n}" for n in range(period)] * 24
    min_length = max(24, 3 * period)
    texts = [
        " ".join(["x", *words[:length], "y"]) for length in (min_length, min_length - 1)
    ]
    at_min, below_min = _find_and_collapse_runs(pa.array(texts), 24, 3).to_pylist()
    assert (
        at_min["runs"] == [{"start": 1, "length": min_length, "period": period}]
        and below_min is None
    )


@pytest.mark.parametrize("loop", [[0], [0] * 20 + [1]], ids=len)
def test_iteration_count_is_near_linear_on_highly_repetitive_input(loop):
    words = np.resize(loop, 100_000)
    assert sum(
        1 for _ in _iter_earlier_occurrences(words, np.zeros_like(words))
    ) < 4 * len(words)


def test_collapsing_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "Title\n\n" + "ja  nein\t" * 15 + "\nEnd. "), (2, None), (3, " ")]
    result_df = with_periodic_runs(
        documents(spark, rows, clashing=["runs", "collapsed", "start"])
    )
    expected = [
        (1, [(1, 30, 2)], "Title\n\nja  nein\t\nEnd. ", "mine"),
        (2, [], None, "mine"),
        (3, [], " ", "mine"),
    ]
    assert collect_sorted_rows(result_df.drop("text")) == expected


def test_report_matches_brute_force_on_edge_cases(spark):
    tied_runs = "a " * 24 + "x " + "b " * 24
    rows = [
        (1, None),
        (2, ""),
        (3, "\x0b\x0c\r\n"),
        (None, tied_runs),
        (5, tied_runs),
        (5, tied_runs),
        (6, "é ü\x1c " * 30),
    ]
    rows += [
        (7, f"{prose(5, 'head')} " + f"{prose(6000, 'loop')}\n" * 3),
        (8, "\tone\x0bline \r\n"),
    ]
    report_df = jobs.run_report(documents(spark, rows, clashing=["best", "runs"]))
    assert collect_sorted_rows(report_df) == sort_rows(
        build_expected_report_row(*row) for row in rows
    )
    assert jobs.run_report(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(data_dir, "documents")}
    results = jobs.collapsed_runs(spark, data_dir).collect()
    assert len(results) == len(texts) and any(row.runs for row in results)
    for doc_id, text, runs in results:
        words = split(texts[doc_id])
        assert runs == find_runs_brute_force(words) and split(
            text
        ) == remove_repeated_runs(words, runs)
