"""Detect and collapse periodic runs (consecutively repeated word sequences) of any period.

A run of period q is a diagonal in the text's self-match matrix: every word equals the one q positions earlier. The
scan proceeds word by word and tracks only the active diagonals. A word's earlier occurrences extend the diagonals at
their lags; a diagonal that is not extended has ended, and is emitted immediately if it is long enough.

Most earlier occurrences can be skipped. Inside a run of smallest period q, any q or more consecutive words last
occurred exactly q positions earlier, or the period would be smaller. So for lags in (w / 2, w], with w = 1, 2, 4, ...,
only the latest occurrence of the same w-gram is checked. This misses no run, never starts a diagonal at a multiple
of a period, and bounds the work for a text of n words by log n sorts, even if all its words are equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr
from pyspark.sql.pandas.types import from_arrow_type

from patronage.llm.arrays import encode_words, rebatch_by_size

_RUNS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
)
_RESULT_TYPE = pa.struct({"runs": _RUNS_TYPE, "collapsed": pa.string()})
_MATCH_BATCH_SIZE = 65_536


class Run(NamedTuple):
    """A span of ``length`` words, beginning at word index ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


def _iter_earlier_occurrences(
    word_ids: np.ndarray, row_ids: np.ndarray
) -> Iterator[list[int]]:
    """Yield ``[position, lag to an earlier occurrence, known match length]``, ordered by position.

    ``word_ids`` concatenates the encoded words of several rows, identified by ``row_ids``. Prefix doubling gives each
    n-gram a collision-free id from its two halves. N-grams that occur only once in their row are pruned.
    """
    match_arrays = [np.empty((0, 3), np.int32)]
    width = 1
    positions = np.arange(len(word_ids))
    ngram_keys = row_ids * (word_ids.max(initial=0) + 1) + word_ids
    while len(positions):
        order = np.argsort(ngram_keys, kind="stable")
        positions = positions[order]
        seen = np.diff(ngram_keys[order], prepend=-1) == 0
        lags = np.diff(positions, prepend=0)
        in_range = seen & (lags > width // 2) & (lags <= width)
        match_arrays.append(
            np.column_stack(
                [positions[in_range], lags[in_range], np.full(in_range.sum(), width)]
            ).astype(np.int32)
        )

        repeated = seen | np.roll(seen, -1)
        ngram_ids = np.zeros(len(word_ids), np.int64)
        ngram_ids[positions[repeated]] = np.cumsum(~seen)[repeated]
        positions = width + np.flatnonzero(
            (ngram_ids[width:] > 0) & (ngram_ids[:-width] > 0)
        )
        positions = positions[row_ids[positions] == row_ids[positions - width]]
        ngram_keys = (
            ngram_ids[positions] * (len(word_ids) + 1) + ngram_ids[positions - width]
        )
        width = 2 * width
    matches = np.concatenate(match_arrays)
    matches = matches[np.argsort(matches[:, 0], kind="stable")]
    for offset in range(0, len(matches), _MATCH_BATCH_SIZE):
        yield from matches[offset : offset + _MATCH_BATCH_SIZE].tolist()


def _scan_runs(
    word_ids: np.ndarray, row_ids: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[Run]:
    """Yield each run as soon as its diagonal ends."""

    def get_qualifying_runs(diagonals: dict[int, int], end: int) -> list[Run]:
        candidates = (
            Run(end - match_length - lag, match_length + lag, lag)
            for lag, match_length in diagonals.items()
        )
        return [
            run
            for run in candidates
            if run.length >= max(min_length, min_repeats * run.period)
        ]

    # Match length by lag: ``pending`` diagonals have not been extended to ``current_pos`` yet, ``active`` ones have.
    current_pos, pending, active = -1, {}, {}
    for pos, lag, known_length in _iter_earlier_occurrences(word_ids, row_ids):
        if pos > current_pos:
            if pending:
                yield from get_qualifying_runs(pending, current_pos)
            if pos > current_pos + 1:
                yield from get_qualifying_runs(active, current_pos + 1)
                active = {}
            current_pos, pending, active = pos, active, {}
        active[lag] = pending.pop(lag, known_length - 1) + 1
    yield from get_qualifying_runs(pending, current_pos) + get_qualifying_runs(
        active, current_pos + 1
    )


def _collapse_runs(text: bytes, runs: Sequence[Run]) -> str:
    """Remove the words after the first period of each run, along with their leading whitespace."""
    byte_values = np.frombuffer(text + b" ", np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    segments, offset = [], 0
    for cut_start, cut_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        segments.append(text[offset : word_ends[cut_start - 1]])
        offset = max(offset, word_ends[cut_end - 1])
    return b"".join([*segments, text[offset:]]).decode()


def _find_and_collapse_runs(
    texts: pa.Array, min_length: int, min_repeats: int
) -> pa.Array:
    """Return each text's runs and collapsed form, or null if it has no runs, to avoid sending it back to the JVM."""
    _, word_ids, row_ids = encode_words(pc.ascii_split_whitespace(texts))
    row_offsets = np.searchsorted(row_ids, np.arange(len(texts)))
    runs_by_row = defaultdict(list)
    for run in _scan_runs(word_ids, row_ids, min_length, min_repeats):
        runs_by_row[row_ids[run.start]].append(
            run._replace(start=run.start - row_offsets[row_ids[run.start]])
        )
    results = [None] * len(texts)
    for row_id, runs in runs_by_row.items():
        results[row_id] = sorted(runs), _collapse_runs(
            texts[row_id].as_buffer().to_pybytes(), runs
        )
    return pa.array(results, _RESULT_TYPE)


def with_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add the ``runs`` found in the full ``text``, sorted by start and then period, and the ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. Each run is maximal and has a ``start``, a ``length`` of
    at least ``min_length`` words and ``min_repeats`` periods, and its smallest ``period``. Runs may overlap or nest.
    Collapsing keeps the first period of each run and preserves the formatting of the remaining text.

    Null or empty text has no runs and is unchanged. Rows are processed independently without a shuffle, so duplicate
    rows get the same result and empty input gives empty output. Other columns pass through, but existing ``runs`` and
    ``collapsed`` columns are overwritten.
    """
    if min_repeats < 3:
        raise ValueError("a run must repeat at least three times")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
        results = (
            _find_and_collapse_runs(batch["text"], min_length, min_repeats)
            for batch in batches
        )
        return pa.concat_arrays([pa.array([], _RESULT_TYPE), *results])

    # Marked as non-deterministic so that Spark does not duplicate the UDF call in filters and later projections.
    runs_df = docs.withColumn(
        "runs",
        find_runs_udf.asNondeterministic()(expr("make_valid_utf8(coalesce(text, ''))")),
    )
    return runs_df.withColumns(
        {
            "runs": expr("coalesce(runs.runs, array())"),
            "collapsed": coalesce("runs.collapsed", "text"),
        }
    )


def most_repeated_run(runs: str) -> str:
    """Return SQL for the run with the most repeats, compared exactly. Ties go to the first; no runs gives null."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    return f"aggregate({runs}, get({runs}, 0), (best, run) -> if({has_more_repeats}, run, best))"
