"""Bounded Levenshtein distance in Spark SQL, using Myers' bit-parallel algorithm with Hyyrö's diagonal band."""

from __future__ import annotations

MAX_EDIT_DISTANCE = 30


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that it is evaluated once even if Spark moves the expression."""
    return f"transform(array({value}), {name} -> {body})[0]"


def common_affix_length(side: str, first: str, second: str, max_length: str) -> str:
    """Return SQL that binary-searches the common prefix (``left``) or suffix (``right``) length, up to ``max_length``."""
    candidate_length = "known + shiftleft(1, power)"
    is_match = f"{candidate_length} <= {max_length} AND {side}({first}, {candidate_length}) = {side}({second}, {candidate_length})"
    return f"aggregate(sequence(int(log2({max_length} + 1)), 0), 0, (known, power) -> if({is_match}, {candidate_length}, known))"


def _banded_distance(rows: str, columns: str, max_edits: int) -> str:
    """Return SQL for the edit distance between two arrays whose sizes differ by at most ``max_edits``.

    If the distance exceeds ``max_edits``, the result is only guaranteed to exceed it too. Bit ``t`` of a vector
    represents the cell ``t - max_edits`` rows below the main diagonal. ``up`` and ``down`` mark the cells that are
    one more and one less than the cell above, and ``edits`` tracks the diagonal that ends in the last cell. It
    never decreases, so the computation short-circuits once it exceeds ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    size_diff = f"(size({rows}) - size({columns}))"
    match_mask = " | ".join(
        f"if(get({rows}, j + {t - max_edits}) = {columns}[j], {1 << t}L, 0L)"
        for t in range(2 * max_edits + 1)
    )
    diagonal_zero = let(
        "equal",
        match_mask,
        f"((((equal & v.up) + v.up) ^ v.up) | equal | v.down) & {band_mask}L",
    )
    horizontal_positive = "(v.down | ~(level | v.up))"
    shifted = "shiftright(level, 1)"
    next_state = (
        f"named_struct('up', ((v.up & level) | ~({shifted} | {horizontal_positive})) & {band_mask}L, 'down', {shifted} & {horizontal_positive},"
        f" 'edits', v.edits + 1 - getbit(level, {max_edits} + {size_diff}))"
    )
    initial_state = f"named_struct('up', {band_mask - upper_mask}L, 'down', {upper_mask}L, 'edits', abs({size_diff}))"
    step = f"if(v.edits > {max_edits} OR j = size({columns}), v, {let('level', diagonal_zero, next_state)})"
    return f"aggregate(sequence(0, size({columns})), {initial_state}, (v, j) -> {step}).edits"


def within_edit_distance(first: str, second: str, max_edits: int) -> str:
    """Return a SQL predicate that checks whether the Levenshtein distance in code points is at most ``max_edits``.

    The common prefix and suffix cannot affect the distance, so they are stripped first.
    """
    if not 0 <= max_edits <= MAX_EDIT_DISTANCE:
        raise ValueError(f"the number of edits must be from 0 to {MAX_EDIT_DISTANCE}")

    def trim_and_split(text: str) -> str:
        return f"array_remove(split(substr({text}, head + 1, length({text}) - head - tail), ''), '')"

    distance = let(
        "xs",
        trim_and_split(first),
        let("ys", trim_and_split(second), _banded_distance("xs", "ys", max_edits)),
    )
    distance = let(
        "tail", common_affix_length("right", first, second, "shorter - head"), distance
    )
    distance = let(
        "head", common_affix_length("left", first, second, "shorter"), distance
    )
    distance = let("shorter", f"least(length({first}), length({second}))", distance)
    return f"if(abs(length({first}) - length({second})) > {max_edits}, false, {distance} <= {max_edits})"


def bigram_parities(text: str) -> str:
    """Return SQL for a 64-bit parity signature of hashed character bigrams. One edit flips at most four bits."""
    bigrams = f"regexp_extract_all({text}, '(?s)(?=(..)).', 1)"
    return f"aggregate({bigrams}, 0L, (bits, bigram) -> bits ^ shiftleft(1L, hash(bigram) & 63))"
