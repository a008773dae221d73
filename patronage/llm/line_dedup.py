"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Near duplicates are found with a segment-partition join (see :mod:`~patronage.llm.segment_index`) and verified
with a banded bit-parallel edit distance. Only hashes are shuffled until a line is known to share a segment with
another. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_count, struct

from patronage.functions.sql import named
from patronage.llm.corpus import select_texts, with_ids
from patronage.llm.edit_distance import bigram_parities, let, within_edit_distance
from patronage.llm.segment_index import SegmentIndex
from patronage.llm.sieve import with_keys
from patronage.plans.execution import materialize

MIN_LINE_LENGTH = 20

_LINES = "split(text, '\\n')"
# Distinguishes different texts that share a doc_id.
_TEXT_HASH = "hash(text)"
_DOCUMENT_KEY = ["doc_id", "version"]
_LINE_LOCATION = "struct(doc_id, version, position) AS place"


def _is_blank_separator(line: str, min_length: int) -> str:
    """Build a SQL predicate matching short blank lines, which only separate paragraphs."""
    return f"(length({line}) < {min_length} AND {line} NOT RLIKE '(?U)\\\\S')"


def _get_distinct_lines(
    docs: DataFrame, index: SegmentIndex, min_length: int
) -> DataFrame:
    """Return each distinct line's first ``place`` and its ``keys``. Short lines have no keys, so no fuzzy matches."""
    texts = (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", f"{_TEXT_HASH} AS version", "text")
    )
    lines = texts.selectExpr(
        *_DOCUMENT_KEY, f"posexplode({_LINES}) AS (position, rest)", "0L AS parent"
    )
    keyed_lines = index.with_keys(
        lines.filter(f"NOT {_is_blank_separator('rest', min_length)}")
    )
    # Long lines are treated as equal if the 64-bit hashes of the full line and of every segment match.
    is_long = f"length(rest) >= {min_length}"
    fingerprints = keyed_lines.selectExpr(
        _LINE_LOCATION,
        f"if({is_long}, keys, array()) AS keys",
        f"if({is_long}, xxhash64(rest), 0L) AS whole",
        f"if({is_long}, NULL, rest) AS short",
    )
    return (
        fingerprints.groupBy("whole", "keys", "short")
        .agg(*named(place="min(place)"))
        .drop("whole", "short")
    )


def _find_candidate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place``, shared ``keys``, ``line`` and ``parities`` of each line that shares a key with another."""
    keys = distinct_lines.selectExpr("place", "posexplode(keys) AS (nth, key)")
    key_counts = keys.groupBy("key").agg(
        *named(holders="count(*)", indexed=f"any(nth <= {max_edits})")
    )
    shared_keys = materialize(
        key_counts.filter("indexed AND holders > 1").select("key")
    )
    lines = (
        with_keys(keys.drop("nth"), shared_keys)
        .groupBy("place")
        .agg(*named(keys="collect_list(key)"))
    )
    by_document = lines.select("place.*", "keys").groupBy(*_DOCUMENT_KEY)
    positions = materialize(
        by_document.agg(*named(wanted="collect_list(struct(position, keys))"))
    )
    texts = with_ids(select_texts(docs), positions.select("doc_id")).withColumn(
        "version", expr(_TEXT_HASH)
    )
    return (
        texts.join(positions, _DOCUMENT_KEY)
        .selectExpr(*_DOCUMENT_KEY, "wanted", f"{_LINES} AS lines")
        .selectExpr(*_DOCUMENT_KEY, "lines", "inline(wanted)")
        .selectExpr(_LINE_LOCATION, "keys", "get(lines, position) AS line")
        .selectExpr("*", f"{bigram_parities('line')} AS parities")
    )


def _find_near_duplicate_lines(candidates: DataFrame, index: SegmentIndex) -> DataFrame:
    """Return the ``place`` of each near duplicate of an earlier line.

    The semi join stops at the first match, so no pairs are materialized.
    """
    full_lines = candidates.select(
        "*", *named(length="length(line)", parent="0L", indexed="true", rest="line")
    )
    probes = index.split_crowds(
        index.entries(full_lines).filter("array_contains(keys, key)").drop("keys")
    )
    indexed = probes.filter("indexed").toDF(
        *(f"other_{name}" for name in probes.columns)
    )
    prefilter = (
        f"bit_count(parities ^ other_parities) <= {4 * index.max_edits}"
        f" AND abs(length - other_length) <= {index.max_edits} AND other_place < place"
    )
    is_match = f"key = other_key AND if({prefilter}, {within_edit_distance('line', 'other_line', index.max_edits)}, false)"
    return probes.join(indexed, expr(is_match), "left_semi").select("place")


def _rebuild_text(min_length: int) -> str:
    """Build a SQL struct of the ``text`` of ``doc``, cut to ``staying`` and exempt lines, and the ``removed`` count."""
    is_separator = _is_blank_separator("lines[nth]", min_length)
    exempt_positions = (
        f"filter(sequence(0, size(lines) - 1), nth -> doc_id IS NULL OR {is_separator})"
    )
    text = "if(doc.text IS NULL, NULL, array_join(transform(kept, nth -> lines[nth]), '\\n'))"
    result = f"named_struct('text', {text}, 'removed', size(lines) - size(kept))"
    retained_positions = (
        f"sort_array(concat({exempt_positions}, coalesce(staying, array())))"
    )
    return let(
        "lines",
        "split(coalesce(doc.text, ''), '\\n')",
        let("kept", retained_positions, result),
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = MIN_LINE_LENGTH,
    crowd: int = 512,
    column: str = "lines_removed",
) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` of an earlier line, and store the count in ``column``.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position; the earlier line may itself be removed.
    Lines shorter than ``min_length`` code points would match by chance, so they skip fuzzy matching and are removed
    only as exact duplicates; blank ones are kept. A segment shared by more than ``crowd`` distinct lines is split
    further, which does not affect the result.

    Null and empty texts are unchanged, as are rows with a null id, which cannot be ordered. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are ordered by hash.
    Other columns pass through, an existing ``column`` is overwritten, and empty input produces empty output.
    """
    if min_length <= max_edits:
        raise ValueError(
            "min_length must exceed max_edits, or any two short lines would be near"
        )
    index = SegmentIndex(max_edits, crowd)
    distinct_lines = materialize(_get_distinct_lines(docs, index, min_length))
    candidates = materialize(_find_candidate_lines(docs, distinct_lines, max_edits))
    retained = distinct_lines.join(
        _find_near_duplicate_lines(candidates, index), "place", "left_anti"
    ).select("place.*")
    retained_by_doc = retained.groupBy(*_DOCUMENT_KEY).agg(
        *named(staying="collect_list(position)")
    )

    keyed_docs = docs.select(
        struct("*").alias("doc"), *named(doc_id="bigint(doc_id)", version=_TEXT_HASH)
    )
    cleaned = keyed_docs.join(retained_by_doc, _DOCUMENT_KEY, "left").select(
        "doc", *named(new=_rebuild_text(min_length))
    )
    updated_doc = (
        col("doc")
        .withField("text", col("new.text"))
        .withField(f"`{column}`", col("new.removed"))
    )
    return cleaned.select(updated_doc.alias("doc")).select("doc.*")


def get_original_texts(cleaned: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of the ``originals`` that retain some, but not all, lines in ``cleaned``.

    A cleaned text does not match if its id is null or it has lines missing from the original with that id.
    Lines are compared by hash to avoid shuffling the text.
    """

    def hash_lines(docs: DataFrame) -> DataFrame:
        return (
            select_texts(docs)
            .selectExpr("doc_id", f"transform({_LINES}, line -> hash(line)) AS lines")
            .distinct()
        )

    is_shortened = "doc_id = other_id AND size(kept) < size(lines) AND size(array_except(kept, lines)) = 0"
    cleaned_hashes = hash_lines(cleaned).toDF("other_id", "kept").hint("merge")
    shortened_ids = (
        hash_lines(originals)
        .join(cleaned_hashes, expr(is_shortened), "left_semi")
        .select("doc_id")
    )
    return with_ids(select_texts(originals), materialize(shortened_ids))


def get_residual_passages(
    passages: DataFrame, min_length: int = MIN_LINE_LENGTH, min_words: int = 13
) -> DataFrame:
    """Return what remains of each ``text`` after line deduplication when several documents quote it mid-line.

    Only the first line, the last line and blank separators remain. Unchanged texts are excluded, as are residuals
    shorter than ``min_words``, which could match by chance.
    """
    is_retained = (
        f"nth IN (0, size(lines) - 1) OR {_is_blank_separator('line', min_length)}"
    )
    residual = expr(
        let(
            "lines",
            _LINES,
            f"array_join(filter(lines, (line, nth) -> {is_retained}), '\\n')",
        )
    )
    shortened = passages.filter(residual != col("text")).withColumn("text", residual)
    return shortened.filter(regexp_count("text", lit(r"\S+")) >= min_words)
