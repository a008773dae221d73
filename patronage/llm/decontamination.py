"""Detect benchmark contamination in documents using SimHash fingerprints of sliding windows.

A lossless prefilter limits the search to items that share enough shingles with a document to reach the similarity
threshold, and to the chunks that could contain a matching passage. Those chunks and the item are fingerprinted at
every word offset, using a window slightly shorter than the item.

Fingerprints are looked up with multi-index hashing (Norouzi et al., 2012), which finds all neighbours within
a Hamming radius. Each match aligns the item with the document, and the item-sized passage at that offset is
scored by weighted shingle containment. Everything runs in Spark SQL.

A verbatim copy has the same fingerprints as the item, so it is always found. In rare cases, edits move every window
outside the radius; an optional exhaustive search also scores the passages that have no fingerprint match.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, literal, named
from patronage.llm.corpus import select_texts, with_ids
from patronage.llm.sieve import with_keys
from patronage.operators.ordering import first_per_group
from patronage.operators.skew import BROADCAST_BYTES, broadcast_if_small
from patronage.plans.execution import materialize

_WORDS = r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+', 0)"
_WORD_HASHES = "transform(words, word -> xxhash64(word))"
_MAX_WINDOW_WORDS = 63
# Three quarters of the item, so that some window avoids an edit. An odd size reduces ties in fingerprint bits.
_WINDOW_SIZE = f"least((item.size - int(item.size / 4) - 1) | 1, {_MAX_WINDOW_WORDS})"
_CHUNK_WORDS = 128
_BLOCKS, _BLOCK_BITS = 8, 8
_INDEX_ROW_BYTES = 56
# Upper bound on the floating-point error from summing the same weights in a different order.
_ROUNDING_TOLERANCE = 1e-8
# Extra words on each side of a passage, to allow for insertions and deletions.
_MARGIN_WORDS = "int(item.size / 8)"
_DOCUMENT_KEY = ["doc_id", "version"]
_DOCUMENT_ITEM_KEY = [*_DOCUMENT_KEY, "item"]


def with_simhash(windows: DataFrame, max_features: int) -> DataFrame:
    """Replace ``features``, an array of at most ``max_features`` hashes, with their bitwise majority ``fingerprint``.

    A tree of full adders counts the set bits at all 64 positions in parallel; its final carry is the majority.
    Short arrays are padded with alternating zeros and ones, so ties resolve to 0.
    """
    other_columns = [name for name in windows.columns if name != "features"]
    inputs = [
        f"coalesce(get(features, {i}), {-(i % 2)}L)"
        for i in range(2 ** max_features.bit_length() - 1)
    ]
    by_weight = [inputs] + [[] for _ in range(max_features.bit_length() - 1)]
    while not by_weight[-1]:
        outputs = [[] for _ in by_weight]
        for weight, bits in enumerate(by_weight):
            while len(bits) >= 3:
                (a, b, c), bits = bits[:3], bits[3:]
                outputs[weight].append(f"{a} ^ {b} ^ {c}")
                outputs[weight + 1].append(f"({a} & {b}) | ({c} & ({a} ^ {b}))")
            outputs[weight] += bits
        by_weight = [
            [f"bit_{weight}_{i}" for i in range(len(bits))]
            for weight, bits in enumerate(outputs)
        ]
        layer = [
            f"{bit} AS {name}"
            for bits, names in zip(outputs, by_weight)
            for bit, name in zip(bits, names)
        ]
        windows = windows.selectExpr(*other_columns, *layer)
    return windows.selectExpr(*other_columns, f"{by_weight[-1][0]} AS fingerprint")


def _block_key(block: int) -> str:
    """Return SQL for a join key that packs the window's ``family``, the block index and that block's bits."""
    bits = (
        f"shiftrightunsigned(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    return f"(shiftleft(family, {_BLOCK_BITS + _BLOCKS.bit_length()}) | {block << _BLOCK_BITS} | ({bits}))"


def _bit_flip_masks(max_flips: int) -> list[int]:
    """Return all block-sized masks with at most ``max_flips`` bits set."""
    positions = range(_BLOCK_BITS)
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(positions, count)
    ]


def _block_flip_masks(radius: int) -> list[list[int]]:
    """Split the Hamming radius across the blocks and return the bit-flip masks for each block."""
    return [
        _bit_flip_masks((radius - block) // _BLOCKS)
        for block in range(min(_BLOCKS, radius + 1))
    ]


def _can_broadcast_index(known: DataFrame, radius: int) -> bool:
    return (
        known.count() * sum(map(len, _block_flip_masks(radius))) * _INDEX_ROW_BYTES
        <= BROADCAST_BYTES
    )


def within_radius(windows: DataFrame, known: DataFrame, radius: int) -> DataFrame:
    """Join windows to the materialized ``known`` rows of the same ``family`` within Hamming distance ``radius``.

    The known fingerprint is returned as ``neighbour``. The radius is split across the blocks so that any match has
    at least one block within its sub-radius. The index enumerates all values within that distance of each known
    block, so a window needs one lookup per block. A pair is emitted once per matching block.
    """
    block_masks = _block_flip_masks(radius)
    neighbour_keys = [
        f"transform({literal(masks)}, flip -> {_block_key(block)} ^ flip)"
        for block, masks in enumerate(block_masks)
    ]
    keys = f"explode(concat({', '.join(neighbour_keys)})) AS key"
    index = (
        known.selectExpr("*", keys)
        .drop("family")
        .withColumnRenamed("fingerprint", "neighbour")
    )
    probes = windows.selectExpr(
        "*", f"explode({array_of(map(_block_key, range(len(block_masks))))}) AS key"
    )
    matches = probes.join(
        index.hint("broadcast" if _can_broadcast_index(known, radius) else "merge"),
        "key",
    )
    return matches.filter(f"bit_count(fingerprint ^ neighbour) <= {radius}").drop("key")


def _compute_window_fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Compute a ``fingerprint`` per window ``start``, given an ``item`` and word ``hashes`` from offset ``first``."""
    sized = rows.selectExpr(
        *keys, "first", "hashes", "item.digest AS family", f"{_WINDOW_SIZE} AS window"
    )
    starts = sized.selectExpr(
        "*", "explode(sequence(0, greatest(size(hashes) - window, 0))) AS nth"
    )
    # Deduplicate words, or frequent ones such as "the" would make unrelated windows look similar.
    features = named(
        start="first + nth", features="array_distinct(slice(hashes, nth + 1, window))"
    )
    return with_simhash(starts.select(*keys, "family", *features), _MAX_WINDOW_WORDS)


def _fingerprint_item_windows(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fingerprint the windows of the candidate items. ``skipped`` is the window's word offset within the item."""
    candidate_items = items.join(candidates.select("item").distinct(), "item").select(
        "item", *named(first="0", hashes=_WORD_HASHES)
    )
    return materialize(
        _compute_window_fingerprints(candidate_items, [])
        .withColumnRenamed("start", "skipped")
        .distinct()
    )


def _fingerprint_document_windows(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each document and ``item``, fingerprint all chunks that can overlap a passage containing an anchor."""
    max_span = f"(item.size + 2 * {_MARGIN_WORDS})"
    chunk_range = f"sequence(greatest(at - {max_span}, 0) div {_CHUNK_WORDS}, (at + {max_span}) div {_CHUNK_WORDS})"
    chunk_indices = candidates.selectExpr(
        *_DOCUMENT_ITEM_KEY, "explode(anchors) AS at"
    ).selectExpr(*_DOCUMENT_ITEM_KEY, f"explode({chunk_range}) AS nth")
    chunk_starts = named(
        wanted=f"collect_set(struct(item, int(nth * {_CHUNK_WORDS}) AS first))"
    )
    hashed = _with_words(docs).selectExpr(*_DOCUMENT_KEY, f"{_WORD_HASHES} AS hashes")
    chunks = (
        hashed.join(
            chunk_indices.groupBy(*_DOCUMENT_KEY).agg(*chunk_starts), _DOCUMENT_KEY
        )
        .selectExpr(*_DOCUMENT_KEY, "hashes", "inline(wanted)")
        .filter("first < size(hashes)")
        .selectExpr(
            *_DOCUMENT_ITEM_KEY,
            "first",
            f"slice(hashes, first + 1, {_CHUNK_WORDS} + {_WINDOW_SIZE} - 1) AS hashes",
        )
    )
    return _compute_window_fingerprints(chunks, _DOCUMENT_ITEM_KEY)


def _find_candidate_alignments(
    docs: DataFrame, items: DataFrame, candidates: DataFrame, radius: int
) -> DataFrame:
    """Return the ``start`` offsets of each ``item`` in a document implied by fingerprint matches within ``radius``."""
    matches = within_radius(
        _fingerprint_document_windows(docs, candidates),
        _fingerprint_item_windows(items, candidates),
        radius,
    )
    return matches.selectExpr(*_DOCUMENT_ITEM_KEY, "start - skipped AS start")


def _explode_shingles(shingle_words: int) -> str:
    """Return SQL that emits one row per distinct ``shingle`` of ``words``, capped at the length of the ``item``."""
    size = f"least(item.size, {shingle_words})"
    shingle = f"array_join(transform(sequence(nth, nth + {size} - 1), at -> get(words, at)), ' ')"
    starts = f"sequence(0, greatest(size(words) - {size}, 0))"
    return f"explode(array_distinct(transform({starts}, nth -> {shingle}))) AS shingle"


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each shingle's IDF weight, normalized per item, as ``share``. Common shingles get low weights."""
    shingles = items.selectExpr("item", _explode_shingles(shingle_words))
    idf = materialize(
        shingles.groupBy("shingle").agg(
            *named(weight=f"ln(1 + {items.count()} / count(*))")
        )
    )
    return shingles.join(idf, "shingle").selectExpr(
        "item", "shingle", "weight / sum(weight) OVER (PARTITION BY item) AS share"
    )


def _with_words(docs: DataFrame) -> DataFrame:
    """Tokenize documents into ``words``. ``version`` distinguishes different texts with the same id."""
    return (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", *named(version="hash(text)", words=_WORDS))
    )


def _hash_word_ngrams(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Hash every word n-gram of the given ``sizes`` into ``key``, with its word offset in ``at``."""
    return (
        _with_words(docs)
        .selectExpr("*", f"explode({literal(sizes)}) AS size")
        .selectExpr("*", "explode(sequence(0, greatest(size(words) - size, 0))) AS at")
        .selectExpr(*_DOCUMENT_KEY, "at", "xxhash64(slice(words, at + 1, size)) AS key")
    )


def _prefilter_candidates(
    docs: DataFrame, shares: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the few documents that can match and the candidate document-item pairs, both materialized.

    A pair is a candidate if its upper bound ``ceiling``, the similarity of the whole text, reaches the threshold.
    ``anchors`` are the offsets of the item's highest-weighted shingles; the rest sum to less than the threshold.
    """
    min_similarity = literal(threshold - _ROUNDING_TOLERANCE)
    cumulative_weight = (
        "sum(share) OVER (PARTITION BY item ORDER BY share, xxhash64(shingle), shingle)"
    )
    ranked = shares.select(
        "item",
        "share",
        *named(
            run="split(shingle, ' ')",
            telling=f"{cumulative_weight} >= {min_similarity}",
        ),
    )
    keyed = materialize(
        ranked.select("*", *named(key="xxhash64(run)", size="size(run)")).drop("run")
    )
    sizes = [size for (size,) in keyed.select("size").distinct().collect()] or [1]
    anchor_keys = keyed.filter("telling").select("key", "item")
    hits = with_keys(_hash_word_ngrams(docs, sizes), anchor_keys.select("key")).join(
        broadcast_if_small(anchor_keys), "key"
    )
    anchored = materialize(
        hits.groupBy(*_DOCUMENT_ITEM_KEY).agg(*named(anchors="collect_set(at)"))
    )
    candidate_docs = materialize(with_ids(select_texts(docs), anchored))
    doc_shingles = with_keys(
        _hash_word_ngrams(candidate_docs, sizes).drop("at"), keyed.select("key")
    ).distinct()
    item_shingles = anchored.select(*_DOCUMENT_ITEM_KEY).join(
        broadcast_if_small(keyed.select("item", "key", "share")), "item"
    )
    upper_bounds = (
        item_shingles.join(doc_shingles, [*_DOCUMENT_KEY, "key"])
        .groupBy(*_DOCUMENT_ITEM_KEY)
        .agg(*named(ceiling="sum(share)"))
    )
    return candidate_docs, materialize(
        anchored.join(
            upper_bounds.filter(f"ceiling >= {min_similarity}"), _DOCUMENT_ITEM_KEY
        )
    )


def _find_remaining_alignments(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every ``start`` whose passage contains an anchor, unless one of ``matches`` reaches the pair's upper bound.

    Fingerprints can misalign such a match by a few words, so the offsets within its margin are also returned.
    """
    reaches_bound = f"similarity >= ceiling - {literal(_ROUNDING_TOLERANCE)}"
    resolved = matches.join(candidates.drop("anchors"), _DOCUMENT_ITEM_KEY).filter(
        reaches_bound
    )
    inexact = first_per_group(
        resolved, _DOCUMENT_ITEM_KEY, "in_place DESC, start"
    ).filter("in_place < item.size")
    margin_ranges = inexact.select(
        *_DOCUMENT_ITEM_KEY,
        *named(low=f"start - {_MARGIN_WORDS}", high=f"start + {_MARGIN_WORDS}"),
    )
    anchors = candidates.join(resolved, _DOCUMENT_ITEM_KEY, "left_anti").selectExpr(
        *_DOCUMENT_ITEM_KEY, "explode(anchors) AS at"
    )
    anchor_ranges = anchors.select(
        *_DOCUMENT_ITEM_KEY,
        *named(
            low=f"at + 1 - item.size - {_MARGIN_WORDS}", high=f"at + {_MARGIN_WORDS}"
        ),
    )
    return anchor_ranges.union(margin_ranges).selectExpr(
        *_DOCUMENT_ITEM_KEY,
        "explode(sequence(greatest(low, 0), greatest(high, 0))) AS start",
    )


def _extract_passages(
    docs: DataFrame, alignments: DataFrame, items: DataFrame
) -> DataFrame:
    """Extract the ``words`` at each alignment, with margins. ``in_place`` counts item words that match by position."""
    alignments_by_doc = materialize(
        alignments.groupBy(*_DOCUMENT_KEY).agg(
            *named(places="collect_set(struct(item, start))")
        )
    )
    begin = f"greatest(start - {_MARGIN_WORDS}, 0)"
    end = f"start + item.size + {_MARGIN_WORDS}"
    aligned = (
        _with_words(docs)
        .join(alignments_by_doc, _DOCUMENT_KEY)
        .selectExpr(*_DOCUMENT_KEY, "words", "inline(places)")
    )
    passages = aligned.select(
        *_DOCUMENT_ITEM_KEY,
        "start",
        *named(words=f"slice(words, {begin} + 1, {end} - {begin})"),
    ).distinct()
    match_count = named(
        in_place=f"size(filter(original, (word, nth) -> word = get(words, start - {begin} + nth)))"
    )
    item_words = broadcast_if_small(items.withColumnRenamed("words", "original"))
    return passages.join(item_words, "item").select(
        *_DOCUMENT_ITEM_KEY, "start", "words", *match_count
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    radius: int = 13,
    exhaustive: bool = False,
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id``, with the passage's ``similarity``, ``first_word`` and ``n_words``.

    Words are lowercased runs of letters and digits. Similarity is the fraction of the item's shingles found in the
    passage, weighted by their IDF in the benchmark, and must be at least ``threshold``. An item shorter than a
    shingle is treated as one shingle. By default, only passages with a fingerprint match within ``radius`` bits are
    scored. With ``exhaustive``, all others that could score higher are too, so no match is missed at any radius.
    Ties between scored passages go to the one with the most words matching by position, then to the earliest.

    Null texts and texts without words, on either side, never match, and documents with a null id are skipped.
    Long texts are not truncated, duplicate rows count once, extra columns are ignored, and empty input returns no rows.
    """
    tokenized = (
        benchmark.select("item_id", *named(words=_WORDS))
        .filter("size(words) > 0")
        .distinct()
    )
    item_struct = (
        "named_struct('id', item_id, 'digest', xxhash64(words), 'size', size(words))"
    )
    items = materialize(tokenized.select("words", *named(item=item_struct)))
    shingle_weights = materialize(_compute_shingle_weights(items, shingle_words))
    candidate_docs, candidates = _prefilter_candidates(docs, shingle_weights, threshold)

    def verify_alignments(alignments: DataFrame) -> DataFrame:
        return (
            _extract_passages(candidate_docs, alignments, items)
            .selectExpr("*", _explode_shingles(shingle_words))
            .join(broadcast_if_small(shingle_weights), ["item", "shingle"])
            .groupBy(*_DOCUMENT_ITEM_KEY, "start", "in_place")
            .agg(*named(similarity="round(sum(share), 9)"))
            .filter(f"similarity >= {literal(threshold)}")
        )

    matches = verify_alignments(
        _find_candidate_alignments(candidate_docs, items, candidates, radius)
    )
    if exhaustive:
        matches = materialize(matches)
        matches = matches.union(
            verify_alignments(_find_remaining_alignments(candidates, matches))
        )
    leaks = matches.select(
        "*",
        *named(item_id="item.id", first_word="greatest(start, 0)", n_words="item.size"),
    )
    best_matches = first_per_group(
        leaks,
        ["doc_id", "item_id"],
        "similarity DESC, in_place DESC, first_word, n_words",
    )
    return best_matches.select(
        "doc_id", "item_id", "similarity", "first_word", "n_words"
    )
