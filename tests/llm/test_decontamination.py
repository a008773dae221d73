"""Tests for SimHash fingerprints, Hamming radius search and contamination detection against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from patronage.llm import decontamination, sieve
from patronage.llm.decontamination import (
    find_contamination,
    with_simhash,
    within_radius,
)
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows, words


def benchmark(spark, rows):
    return documents(spark, rows, clashing=["words"]).withColumnRenamed(
        "doc_id", "item_id"
    )


def disable_broadcasts(monkeypatch):
    """Force the code path used when the benchmark and corpus are too large to broadcast."""
    for module in (decontamination, sieve):
        monkeypatch.setattr(module, "BROADCAST_BYTES", -1)


def test_detects_items_of_any_size_and_offset_only_via_fingerprints(spark, monkeypatch):
    items = [(size, prose(size, f"item {size}")) for size in range(2, 150)]
    docs = documents(
        spark,
        [
            (size, f"{prose(3 * size, size)} {text} {prose(size % 3, 0)}")
            for size, text in items
        ],
    )
    leaks = find_contamination(docs, benchmark(spark, items), radius=0)
    assert collect_sorted_rows(leaks) == sort_rows(
        (size, size, 1.0, 3 * size, size) for size, _ in items
    )
    monkeypatch.setattr(
        decontamination, "within_radius", lambda *args: within_radius(*args).limit(0)
    )
    assert find_contamination(docs, benchmark(spark, items)).isEmpty()


@pytest.mark.parametrize("longest", [1, 7, 45])
def test_simhash_adder_tree_computes_bitwise_majority(spark, longest):
    rng = np.random.default_rng(longest)
    features = [
        rng.integers(-(2**63), 2**63, rng.integers(1, longest + 1)) for _ in range(60)
    ]
    windows = spark.createDataFrame(pa.table({"id": range(60), "features": features}))
    for window_id, fingerprint in with_simhash(windows, longest).collect():
        bit_counts = (features[window_id][:, None] >> np.arange(64) & 1).sum(axis=0)
        assert list(fingerprint >> np.arange(64) & 1) == list(
            2 * bit_counts > len(features[window_id])
        )


@pytest.mark.parametrize("radius, broadcast_bytes", [(2, 0), (9, 2**26), (13, 2**26)])
def test_block_search_finds_all_fingerprints_within_radius(
    spark, monkeypatch, radius, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(10)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(-1, 1)))
        for _ in range(600)
    )
    queries = [rng.choice(indexed) ^ mask for mask in flip_masks]
    indexed, queries = (
        np.array(values, np.uint64).view(np.int64).tolist()
        for values in (indexed, queries)
    )
    dfs = (
        spark.createDataFrame(pd.DataFrame({"family": 11, "fingerprint": values}))
        for values in (queries, indexed)
    )
    expected = {
        (a, b)
        for a in queries
        for b in indexed
        if ((a ^ b) % 2**64).bit_count() <= radius
    }
    assert (
        set(
            collect_sorted_rows(within_radius(*dfs, radius), "fingerprint", "neighbour")
        )
        == expected
    )


def test_detects_all_exact_and_most_edited_copies_without_false_positives(
    spark, monkeypatch
):
    rng = random.Random(0)
    items = [
        words(size, f"item {size}")
        for size in (3, 5, 8, 14, 19, 27, 30, 36, 45, 59, 80, 130, 400)
    ]
    rows, exact_copies, edited_copies = [], {}, set()
    for doc_id in range(600):
        item_id = doc_id % len(items)
        variant = doc_id % 4
        offset = rng.randint(0, 40)
        passage = list(items[item_id])
        if variant == 0:
            exact_copies[doc_id, item_id] = (1.0, offset, len(passage))
        elif variant == 1:
            passage[len(passage) // 2] = rng.choice(["", "changed", "two more"])
            edited_copies |= {(doc_id, item_id)} if len(passage) >= 24 else set()
        elif variant == 2:
            passage = passage[: len(passage) * 2 // 3]
        else:
            passage.reverse()
        rows.append(
            (
                doc_id,
                f"{prose(offset, doc_id)} {',\n'.join(passage).upper()}. {prose(doc_id % 7, -doc_id)}",
            )
        )
    tables = documents(spark, rows), benchmark(spark, enumerate(map(" ".join, items)))
    leaks = collect_sorted_rows(find_contamination(*tables))
    detected = {row[:2]: row[2:] for row in leaks}
    assert (
        exact_copies.items() <= detected.items()
        and set(detected) <= set(exact_copies) | edited_copies
    )
    assert len(edited_copies & set(detected)) >= 0.9 * len(edited_copies)
    disable_broadcasts(monkeypatch)
    assert collect_sorted_rows(find_contamination(*tables)) == leaks


def shingles(tokens):
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def compute_max_similarity(text, item, weight_fn=lambda shingle: 1):
    """Return the largest weighted fraction of the item's five-word shingles found in any passage of the text."""
    item_shingles = shingles(item)
    margin = len(item) // 8
    passages = (
        text[max(start - margin, 0) : start + len(item) + margin]
        for start in range(len(text))
    )
    return max(
        sum(map(weight_fn, item_shingles & shingles(passage))) for passage in passages
    ) / sum(map(weight_fn, item_shingles))


def test_fingerprint_search_has_high_recall_on_edited_copies_with_unequal_weights(
    spark, record_property
):
    # The items and their corrupted copies are synthetic. Items share prefixes and common words.
    rng = random.Random(1)
    vocabulary = words(2000, "vocabulary")

    def sample_words(count):
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 2001)], k=count)

    prefixes = [sample_words(size) for size in (0, 7, 12)]
    items = [
        rng.choice(prefixes) + sample_words(rng.randint(20, 70)) for _ in range(30)
    ]
    item_counts = Counter(shingle for item in items for shingle in shingles(item))
    weights = {
        shingle: math.log(1 + len(items) / count)
        for shingle, count in item_counts.items()
    }
    texts, similarities = [], {}
    for doc_id in range(600):
        edited = list(items[doc_id % 30])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 5)] = sample_words(
                rng.randint(1, 5)
            )
        texts.append(
            sample_words(rng.randint(0, 140))
            + edited
            + sample_words(rng.randint(0, 20))
        )
        similarities[doc_id, doc_id % 30] = compute_max_similarity(
            texts[-1], items[doc_id % 30], weights.get
        )
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if round(similarity, 9) >= 0.75
    }
    tables = documents(spark, enumerate(map(" ".join, texts))), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    approximate, exact = (
        {
            leak[:2]: leak.similarity
            for leak in find_contamination(*tables, exhaustive=exhaustive).collect()
        }
        for exhaustive in (False, True)
    )
    record_property("recall", f"{len(approximate)} of {len(expected)}")
    assert len(expected) > 300 and exact == pytest.approx(expected)
    assert set(approximate) <= set(expected) and len(approximate) >= 0.97 * len(
        expected
    )


@pytest.mark.parametrize("radius", [9, 0])
def test_exhaustive_search_matches_brute_force_on_edited_copies_at_every_offset(
    spark, radius
):
    # The items and their corrupted copies are synthetic.
    items = [words(size, f"item {size}") for size in (28, 36, 45, 64)]
    cases = []
    for item_id, item in enumerate(items):
        middle = len(item) // 2
        for removed, added in [(2, 2), (3, 3), (5, 5), (0, 4), (3, 0), (0, 30)]:
            for offset in range(16):
                edited = (
                    item[:middle]
                    + words(added, f"edit {len(cases)}")
                    + item[middle + removed :]
                )
                text = words(offset, "before") + edited + words(offset % 5, "after")
                cases.append((item_id, text, offset if removed == added else None))
    docs = documents(spark, enumerate(" ".join(text) for _, text, _ in cases))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    leaks = find_contamination(
        docs, benchmark_df, radius=radius, exhaustive=True
    ).collect()
    similarities = {
        (n, item_id): compute_max_similarity(text, items[item_id])
        for n, (item_id, text, _) in enumerate(cases)
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }
    assert len(leaks) == len(expected)
    assert {
        (leak.doc_id, leak.item_id): leak.similarity for leak in leaks
    } == pytest.approx(expected)
    assert all(cases[leak.doc_id][2] in (None, leak.first_word) for leak in leaks)


@pytest.mark.parametrize("is_large", [False, True])
def test_downweights_shared_text_and_handles_edge_cases(spark, monkeypatch, is_large):
    if is_large:
        disable_broadcasts(monkeypatch)
    preamble = prose(30, "instructions")
    items = [(n, f"{preamble} {prose(8, n)}") for n in range(20)] + [
        (20, None),
        (21, "?!"),
        (None, prose(12, "x")),
    ]
    leak = items[3][1]
    long_text = f"{prose(50_000, 'long')} {items[4][1]}"
    rows = [
        (1, f"{preamble} {prose(8, 'own')}"),
        (2, leak),
        (2, leak),
        (2, items[5][1]),
        (3, None),
        (4, ""),
    ]
    rows += [(None, leak), (5, long_text), (6, f"{leak} {leak}"), (7, prose(12, "x"))]
    docs = documents(spark, rows, clashing=["item_id", "words", "start"])
    expected = [(2, 3, 0), (2, 5, 0), (5, 4, 50_000), (6, 3, 0), (7, None, 0)]
    leaks = find_contamination(docs, benchmark(spark, items * 2))
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "first_word") == sort_rows(
        expected
    )


@pytest.mark.parametrize("docs, items", [([], [(1, "a b c")]), ([(1, "a b c")], [])])
def test_empty_input_returns_no_leaks(spark, docs, items):
    assert (
        find_contamination(documents(spark, docs), benchmark(spark, items)).count() == 0
    )
