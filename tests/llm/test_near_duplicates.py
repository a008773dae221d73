"""Tests that near-duplicate clusters match an all-pairs comparison and that work scales linearly with cluster size."""

import random
import re
from itertools import combinations

import pytest

from patronage.llm import near_duplicates
from patronage.llm.components import connected_components
from patronage.llm.lsh_forest import LSHForest
from patronage.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows, words


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def roots(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def cluster_brute_force(rows):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    root = roots(dict(shingled_docs), edges)
    return sort_rows(
        (doc_id, len(shingle_set), root[doc_id], root[doc_id] == doc_id)
        for doc_id, shingle_set in shingled_docs
    )


def apply_random_edits(base, num_edits, rng):
    edited = list(base)
    for position in rng.sample(range(len(base)), num_edits):
        edited[position] = rng.choice(
            ["", prose(1, rng.random()), prose(1, rng.random())]
        )
    return " ".join(edited)


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    base = words(120, "base")
    chain = words(400, "chain")
    texts = [apply_random_edits(base, rng.randint(1, 6), rng) for _ in range(250)] + [
        " ".join(base)
    ] * 3
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 300, 9)]
    texts += [
        f"{prose(60, 'boilerplate')} {prose(rng.randint(5, 30), n)}" for n in range(60)
    ]
    texts += [
        prose(34, "edge"),
        prose(44, "edge"),
        prose(33, "below"),
        prose(44, "below"),
    ]
    texts += [None, "", " \n", "two words", "TWO\t words\r\n", "two words more"]
    texts += ["É", "é", "a\xa0b", "a b", "x " * 9, "x " * 5]
    texts += [prose(30_000, "long"), prose(30_100, "long")]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (0, texts[5]),
        (None, texts[7]),
        (900, prose(9, 1)),
        (900, prose(40, 2)),
    ]
    rows.append((901, prose(41, 2)))
    docs = documents(spark, rows, clashing=["kept", "root", "digest", "a"])
    assert collect_sorted_rows(find_near_duplicates(docs)) == cluster_brute_force(rows)


def test_tiled_comparison_clusters_variants_of_missing_original(spark):
    rng, base = random.Random(3), words(100, "base")
    rows = [(n, apply_random_edits(base, rng.randint(2, 3), rng)) for n in range(500)]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), tile_docs=64)
    ) == cluster_brute_force(rows)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    base = words(150, "base")
    pair_counts = []
    original_confirm_links = near_duplicates.confirm_links

    def confirm_links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm_links(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirm_links", confirm_links_spy)
    rows = [(n, apply_random_edits(base, n % 3, rng)) for n in range(3000)] + [
        (0, " ".join(base)),
        (None, "a"),
        (None, "a"),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows, clashing=["doc", "_place"])
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "doc", "_place") == sort_rows(
        (doc_id, "mine", "mine") for doc_id in (0, None, None)
    )
    assert sum(pair_counts) < 20 * len(rows)


def test_lsh_forest_depth_adapts_to_bucket_density(spark):
    dense_bucket = [(1, 0x01010101), (2, 0x01020202), (3, 0x02000000), (4, 0x03000000)]
    rows = [(doc_id, [7], [path]) for doc_id, path in dense_bucket] + [
        (5, [8], [0x01000000]),
        (6, [8], [0x7F000000]),
    ]
    signatures = spark.createDataFrame(
        rows, "doc_id long, stems array<long>, paths array<int>"
    )
    assert collect_sorted_rows(LSHForest(leaf_size=2).neighbours(signatures)) == [
        (1, 1),
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 6),
    ]


@pytest.mark.parametrize("block_edges", [15, 1000])
def test_connected_components_on_path_and_star_graphs(spark, block_edges):
    nodes = random.Random(2).sample(range(-500, 500), 90)
    edges = [
        *zip(nodes[:25], nodes[1:26]),
        *((nodes[30], node) for node in nodes[30:70]),
    ]
    edges += zip(nodes[70:80], nodes[80:])
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(1), block_edges
    )
    assert collect_sorted_rows(components) == sort_rows(
        pair for pair in roots(nodes, edges).items() if pair[0] != pair[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
