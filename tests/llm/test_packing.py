"""Tests that token ids match the reference tokenizer and packing is lossless, contiguous and optimal on small inputs."""

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import tokens
from patronage.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    waste_lower_bound,
)
from patronage.llm.packing import assemble_sequences, pack_pieces
from patronage.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from patronage.operators.rules import DataCheckError
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,'<|>aZé9€語🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "...",
]


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_and_encoder(special_as_text):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer, tokens._CachingWordEncoder(tokenizer.to_str(), special_as_text)


def compute_min_bins(lengths, capacity):
    """Return the minimum number of bins, computed by dynamic programming over subsets."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        prev_states = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, fill + size) if fill + size <= capacity else (n + 1, size)
                for n, fill, size in prev_states
            )
        )
    return best[-1][0]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.booleans(),
)
def test_per_word_encoding_matches_full_text_encoding(texts, special_as_text):
    tokenizer, encoder = tokenizer_and_encoder(special_as_text)
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer, encoder = tokenizer_and_encoder(False)
    for text in [prose(150, seed % 3) for seed in range(8)]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(200):
        lengths = [
            rng.randint(*rng.choice([(18, 52), (18, 52), (1, 100)]))
            for _ in range(rng.randint(1, 10))
        ]
        counts = np.bincount(lengths, minlength=101).tolist()
        bins = pack_by_bin_completion(counts, 10**7)
        assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 100
        assert (
            len(bins)
            == compute_min_bins(lengths, 100)
            >= (sum(lengths) + waste_lower_bound(counts)) / 100
        )
        num_improved += len(bins) < len(best_fit_decreasing(counts))
    assert num_improved >= 3


@pytest.mark.parametrize("steps", [0, 7, 300, 20_000])
def test_step_limited_search_packs_every_piece(steps):
    lengths = np.random.default_rng(0).integers(250, 500, 300)
    counts = np.bincount(lengths, minlength=1001).tolist()
    bins = pack_by_bin_completion(counts, steps)
    assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 1000
    assert len(bins) <= len(best_fit_decreasing(counts)) - (steps == 20_000)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_packs_each_document_once_and_splits_only_long_documents(spark, name):
    rows = [(n, prose(3 * n, n)) for n in range(30)]
    rows += [
        (30, None),
        (None, "no id"),
        (5, prose(15, 5)),
        (31, prose(30_000, 0)),
        (32, " a" * 63),
        (33, " a" * 127),
    ]
    docs = documents(spark, rows, clashing=["length", "piece", "offset"])
    pieces = tokenize_into_pieces(docs, 64, 2, get_tokenizer_path(name)).selectExpr(
        "*", "7 AS offset", "7 AS row"
    )
    packed = pack_pieces(pieces, 64, shard_pieces=20).cache()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, piece, start, ids[start:end].tobytes(), 7))
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "token_ids", "row"
    ) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for piece in packed.orderBy("offset").collect():
        assert (
            4 * piece.offset == len(sequences[piece.sequence_id])
            and piece.offset + piece.length <= 64
        )
        sequences[piece.sequence_id] += piece.token_ids
    assert (
        dict(
            collect_sorted_rows(assemble_sequences(packed), "sequence_id", "token_ids")
        )
        == sequences
    )


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []), 8, 2), 8).count() == 0
    with pytest.raises(DataCheckError):
        pack_pieces(spark.range(1).selectExpr("9 AS length"), 8)
