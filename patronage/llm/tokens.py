"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from patronage.llm.arrays import (
    to_byte_buffer,
    to_binary_array,
    rebatch_by_size,
    sizes_to_offsets,
    concat_ranges,
)
from patronage.llm.corpus import select_valid_utf8_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 64
# UTF-8 lead bytes that can start a whitespace character: ASCII controls, the space, and four non-ASCII bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Check whether encoding word by word gives the same ids as encoding the full text, as in plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
        and all(
            re.fullmatch(r"<\|[a-z_]+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _is_word_boundary(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Check each position for a space followed by a visible character, which always starts a new token."""
    next_bytes = data[np.minimum(places + 1, len(data) - 1)]
    return (
        (data[places] == ord(" "))
        & ~_IS_WHITESPACE_LEAD_BYTE[next_bytes]
        & (next_bytes != ord("<"))
    )


class _LazyEncoder:
    """An encoder that initializes its tokenizer on first use."""

    def __init__(self, definition: str, special_as_text: bool):
        self._definition = definition
        self._special_as_text = special_as_text

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and their offsets."""
        ids = [np.zeros(0, "<u4")]
        for text in texts.cast(pa.string()).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
        return np.concatenate(ids), np.cumsum(list(map(len, ids)))


class _CachingWordEncoder(_LazyEncoder):
    """Produces the same ids several times faster by splitting at guaranteed token boundaries and caching each word."""

    def __init__(self, definition: str, special_as_text: bool):
        super().__init__(definition, special_as_text)
        self._words = self._ids = pa.array([], pa.binary())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _learn(self, words: pa.Array) -> None:
        data, offsets = to_byte_buffer(words)
        merge_with_previous = _is_word_boundary(data, offsets[:-1]) & (
            np.diff(offsets) > 1
        )
        merge_with_previous[::_WORDS_PER_CALL] = False
        ids, _ = super().encode(
            to_binary_array(data, offsets[np.append(~merge_with_previous, True)])
        )
        ids_by_word = to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids_by_word])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 32 * _REMEMBERED_WORDS
        ):
            # Evict the newer half, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Look up the many cached words in the few requested ones to keep the hash table small.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        spaces = np.flatnonzero(data == ord(" "))
        punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = is_split[spaces[_is_word_boundary(data, spaces)]] = (
            is_split[punct[_IS_LETTER[data[punct - 1]]]]
        ) = True
        word_offsets = np.flatnonzero(is_split)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            byte_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int,
    eos_id: int,
    tokenizer_path: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents longer than ``max_length`` tokens.

    Only the first piece of a split document can be partial. The result has ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``token_ids`` (little-endian unsigned 32-bit).
    A null or empty text yields only ``eos_id``. Every row is a document, even if its id is null or duplicated.

    ``tokenizer_path`` is a ``tokenizers`` library file on the driver, and defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. With ``special_as_text``, special tokens that appear in a
    text are encoded as ordinary text.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = Path(path).read_text(encoding="utf-8")
    encoder_cls = (
        _CachingWordEncoder
        if _supports_wordwise_encoding(json.loads(definition))
        else _LazyEncoder
    )
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches):
        # A Python worker reuses the broadcast value across tasks, which also preserves the encoder's word cache.
        encoder = broadcast.value.setdefault(
            "encoder", encoder_cls(broadcast.value["definition"], special_as_text)
        )
        for batch in rebatch_by_size(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // max_length)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = doc_lengths[row] - (n_pieces[row] - 1 - piece) * max_length
            start = np.maximum(end - max_length, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "token_ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id),
                        sizes_to_offsets(end - start),
                    ),
                }
            )

    return select_valid_utf8_texts(docs).mapInArrow(tokenize, PIECE_SCHEMA)
