"""Byte-pair encoding and decoding of text columns, with a vocabulary in the tokenizer.json format."""

import functools
import json
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import sizes_to_offsets
from marketlens.llm.columns import (
    broadcast_model,
    map_texts,
    text_column,
    with_struct_fields,
)
from marketlens.llm.pieces import PreTokenizer

PIECE_CACHE_SIZE = 200_000
MAX_CACHED_PIECE_LENGTH = 64

# Byte-level vocabularies map printable bytes to themselves, and all other bytes in order to code points from 256 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

_TOMBSTONE = -1


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to adjacent symbols, lowest rank first and leftmost on a tie, until no merge applies.

    `ranks[left][right]` is a pair's rank and `merged_ids[rank]` the resulting token id. The last entry of `ranks` is
    empty. Symbols are kept in a doubly linked list and candidate pairs in a min-heap. Stale heap entries are skipped
    when popped (lazy deletion), so merging n symbols takes O(n log n) time.
    """
    pairs = enumerate(pairwise(symbols))
    heap = [
        (rank, index)
        for index, (left, right) in pairs
        if (rank := ranks[left].get(right)) is not None
    ]
    heapify(heap)
    # Append a sentinel that never merges. It follows the last symbol and, as index -1, precedes the first.
    symbols = [*symbols, _TOMBSTONE]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbols[left] = symbol = merged_ids[rank]
        symbols[right] = _TOMBSTONE
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := ranks[symbols[prev_index[left]]].get(symbol)) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks[symbol].get(symbols[successor])) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BpeTokenizer:
    """A pretrained byte-level BPE tokenizer. Raises `ValueError` if its config uses an unsupported feature."""

    def __init__(self, description: dict):
        model = description["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported)), "model"
        )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._merged = [vocab[left + right] for left, right in merges]
        self._byte_ids = [vocab[char] for char in _BYTE_TO_UNICODE]
        self._last_byte_ids = [vocab[char + suffix] for char in _BYTE_TO_UNICODE]

        self._splitter = PreTokenizer(
            description["normalizer"], description["pre_tokenizer"]
        )
        added_tokens = description["added_tokens"]
        unsupported = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if description["normalizer"] else []),
        )
        _require_supported(
            not any(token[option] for token in added_tokens for option in unsupported),
            "added token",
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        decoder = description["decoder"]
        _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")
        self._separator = b"" if decoder else b" "
        self._strings = _build_decode_table(vocab, self._added, as_bytes=bool(decoder))
        self._cached_piece_ids = None

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        self._cached_piece_ids = self._cached_piece_ids or functools.lru_cache(
            PIECE_CACHE_SIZE
        )(self._piece_ids)
        texts = texts.fill_null("")
        if self._splitter.drops_white_space:
            parts = pc.ascii_split_whitespace(texts)
        else:
            parts = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        distinct = parts.values.dictionary_encode()
        encoded = [
            self._text_ids(part)
            for part in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) // 4)
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        ).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings)))
        )
        valid_prefix_counts = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_prefix_counts[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _text_ids(self, text: str) -> bytes:
        if not self._around_added.search(text):
            cached_ids = self._cached_piece_ids
            pieces = self._splitter.pieces(text)
            return b"".join(
                [
                    (
                        cached_ids
                        if len(p) <= MAX_CACHED_PIECE_LENGTH
                        else self._piece_ids
                    )(p)
                    for p in pieces
                ]
            )
        return b"".join(
            (
                array("i", [self._added[part]]).tobytes()
                if part in self._added
                else self._text_ids(part)
            )
            for part in self._around_added.split(text)
        )

    def _piece_ids(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        symbols = list(map(self._byte_ids.__getitem__, piece_bytes))
        symbols[-1] = self._last_byte_ids[piece_bytes[-1]]
        return array("i", merge_symbols(symbols, self._ranks, self._merged)).tobytes()


def encode_documents(
    documents: DataFrame, tokenizer: BpeTokenizer, decode: bool = False
) -> DataFrame:
    """Add or replace `token_ids` with the tokenized `text` and, if `decode` is set, `decoded` with the round trip.

    No tokens are inserted, and there is no truncation or padding. A special token that appears in a text is encoded
    as its id. A null text is treated as empty and has no tokens. Rows are encoded independently, without a shuffle,
    so duplicate rows get identical results and empty input gives empty output. The tokenizer is broadcast, and each
    worker keeps an LRU cache of up to `PIECE_CACHE_SIZE` short pieces.
    """
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"token_ids": broadcast_tokenizer.value.encode(texts)}
        if decode:
            fields["decoded"] = broadcast_tokenizer.value.decode(fields["token_ids"])
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    result_schema = "token_ids array<int>" + (", decoded string" if decode else "")
    return with_struct_fields(
        documents, map_texts(text_column(), encode, result_schema)
    )


def decode_documents(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace `decoded` with the text decoded from each row's `token_ids`.

    A tokenizer with a byte-level decoder returns the text, with invalid UTF-8 replaced by U+FFFD. One without a
    decoder returns the raw vocabulary tokens, separated by spaces. A null list is treated as empty, and null or
    unknown ids are skipped.
    """
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(ids)

    return with_struct_fields(documents, F.struct(decode("token_ids").alias("decoded")))


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"this kind of {component} is not supported")


def _build_decode_table(
    vocab: dict[str, int], added_tokens: dict[str, int], as_bytes: bool
) -> pa.Array:
    """Build a lookup table from token id to the token's raw bytes if `as_bytes` is set, or else its literal text."""
    char_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
    table = {
        token_id: token.encode() for token, token_id in (vocab | added_tokens).items()
    }
    if as_bytes:
        table |= {
            i: bytes(map(char_to_byte.__getitem__, tok))
            for tok, i in vocab.items()
            if tok not in added_tokens
        }
    return pa.array(map(table.get, range(max(table) + 1)), pa.binary())
