"""Vectorized tokenization and n-gram hashing of Arrow strings, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, expand_runs, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class WordOffsets:
    """Byte offsets of the words in a batch of texts, indexed consecutively across texts. A null text has no words.

    `data` holds the concatenated UTF-8 bytes and `offsets` the text boundaries within it. `starts` and `ends` give
    each word's byte range. `counts` holds the word count per text and `bounds` the index of each text's first word.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes = _NOT_SPACE
    ):
        texts = texts.cast(pa.large_string()).fill_null("")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)


class Words(WordOffsets):
    """Tokenized texts with a 64-bit hash per word in `hashes`."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes = _NOT_SPACE
    ):
        super().__init__(texts, word_byte_table)
        self.hashes = _hash_bytes(self.data, self.starts, self.ends - self.starts)

    @classmethod
    def lowered(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Lowercase the texts and tokenize on whitespace."""
        return cls(pc.utf8_lower(texts))

    @classmethod
    def bare(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize into lowercase alphanumeric words, ignoring differences in punctuation and whitespace."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
        )
        return cls(normalized, _NOT_PUNCTUATION)

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of `n_words` words within a single text."""
        rows, positions = expand_runs(np.maximum(self.counts - n_words + 1, 0))
        return rows, self.bounds[rows] + positions

    def hash_runs(
        self, starts: np.ndarray, n_words: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each word index in `starts`. Each seed gives independent hashes."""
        base = GOLDEN_GAMMA * (2 * seed + 1) % 2**64
        size = len(self.hashes)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            mix64(self.hashes + seed) * np.cumprod(np.full(size, base, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(size + 1, pow(base, -1, 2**64), np.uint64))
        return mix64(
            (prefix_sums[starts + n_words] - prefix_sums[starts])
            * inverse_powers[starts]
        )


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    # Most words fit in one chunk, so only longer words are expanded into further chunks.
    hashes = hash_chunks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    word_ids, offsets = expand_runs((lengths[long_word_ids] - 1) >> 3)
    word_ids = long_word_ids[word_ids]
    offsets = 8 * (offsets + 1)
    np.add.at(
        hashes,
        word_ids,
        hash_chunks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
    )
    return hashes
