"""SimHash fingerprints of sliding windows (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

import numpy as np

from marketlens.llm.arrays import sizes_to_offsets

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class SlidingSimHash:
    """Fingerprints windows of up to `max_window_words` words by a bitwise majority vote over their word hashes."""

    def __init__(self, word_hashes: np.ndarray, max_window_words: int):
        # Several counters are packed into each 64-bit prefix sum. Carries between them cancel on subtraction, since
        # no single window can overflow a counter.
        self._counter = np.min_scalar_type(max_window_words)
        bits = np.unpackbits(
            np.append(np.uint64(0), word_hashes).view(np.uint8)
        ).astype(self._counter, copy=False)
        self._sums = np.cumsum(bits.reshape(-1, 64).view(np.uint64), axis=0)

    def windows(self, n_words: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of `n_words` words."""
        votes = (self._sums[n_words:] - self._sums[:-n_words]).view(self._counter)
        return np.packbits(votes > n_words // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance `radius` of a query.

    Fingerprints are split into four blocks. Two fingerprints within the radius differ by at most `radius // 4` bits in
    at least one block. Each is therefore indexed under all values within that distance of each of its blocks, and a
    query needs only one exact lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        )
        self._tables = []
        for block_values in _split_fingerprints(fingerprints):
            bucket_keys = (block_values[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    sizes > 0,
                    sizes_to_offsets(sizes).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query index, fingerprint index and distance of each match. A match may appear once per block."""
        matches = []
        for block_values, (occupied, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            hits = occupied.take(block_values).nonzero()[0]
            bucket_keys = block_values.take(hits)
            stops = offsets.take(bucket_keys + 1)
            sizes = stops - offsets.take(bucket_keys)
            query_ids = hits.repeat(sizes)
            candidate_ids = entries.take(
                np.arange(len(query_ids)) + (stops - sizes.cumsum()).repeat(sizes)
            )
            distances = np.bitwise_count(
                queries.take(query_ids) ^ self._fingerprints.take(candidate_ids)
            )
            within_radius = (distances <= self._radius).nonzero()[0]
            matches.append(
                (
                    query_ids[within_radius],
                    candidate_ids[within_radius],
                    distances[within_radius],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Split fingerprints into 16-bit blocks, returning one row per block and one column per fingerprint."""
    return (
        fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T.astype(np.intp, order="C")
    )
