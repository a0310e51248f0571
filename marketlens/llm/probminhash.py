"""Probability Jaccard similarity of weighted shingles (Moulton and Jiang, 2018) and its sketch (Ertl, 2020)."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, expand_runs, mix64
from marketlens.llm.words import Words

# When few shingles remain active, each samples several Poisson arrivals per iteration, up to these limits.
_ARRIVALS_PER_STEP = 1 << 15
_MAX_BURST_SIZE = 64


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, each weighted by its relative frequency in the text."""

    hashes: np.ndarray
    weights: np.ndarray


def shingle_texts(texts: pa.Array | pa.ChunkedArray, n_words: int) -> list[Shingles]:
    """Split each text into lowercase shingles of `n_words` words. A shorter text yields one, and a blank text none."""
    words = Words.lowered(texts)
    counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
    rows, positions = expand_runs(counts)
    hashes = words.hash_runs(
        words.bounds[rows] + positions, np.minimum(words.counts, n_words)[rows]
    )
    histograms = (
        np.unique(hashes[start:stop], return_counts=True)
        for start, stop in pairwise(sizes_to_offsets(counts))
    )
    return [
        Shingles(distinct, frequencies / max(total, 1))
        for (distinct, frequencies), total in zip(histograms, counts)
    ]


def stack_shingles(
    shingle_sets: Sequence[Shingles],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the shingles of one or more texts into three parallel arrays: text index, hash and weight."""
    hashes, weights = zip(*shingle_sets)
    return (
        np.repeat(np.arange(len(shingle_sets)), list(map(len, hashes))),
        np.concatenate(hashes),
        np.concatenate(weights),
    )


def compute_signatures(shingle_sets: Sequence[Shingles], size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of `size` registers per text.

    Two texts match in any given register with probability equal to their `probability_jaccard` similarity.

    Each shingle drives a Poisson process seeded by its hash, with a rate equal to its weight. Each arrival is assigned
    to a random register, which keeps the shingle with the earliest arrival. A shingle stops sampling once its arrival
    time exceeds the time held by every register, which takes only one or two arrivals in a long text.
    """
    rows, hashes, weights = stack_shingles(shingle_sets)
    min_times = np.full(len(shingle_sets) * size, np.inf)
    signatures = np.zeros(len(shingle_sets) * size, np.uint64)
    cumulative_waits = np.zeros(len(rows))
    n_arrivals = 0
    while len(rows):
        burst_size = min(max(_ARRIVALS_PER_STEP // len(rows), 1), _MAX_BURST_SIZE)
        random_bits = mix64(
            hashes
            + np.arange(n_arrivals, n_arrivals + burst_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        elapsed = -np.log(((random_bits >> 24) + 0.5) / 2**40)
        for waits in elapsed:
            cumulative_waits = np.add(waits, cumulative_waits, out=waits)
        arrival_times = elapsed / weights
        registers = rows * size + ((random_bits & 0xFFFFFF) * size >> 24).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        is_earliest = min_times[registers] == arrival_times
        signatures[registers[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]

        active = arrival_times[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
        rows = rows[active]
        hashes = hashes[active]
        weights = weights[active]
        cumulative_waits = cumulative_waits[active]
        n_arrivals += burst_size
    return signatures.reshape(-1, size)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band, salted with its position."""
    salted_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        salted_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )


def probability_jaccard(one: Shingles, other: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    If no shingle repeats within either text, this equals the standard Jaccard similarity of the two sets.
    """
    _, x_indices, y_indices = np.intersect1d(
        one.hashes, other.hashes, assume_unique=True, return_indices=True
    )
    x = one.weights[x_indices]
    y = other.weights[y_indices]
    # Sorted by ascending x / y, the maximum is the y term up to shingle i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )
