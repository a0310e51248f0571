"""Detects benchmark contamination in documents, to keep evaluation data out of the training set."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import expand_runs
from marketlens.llm.columns import (
    ROW_BYTES,
    broadcast_model,
    map_texts,
    text_column,
    with_struct_fields,
)
from marketlens.llm.simhash import HammingIndex, SlidingSimHash
from marketlens.llm.words import SHINGLE_WORDS, Words

ITEM_BYTES_PER_INDEX = 4 << 20

_MATCHES_SCHEMA = "array<struct<item_id: long, first_word: long, n_words: long, distance: long, similarity: double>>"
_MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(["item_id", "first_word", "n_words", "distance"], pa.int64())
    | {"similarity": pa.float64()}
)

# SimHash bit counts take at least 64 bytes per window, so windows are processed in batches to bound memory.
_WINDOWS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a passage against a benchmark item.

    `radius` is the maximum Hamming distance for a candidate's 64-bit fingerprint. An item's window size is its word
    count rounded down to `size_bits` significant bits. With 3 bits, a window covers more than 80% of the item, and
    there are only four window sizes to scan per doubling of the length. More bits give exact sizes.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    radius: int = 7
    size_bits: int = 3

    def window_size(self, n_words: int) -> int:
        shift = max(0, n_words.bit_length() - self.size_bits)
        return n_words >> shift << shift


def find_benchmark_items(
    documents: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_bytes: int = ITEM_BYTES_PER_INDEX,
) -> DataFrame:
    """Add or replace `matches`, the best passage in `text` for each matched item, and a `contaminated` flag.

    Text is tokenized into lowercase alphanumeric words. For each item window size, a sliding window with a stride of
    one word is fingerprinted with SimHash, and multi-index hashing finds all item fingerprints within the radius. Each
    candidate is verified against a passage of exactly the item's length: the weighted Jaccard similarity of their
    shingle counts must meet the threshold. Copies that differ only in case, punctuation or whitespace always match.

    Each row is processed independently and in full, without a shuffle, so duplicate rows get identical results and
    empty input returns no rows. Null or blank texts never match, and ties go to the first passage found. `items` has
    `item_id` and `text` columns. Items are deduplicated by text, keeping the smallest id, and items that are null or
    shorter than one shingle never match. The total item size is computed first, then the items are indexed and
    broadcast in shards of about `index_bytes` of text.
    """
    matches_df = with_struct_fields(
        documents,
        F.struct(_find_matches(items, matching, index_bytes).alias("matches")),
    )
    return matches_df.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_bytes: int = ITEM_BYTES_PER_INDEX,
) -> DataFrame:
    """Filter out the rows that `find_benchmark_items` would flag, leaving the other rows unchanged."""
    return documents.where(F.size(_find_matches(items, matching, index_bytes)) == 0)


def _find_matches(items: DataFrame, matching: MatchConfig, index_bytes: int) -> Column:
    deduped_df = items.groupBy(text_column().alias("text")).agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    n_bytes = deduped_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(n_bytes / index_bytes)

    def search_shard(shard_id: int) -> Column:
        shard_items = deduped_df.where(
            F.pmod(F.xxhash64("text"), F.lit(n_shards)) == shard_id
        ).toArrow()
        index = broadcast_model(items.sparkSession, _ItemIndex(shard_items, matching))
        return map_texts(
            text_column(), lambda texts: index.value.matches(texts), _MATCHES_SCHEMA
        )

    return F.sort_array(F.concat(*map(search_shard, range(n_shards))))


class _ItemIndex:
    """SimHash fingerprints of the sliding windows of benchmark items, with one Hamming index per window size."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        words = Words.bare(items["text"])
        self._matching = matching
        self._ids = items["item_id"].to_pylist()
        self._lengths = words.counts
        self._starts = words.bounds
        self._shingles = self._shingle_from_each_word(words)
        sizes = np.array(
            [
                matching.window_size(n) if n >= matching.shingle_words else 0
                for n in words.counts.tolist()
            ]
        )
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            item_hashes = (
                words.hashes[words.bounds[item] : words.bounds[item + 1]]
                for item in item_indices
            )
            fingerprints = np.concatenate(
                [SlidingSimHash(hashes, size).windows(size) for hashes in item_hashes]
            )
            run_ids, offsets = expand_runs(words.counts[item_indices] - size + 1)
            self._by_size[size] = (
                HammingIndex(fingerprints, matching.radius),
                item_indices[run_ids],
                offsets,
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = Words.bare(texts)
        shingles = self._shingle_from_each_word(words)
        best_matches = defaultdict(dict)
        for distance, row, item, item_start in self._candidates(words):
            best_similarity = (
                best_matches[row][item][-1] if item in best_matches[row] else 0
            )
            if best_similarity == 1:
                continue
            start = max(item_start, words.bounds[row])
            stop = min(item_start + self._lengths[item], words.bounds[row + 1])
            passage_counts = self._shingle_counts(shingles, start, stop)
            item_counts = self._shingle_counts(
                self._shingles, self._starts[item], self._starts[item + 1]
            )
            overlap = (
                passage_counts.total()
                if passage_counts.items() == item_counts.items()
                else (passage_counts & item_counts).total()
            )
            similarity = overlap / (
                passage_counts.total() + item_counts.total() - overlap
            )
            if similarity >= self._matching.threshold and similarity > best_similarity:
                best_matches[row][item] = (
                    self._ids[item],
                    start - words.bounds[row],
                    stop - start,
                    distance,
                    similarity,
                )
        return pa.array(
            [list(best_matches[row].values()) for row in range(len(texts))],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _candidates(self, words: Words) -> Iterator[list[int]]:
        """Yield [distance, row, item, implied item start] for windows within the Hamming radius of an item window."""
        max_size = max(self._by_size, default=1)
        for batch_start in range(0, len(words.hashes), _WINDOWS_PER_STEP):
            simhash = SlidingSimHash(
                words.hashes[
                    batch_start : batch_start + _WINDOWS_PER_STEP + max_size - 1
                ],
                max_size,
            )
            for size, (index, items, offsets) in self._by_size.items():
                positions, hits, distances = index.search(
                    simhash.windows(size)[:_WINDOWS_PER_STEP]
                )
                if len(positions):
                    positions += batch_start
                    rows = np.searchsorted(words.bounds, positions, "right") - 1
                    candidates = np.column_stack(
                        [distances, rows, items[hits], positions - offsets[hits]]
                    )
                    yield from np.unique(
                        candidates[positions + size <= words.bounds[rows + 1]], axis=0
                    ).tolist()

    def _shingle_from_each_word(self, words: Words) -> np.ndarray:
        n_words = self._matching.shingle_words
        return words.hash_runs(np.arange(len(words.hashes) - n_words + 1), n_words)

    def _shingle_counts(self, shingles: np.ndarray, start: int, stop: int) -> Counter:
        return Counter(
            shingles[
                start : max(start, stop - self._matching.shingle_words + 1)
            ].tolist()
        )
