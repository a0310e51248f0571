"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) trained on the corpus itself."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import KeyGroups, find_run_starts
from marketlens.llm.blocks import DocumentBlocks
from marketlens.llm.columns import text_column
from marketlens.llm.words import Words

SCORES_SCHEMA = "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double, perplexity double"

# N-gram hash keys are this many bits wider than the corpus size in bytes, capped at 64 bits. Below the cap, about one
# n-gram in a hundred million collides with another and shares its count.
SPARE_KEY_BITS = 24


def score_documents(
    documents: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    counted: Column | None = None,
    block_bytes: int | None = None,
) -> DataFrame:
    """Score each document with a leave-one-out n-gram model. Low-quality text gets a high `perplexity`.

    Texts are split on whitespace and lowercased. A word's score is count(context word) / count(context) for the
    longest context of up to `order - 1` words that it has been seen after, multiplied by `backoff` for each context
    word dropped. The count of the empty context is the total word count, and an unknown word has a count of 1.
    A document's own n-grams are excluded from its counts, since the model would otherwise never back off; those of
    its duplicates are included. `counted` filters the training documents, for example to a trusted source. By
    default, all documents are used.

    Texts are exploded into n-grams, which are aggregated into a hash-partitioned count table. Each partition is
    joined back to its n-grams, and the word scores are summed per document. No n-gram is pruned, and nothing is
    broadcast.

    Returns one `SCORES_SCHEMA` row per input row, so empty input gives empty output; other columns are ignored.
    Duplicate rows count as separate documents, and a null `doc_id` stays null. Texts are never truncated. A null or
    blank text has no words, a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    weight = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    inputs = documents.select(
        F.col("doc_id").cast("long"), text_column(), weight.cast("long")
    )
    blocks = DocumentBlocks.deal(
        inputs.toDF("doc_id", "text", "weight"), "doc_id", block_bytes
    )
    key_bits = min(64, blocks.n_bytes.bit_length() + SPARE_KEY_BITS)
    to_ngrams = partial(_BlockNgrams, order=order, key_bits=key_bits)

    joined = blocks.look_up(
        lambda block: to_ngrams(block).partial_counts(), _join_count_table, 2**key_bits
    )
    return joined.apply(
        lambda block, counts: _sum_scores(block, to_ngrams(block), counts, backoff),
        SCORES_SCHEMA,
    )


class _BlockNgrams:
    """Per-document counts of the n-grams of length 0 to `order` that end at each word of a block."""

    def __init__(self, block: pa.Table, order: int, key_bits: int):
        words = Words.lowered(block["text"])
        self.n_words = words.counts
        self.rows, positions = words.windows(1)
        self.longest = np.minimum(positions - words.bounds[self.rows] + 1, order)
        self._fits = np.arange(order + 1)[:, None] <= self.longest
        keys = np.concatenate(
            [
                words.hash_runs(positions[mask] + 1 - n, n)
                for n, mask in enumerate(self._fits)
            ]
        )
        keys >>= 64 - key_bits
        self._in_document = KeyGroups(
            keys,
            np.concatenate([self.rows[mask].astype(np.int32) for mask in self._fits]),
        )
        self._keys, rows = self._in_document.keys
        self._own_counts = self._in_document.sizes * block["weight"].to_numpy()[rows]
        self._key_starts = find_run_starts(self._keys)

    def partial_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct n-gram keys and their counts within the block."""
        return self._keys[self._key_starts], np.add.reduceat(
            self._own_counts, self._key_starts
        )

    def counts_in_other_documents(self, other_block_counts: np.ndarray) -> np.ndarray:
        """Return leave-one-out counts by n-gram length (row) and word (column), or 0 where the context is too short."""
        totals = self.partial_counts()[1] + other_block_counts.view(np.int64)
        other_doc_counts = (
            np.repeat(totals, np.diff(self._key_starts, append=len(self._keys)))
            - self._own_counts
        )
        counts = np.zeros(self._fits.shape, np.int64)
        counts[self._fits] = self._in_document.spread(other_doc_counts)
        return counts


def _join_count_table(ngrams: np.ndarray, partial_counts: np.ndarray) -> np.ndarray:
    """Sum the partial counts in one hash partition and return each entry's total minus its own block's count."""
    ngram_groups = KeyGroups(ngrams)
    count_table = ngram_groups.reduce(np.add, partial_counts)
    return ngram_groups.spread(count_table) - partial_counts


def _sum_scores(
    block: pa.Table,
    ngrams: _BlockNgrams,
    other_block_counts: np.ndarray,
    backoff: float,
) -> pa.Table:
    counts = ngrams.counts_in_other_documents(other_block_counts)
    positions = np.arange(counts.shape[1])
    matched_order = np.maximum(np.logical_and.accumulate(counts[1:] > 0).sum(axis=0), 1)
    context_counts = counts[matched_order - 1, positions - (matched_order > 1)]
    ratios = np.maximum(counts[matched_order, positions], 1) / np.maximum(
        context_counts, 1
    )
    word_scores = np.log10(ratios) + (ngrams.longest - matched_order) * np.log10(
        backoff
    )
    scores = np.bincount(ngrams.rows, word_scores, len(block)).astype(np.float64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": ngrams.n_words,
            "n_backed_off": np.bincount(
                ngrams.rows[matched_order < ngrams.longest], minlength=len(block)
            ),
            "n_unknown": np.bincount(ngrams.rows[counts[1] == 0], minlength=len(block)),
            "log10_score": scores,
            "perplexity": pa.array(
                10 ** (-scores / np.maximum(ngrams.n_words, 1)),
                mask=ngrams.n_words == 0,
            ),
        }
    )
