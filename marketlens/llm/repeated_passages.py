"""Removes passages that already occur in an earlier document, using a count-min sketch to prefilter candidates."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.arrays import KeyGroups, sizes_to_offsets, mix64, stable_argsort
from marketlens.llm.blocks import DocumentBlocks
from marketlens.llm.columns import text_column
from marketlens.llm.words import WordOffsets, Words

WINDOW_WORDS = 50
SKETCH_DEPTH = 2
ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans")

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"
_MAX_DOC_ID = np.iinfo(np.int64).max

# Counters saturate at this value, since it only matters whether a window may occur more than once.
_REPEATED_COUNT = 2


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    sketch_depth: int = SKETCH_DEPTH,
    sketch_width: int | None = None,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched against the
    original input. The first pass counts each block's windows in a count-min sketch, and the sketches are merged. The
    sketch never underestimates, so the second pass can group only the windows estimated to repeat with no false
    negatives. It groups them by a 128-bit fingerprint to find the first document containing each. The sketch width
    defaults to the corpus size in bytes, giving a false positive rate of about 1% at any scale. The sketch is merged by
    key range and is never held in full in one place.

    Returns every input row with duplicate passages removed from `text`, and adds or replaces `n_words` (before
    removal), `n_removed` and `removed_spans`. Each span is removed with its trailing whitespace; all other bytes are
    preserved, and null text stays null. Long texts are not truncated, and texts shorter than a window are unchanged.
    Repeats within a text, or between rows with the same `doc_id`, are kept. A null `doc_id` sorts last. Empty input
    returns no rows.
    """
    input_df = documents.drop(*ADDED_COLUMNS)
    return _remove_passages(
        input_df, ADDED_COLUMNS, window_words, sketch_depth, sketch_width, block_bytes
    )


def strip_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate `text` as `remove_repeated_passages` does, without adding or replacing any other column."""
    return _remove_passages(
        documents, (), window_words, SKETCH_DEPTH, None, block_bytes
    )


def _remove_passages(
    documents: DataFrame,
    added_cols: Sequence[str],
    window_words: int,
    depth: int,
    width: int | None,
    block_bytes: int,
) -> DataFrame:
    if window_words < 1 or depth < 1:
        raise ValueError(
            "a window needs at least one word, and the sketch at least one row"
        )
    input_cols = documents.columns
    # Pack the passthrough columns into a struct under positional aliases to avoid name collisions.
    aliases = [f"_{i}" for i in range(len(input_cols))]
    text_alias = aliases[input_cols.index("text")]
    doc_id_alias = aliases[input_cols.index("doc_id")]
    inputs = documents.toDF(*aliases).select(
        F.col(doc_id_alias).cast("long").alias("doc_id"),
        text_column(text_alias).alias("text"),
        F.struct(*[alias for alias in aliases if alias != text_alias]).alias("others"),
    )

    blocks = DocumentBlocks.deal(inputs, "doc_id", block_bytes)
    finder = _RepeatFinder(window_words, depth, width or blocks.n_bytes)
    estimated = blocks.look_up(
        finder.block_sketch, _merge_sketches, finder.width * finder.depth
    )
    grouped = estimated.look_up(
        finder.block_suspects,
        _seen_in_earlier_document,
        2**64,
        ["steps", "entries", "earlier_here"],
    )
    result = grouped.apply(
        finder.cut_block,
        StructType([inputs.schema["others"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
    restored_cols = [
        "text" if alias == text_alias else f"others.{alias}" for alias in aliases
    ]
    return result.select(*restored_cols, *added_cols).toDF(*input_cols, *added_cols)


@dataclass(frozen=True)
class _RepeatFinder:
    """Implements the per-block passes. Each block's sketch is sparse: sorted non-zero cells and their counters."""

    window_words: int
    depth: int
    width: int

    def block_sketch(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words(block["text"])
        cells, counts = np.unique(
            self._cells(words, words.windows(self.window_words)[1]), return_counts=True
        )
        return cells, np.minimum(counts, _REPEATED_COUNT)

    def block_suspects(
        self, block: pa.Table, counters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return one entry per distinct candidate window: its fingerprint and its minimum `doc_id` in the block.

        The remaining arrays are passed to `cut_block` and describe each occurrence of a candidate: its delta-encoded
        word position, the index of its entry, and whether it occurs in an earlier document in this block.
        """
        block = _sort_block(block.select(["doc_id", "text"]))
        starts, doc_ids, by_window = self._suspects(
            block, Words(block["text"]), counters
        )
        min_doc_ids = by_window.reduce(np.minimum, doc_ids)
        entry_indices = by_window.spread(np.arange(len(min_doc_ids)))
        seen_in_block = (min_doc_ids[entry_indices] < doc_ids).astype(np.uint64)
        return (
            *by_window.keys,
            min_doc_ids,
            np.diff(starts, prepend=0),
            entry_indices,
            seen_in_block,
        )

    def cut_block(
        self,
        block: pa.Table,
        seen_in_other_block: np.ndarray,
        start_deltas: np.ndarray,
        entry_indices: np.ndarray,
        seen_in_block: np.ndarray,
    ) -> pa.Table:
        block = _sort_block(block)
        repeat_starts = np.cumsum(start_deltas, dtype=np.int64)[
            (seen_in_block | seen_in_other_block[entry_indices]) > 0
        ]
        words = WordOffsets(block["text"])
        return pa.table(
            {
                "others": block["others"],
                **_remove_spans(block["text"], words, repeat_starts, self.window_words),
            }
        )

    def _cells(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return the sketch cell index of every window, concatenated in sketch row order."""
        hashes = words.hash_runs(starts, self.window_words)
        return np.concatenate(
            [
                mix64(hashes + row) % self.width * self.depth + row
                for row in range(self.depth)
            ]
        )

    def _suspects(
        self, block: pa.Table, words: Words, counters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, KeyGroups]:
        """Return the start positions, document ids and fingerprint groups of the windows estimated to repeat."""
        rows, starts = words.windows(self.window_words)
        is_saturated = KeyGroups(self._cells(words, starts)).spread(
            counters >= _REPEATED_COUNT
        )
        may_repeat = is_saturated.reshape(self.depth, -1).all(axis=0)
        rows, starts = rows[may_repeat], starts[may_repeat]
        by_window = KeyGroups(
            *(words.hash_runs(starts, self.window_words, seed) for seed in (1, 2))
        )
        return (
            starts,
            block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[rows],
            by_window,
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort the block so word positions match across passes, since row order after a shuffle is nondeterministic."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _merge_sketches(cells: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Merge sketch counters. A block emits each non-zero cell once, so a duplicate cell has reached `_REPEATED_COUNT`."""
    order = stable_argsort(cells)
    merged = counters.copy()
    duplicates = np.flatnonzero(np.diff(cells[order]) == 0)
    merged[order[duplicates]] = merged[order[duplicates + 1]] = _REPEATED_COUNT
    return merged


def _seen_in_earlier_document(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    by_window = KeyGroups(high, low)
    doc_ids = doc_ids.view(np.int64)
    return (by_window.spread(by_window.reduce(np.minimum, doc_ids)) < doc_ids).astype(
        np.uint64
    )


def _remove_spans(
    texts: pa.ChunkedArray,
    words: WordOffsets,
    repeat_starts: np.ndarray,
    window_words: int,
) -> dict:
    """Merge the windows at `repeat_starts` (sorted ascending) into spans and remove those spans from the texts."""
    rows = np.searchsorted(words.bounds, repeat_starts, "right") - 1
    is_boundary = np.ones(len(repeat_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(repeat_starts) > window_words) | (np.diff(rows) > 0)
    rows = rows[is_boundary[:-1]]
    starts = repeat_starts[is_boundary[:-1]]
    stops = repeat_starts[is_boundary[1:]] + window_words
    span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))

    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], words.offsets[rows + 1]
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    offsets = words.offsets - sizes_to_offsets(byte_stops - byte_starts)[span_bounds]
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
    )

    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], stops - starts], ["first_word", "n_words"]
    )
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts.cast(texts.type), None),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_bounds]),
        "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
    }
