"""Hashing and grouping of NumPy arrays within a task."""

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of unsigned keys.

    `sort` is several times faster than `argsort`, so each key's high bits are packed with its index and sorted by
    value. The final exact sort then runs on nearly sorted data, and is skipped if no key bits were dropped.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys >> dropped_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


class KeyGroups:
    """Sort-based group-by on a uint64 key and an optional second key. `keys` holds the group keys in sorted order."""

    def __init__(self, key: np.ndarray, second_key: np.ndarray | None = None):
        self._order = stable_argsort(key)
        key_columns = [key[self._order]]
        if second_key is not None:
            secondary = second_key[self._order]
            if np.any(
                (key_columns[0][1:] == key_columns[0][:-1])
                & (secondary[1:] < secondary[:-1])
            ):
                self._order = np.lexsort((second_key, key))
                secondary = second_key[self._order]
            key_columns.append(secondary)
        self._starts = find_run_starts(*key_columns)
        self.keys = [column[self._starts] for column in key_columns]
        self.sizes = np.diff(self._starts, append=len(key))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row values into one value per group."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map per-group values back to the rows, in the original row order."""
        row_values = np.empty(len(self._order), values.dtype)
        row_values[self._order] = np.repeat(values, self.sizes)
        return row_values
