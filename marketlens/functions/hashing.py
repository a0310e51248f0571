"""Deterministic pseudo-random values derived from a seed and row values, unaffected by row order or task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """Return a seeded 64-bit hash of `cols`."""
    return F.xxhash64(F.lit(seed), *cols)


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """Return a value uniformly distributed over the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, *cols), 12) + 0.5) / float(2**52)
