"""Joins that handle skewed keys on the left side."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `fact_df` to `lookup_df` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A lookup that was just grouped
    or joined on the same key would reuse its partitioning, and one task would receive every row of the hot key.
    Wrapping the join key in a no-op expression forces a separate shuffle of the lookup. Spark can still broadcast
    the lookup if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return fact_df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of `summary` to `df`. `summary` must have one row per group, or a single row without `keys`."""
    if keys:
        return lookup_join(df, summary, keys, "inner")
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
