"""Deduplication. Both operators use aggregations, so duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_all_duplicates(df: DataFrame) -> DataFrame:
    """Keep only rows that occur exactly once, e.g. [a, a, b] becomes [b]. Nulls compare as equal."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.where(F.col("_copies") == 1).drop("_copies")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by the `order` columns. The remaining columns break ties."""
    tiebreakers = [name for name in df.columns if name not in (*keys, *order)]
    first_rows = df.groupBy(*keys).agg(
        F.min(F.struct(*order, *tiebreakers)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)
