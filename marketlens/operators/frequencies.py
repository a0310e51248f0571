"""Value frequencies: top-k values, contingency tables and a heavy-hitters sketch for high-cardinality columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import percent, ratio
from marketlens.operators.columns import melt, quoted_col
from marketlens.operators.joins import join_group_summary
from marketlens.operators.ranking import group_total, top_k, top_k_per_group
from marketlens.runtime import materialize

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
SKETCH_MERGE_PARTITIONS = 256


def top_values(melted_df: DataFrame, top: int = 10, drop_rarest: int = 0) -> DataFrame:
    """Return each feature's most frequent non-null values, given (`feature`, `value`) rows from `melt`.

    At most `top` values are returned, always excluding the feature's `drop_rarest` least frequent ones. `pct_of_all`
    is relative to all of the feature's rows, including nulls (for bar charts). `pct_of_kept` is relative to the
    returned values only (for donut charts).
    """
    n_rows = F.col("n_rows")
    counts = melted_df.groupBy("feature", "value").agg(F.count("*").alias("n_rows"))
    totals = counts.groupBy("feature").agg(
        F.sum(n_rows).alias("n_all"), F.count("value").alias("n_values")
    )
    return (
        top_k_per_group(
            counts, ["feature"], [F.isnull("value"), n_rows.desc(), "value"], top
        )
        .join(totals, "feature")
        .where(F.col("rank_no") <= F.col("n_values") - drop_rarest)
        .select(
            "feature",
            "value",
            "rank_no",
            n_rows,
            percent(n_rows, F.col("n_all")).alias("pct_of_all"),
            percent(n_rows, group_total(n_rows, "feature")).alias("pct_of_kept"),
        )
    )


def top_values_by_hue(df: DataFrame, value: str, hue: str, top: int = 10) -> DataFrame:
    """Return the `top` most frequent non-null values of column `value`, broken down by non-null `hue`.

    Values are ranked by total row count regardless of hue, with ties broken by ascending value. `pct_of_all` is
    relative to all rows, including nulls.
    """
    grouped = df.groupBy(quoted_col(value).alias("value"), quoted_col(hue).alias("hue"))
    counts = materialize(grouped.agg(F.count("*").alias("n_rows")))
    totals = (
        counts.dropna(subset="value")
        .groupBy("value")
        .agg(F.sum("n_rows").alias("value_rows"))
    )
    top_counts = counts.dropna().join(
        F.broadcast(top_k(totals, [F.desc("value_rows"), "value"], top)), "value"
    )
    pct_of_all = percent(F.col("n_rows"), F.col("n_all")).alias("pct_of_all")
    with_total = join_group_summary(
        top_counts, counts.agg(F.sum("n_rows").alias("n_all"))
    )
    return with_total.select(
        "value", "hue", "rank_no", "value_rows", "n_rows", pct_of_all
    )


def crosstab_shares(
    df: DataFrame, features: Sequence[str], by: str, count: str = "n_rows"
) -> DataFrame:
    """Cross-tabulate each feature against `by`, with shares that sum to 1 for each feature value."""
    melted_df = melt(df, features, "string", keep=[by]).dropna()
    counts = melted_df.groupBy("feature", "value", by).agg(F.count("*").alias(count))
    return counts.withColumn(
        "share", ratio(F.col(count), group_total(count, "feature", "value"))
    )


def approx_frequent_values(df: DataFrame, value: str, min_share: float) -> DataFrame:
    """Find values that occur in at least `min_share` of the non-null rows, in a single pass with bounded memory.

    The error in `approx_count` is at most `min_share / 4 * n_total`, so there are no false negatives and no value
    with a share below `min_share / 2` is returned.
    """
    max_error = min_share / 4
    threshold = min_share - max_error
    # The sketch's error is at most 3.5 / sketch_size of the total count.
    sketch_size = math.ceil(3.5 / max_error)
    max_results = math.ceil(1 / (threshold - max_error))
    return (
        df.select(F.col(value).alias("item"))
        .where(F.isnotnull("item"))
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {sketch_size}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Without a grouping key, an empty task would emit a sketch with no item type, which Spark cannot serialise.
        .groupBy(F.lit("everything"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_results}))", "n_total")
        .toDF(value, "approx_count", "n_total")
        .where(F.col("approx_count") >= threshold * F.col("n_total"))
    )
