"""Pairwise Pearson correlations, each computed over the rows where both columns are finite."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.columns import quoted_col
from marketlens.operators.joins import join_group_summary
from marketlens.operators.ranking import top_k_per_group
from marketlens.runtime import materialize, create_local_df

DIRECTIONS = ("positive", "negative")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], involving: str | None = None
) -> DataFrame:
    """Compute one (`feature_a`, `feature_b`, `correlation`) row per ordered pair of `columns` in a single pass.

    The correlation is null if the pair has no complete rows or either column is constant over them.
    If `involving` is set, only pairs that include that column are returned.
    """
    all_pairs = combinations_with_replacement(range(len(columns)), 2)
    pairs = [
        (a, b) for a, b in all_pairs if involving in (None, columns[a], columns[b])
    ]
    numeric_df = df.select(
        *[
            quoted_col(name).cast("double").alias(f"_{index}")
            for index, name in enumerate(columns)
        ]
    )
    correlations = _merge_partial_moments(
        materialize(_compute_partial_moments(numeric_df, pairs))
    )
    cells = {
        (pair_no, columns[i], columns[j])
        for pair_no, (a, b) in enumerate(pairs)
        for i, j in ((a, b), (b, a))
    }
    pair_names = create_local_df(
        df.sparkSession,
        sorted(cells),
        "pair_no int, feature_a string, feature_b string",
    )
    return pair_names.join(correlations, "pair_no", "left").drop("pair_no")


def _merge_partial_moments(partials: DataFrame) -> DataFrame:
    """Merge partial moments about each pair's global means, avoiding the cancellation error of raw sums of squares."""
    n = F.col("n")
    global_means = [
        (F.sum(n * F.col(f"mean_{side}")) / F.sum(n)).alias(f"overall_{side}")
        for side in "ab"
    ]
    delta = {side: F.col(f"mean_{side}") - F.col(f"overall_{side}") for side in "ab"}
    aa, bb, ab = (
        F.sum(F.col(left + right) + n * delta[left] * delta[right])
        for left, right in ("aa", "bb", "ab")
    )
    both_non_constant = (F.min("least_a") < F.max("most_a")) & (
        F.min("least_b") < F.max("most_b")
    )
    return (
        join_group_summary(
            partials, partials.groupBy("pair_no").agg(*global_means), ["pair_no"]
        )
        .groupBy("pair_no")
        .agg(
            F.when(both_non_constant, F.try_divide(ab, F.sqrt(aa * bb))).alias(
                "correlation"
            )
        )
    )


def _compute_partial_moments(
    numeric_df: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the count, means, min/max and sums of centred products for each Arrow batch and column pair."""
    stat_names = [
        "n",
        "mean_a",
        "mean_b",
        "least_a",
        "most_a",
        "least_b",
        "most_b",
        "aa",
        "bb",
        "ab",
    ]

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            finite_masks = [np.isfinite(column) for column in values]
            pair_nos, rows = [], []
            for pair_no, (i, j) in enumerate(pairs):
                both_finite = finite_masks[i] & finite_masks[j]
                a = values[i][both_finite]
                b = values[j][both_finite]
                if a.size:
                    mean_a, mean_b = a.mean(), b.mean()
                    da, db = a - mean_a, b - mean_b
                    products = (da * da).sum(), (db * db).sum(), (da * db).sum()
                    pair_nos.append(pair_no)
                    rows.append(
                        (
                            a.size,
                            mean_a,
                            mean_b,
                            a.min(),
                            a.max(),
                            b.min(),
                            b.max(),
                            *products,
                        )
                    )
            if rows:
                yield pa.record_batch(
                    [pa.array(pair_nos, pa.int32()), *np.array(rows).T],
                    ["pair_no", *stat_names],
                )

    return numeric_df.mapInArrow(
        summarise_batches,
        ", ".join(["pair_no int", *[f"{name} double" for name in stat_names]]),
    )


def top_correlations(
    df: DataFrame, label: str, features: Sequence[str], n: int = 10
) -> DataFrame:
    """Return a correlation matrix per `direction` for `label` and its `n` highest- or lowest-correlated features."""
    directions = F.explode(F.lit(list(DIRECTIONS)))
    matrix = materialize(correlation_matrix(df, [label, *features])).withColumn(
        "direction", directions
    )
    correlation = F.col("correlation")
    is_label = F.col("feature_b") == label
    candidates = matrix.where(
        (F.col("feature_a") == label) & (is_label | correlation.isNotNull())
    )
    strength = F.when(F.col("direction") == DIRECTIONS[0], correlation).otherwise(
        -correlation
    )
    top_features = (
        top_k_per_group(
            candidates,
            ["direction"],
            [is_label.desc(), strength.desc(), "feature_b"],
            n + 1,
        )
        .groupBy("direction")
        .agg(F.collect_set("feature_b").alias("picked"))
    )
    return (
        matrix.join(top_features, "direction")
        .where(
            F.array_contains("picked", F.col("feature_a"))
            & F.array_contains("picked", F.col("feature_b"))
        )
        .select("direction", "feature_a", "feature_b", "correlation")
    )
