"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds all distinct values of a group in one task's memory. These operators instead count each
distinct value and locate positions with a distributed running total. A quantile p is linearly interpolated at
position p * (n - 1) of the sorted values. Rows with a null key, or a null or NaN value, are excluded.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_group_summary
from marketlens.operators.ranking import with_running_totals

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}
WHISKER_IQR_MULTIPLIER = Decimal("1.5")


def count_values(frame: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the row count `n` for each group and distinct `value`."""
    non_null_df = frame.dropna(subset=[*keys, value])
    return non_null_df.groupBy(*keys, F.col(value).alias("value")).agg(
        F.count("*").alias("n")
    )


def _cumulative_value_counts(
    frame: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return with_running_totals(count_values(frame, keys, value), keys, ["value"], ["n"])


def _quantile(fraction: Column) -> Column:
    """Aggregate cumulative counts into a quantile. Exact for a decimal `fraction` over integer or decimal values."""
    position = fraction * (F.col("n_total") - 1)
    lower = F.min(F.when(F.col("n_running") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_running") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position % 1)


def box_stats(
    frame: DataFrame, keys: Sequence[str], value: str, count: str = "n_values"
) -> DataFrame:
    """Compute box plot statistics per group: count, quartiles, whiskers (within 1.5 * IQR) and outlier count."""
    cumulative_counts = _cumulative_value_counts(frame, keys, value)
    quartiles = cumulative_counts.groupBy(*keys).agg(
        *[_quantile(F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    )
    fence_offset = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        join_group_summary(
            cumulative_counts.select(*keys, "value", "n"), quartiles, keys
        )
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("n")).alias(count),
            *[F.max(name).cast("double").alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, F.col("value")))
            .cast("double")
            .alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value")))
            .cast("double")
            .alias("whisker_high"),
            F.zeroifnull(F.sum(F.when(~is_inlier, F.col("n")))).alias("n_outliers"),
        )
    )


def letter_values(frame: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute nested quantile ranges per group: depth 0 is the median, 1 the quartiles, 2 the eighths, and so on.

    Depth increases as long as each tail still contains about four or more values.
    """
    log2_size = F.length(F.bin("n_total")) - 1
    depths = F.sequence(F.lit(0), F.greatest(log2_size - 3, F.lit(1)))
    tail_fraction = F.pow(0.5, F.col("depth") + 1)
    return (
        _cumulative_value_counts(frame, keys, value)
        .withColumn("depth", F.explode(depths))
        .groupBy(*keys, "depth")
        .agg(
            F.max("n_total").alias("n_values"),
            _quantile(tail_fraction).alias("lower_value"),
            _quantile(1 - tail_fraction).alias("upper_value"),
        )
    )


def approx_quartiles(
    frame: DataFrame, keys: Sequence[str], value: str, rank_error: float = 0.0005
) -> DataFrame:
    """Compute count, min, max and approximate quartiles using a mergeable sketch (one shuffle, no per-group sort).

    Each quartile is an actual value from the group, with a rank error of at most `rank_error` times the group size.
    """
    fractions = [float(fraction) for fraction in QUARTILES.values()]
    stats = frame.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        F.min(value).alias(f"min_{value}"),
        F.percentile_approx(value, fractions, round(1 / rank_error)).alias("quartiles"),
        F.max(value).alias(f"max_{value}"),
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return stats.select(*keys, "n_values", f"min_{value}", *quartiles, f"max_{value}")
