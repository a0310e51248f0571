"""Top-k rankings, row numbers, running totals and group totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.hashing import seeded_uniform
from marketlens.runtime import materialize

SortOrder = Sequence[Column | str]

# Slices are hash-partitioned, so each partition needs several of them for the load to be balanced.
SLICES_PER_PARTITION = 16


def top_k(df: DataFrame, order: SortOrder, k: int, rank: str = "rank_no") -> DataFrame:
    """Return the first `k` rows by `order`, ranked from 1. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank) <= k)


def sort_into_single_partition(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a report into one partition, and so one output file. Use only if its size does not grow with the input."""
    return report.repartition(1).sortWithinPartitions(*order)


def group_total(amount: Column | str, *keys: str) -> Column:
    """Return the window sum of `amount` partitioned by `keys`. Intended for already aggregated report rows."""
    return F.sum(amount).over(Window.partitionBy(*keys))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Add `<amount>_running`, the inclusive cumulative sum within each group, and `<amount>_total`, the group sum.

    A plain window would sort an entire group in one task. Instead, the data is range-partitioned into evenly sized
    slices that are summed independently, and groups that span slices are offset by the sums of their other slices.
    """
    # Range boundaries are sampled, so materialize the slices to ensure both consumers see the same partitioning.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned_df = sliced_df.repartitionById(
        max(1, sliced_df.rdd.getNumPartitions()), "_slice"
    )
    # The offsets are safe to broadcast: there are at most two rows per slice.
    return _accumulate_slices(
        partitioned_df,
        F.broadcast(_compute_slice_offsets(sliced_df, keys, amounts)),
        keys,
        order,
        amounts,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add consecutive row numbers from 1 within each group. Scales to arbitrarily large groups."""
    numbered_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), keys, order, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_running", name).drop(
        "_row", "_row_total"
    )


def with_shuffled_running_total(
    df: DataFrame,
    id_columns: Sequence[str],
    amount: Column,
    name: str,
    seed: int,
    stratum: Column | None = None,
) -> DataFrame:
    """Add a global running total of `amount`, in a pseudorandom order determined by `id_columns` and `seed`.

    If given, `stratum` must evaluate to small integers, and rows are ordered by it first. Hashing yields balanced
    slices without sampling, so unlike `with_running_totals` this does not materialize anything.
    """
    n_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_id = F.floor(F.col("_place") * n_slices)
    if stratum is not None:
        slice_id += stratum * n_slices
    hashed_df = df.withColumns(
        {"_place": seeded_uniform(seed, *id_columns), "_amount": amount}
    )
    sliced_df = hashed_df.withColumn("_slice", slice_id)
    totals_df = _accumulate_slices(
        sliced_df,
        _compute_slice_offsets(sliced_df, [], ["_amount"]),
        [],
        ["_place", *id_columns],
        ["_amount"],
    )
    return totals_df.withColumnRenamed("_amount_running", name).drop(
        "_place", "_amount", "_amount_total"
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Compute per-slice offsets and group totals for groups that span slices. A slice has at most two such groups."""
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.groupBy("_slice", *keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *[F.col(name).alias(f"_split{name}") for name in ("_slice", *keys)],
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"_total_{name}")
                for name in amounts
            ],
            F.count("*").over(group_window).alias("_n_slices"),
        )
        .where(F.col("_n_slices") > 1)
    )


def _accumulate_slices(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amounts: Sequence[str],
) -> DataFrame:
    partition_keys = ["_slice", *keys]
    slice_window = Window.partitionBy(*partition_keys)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    slice_sums, group_sums = {}, {}
    for name in amounts:
        running_col = f"{name}_running"
        total_col = f"{name}_total"
        slice_sums[running_col] = F.sum(name).over(running_window)
        slice_sums[total_col] = F.sum(name).over(slice_window)
        group_sums[running_col] = F.col(running_col) + F.zeroifnull(f"_before_{name}")
        group_sums[total_col] = F.coalesce(f"_total_{name}", total_col)
    key_conditions = [F.col(name).eqNullSafe(F.col(f"_split{name}")) for name in keys]
    return (
        sliced_df.withColumns(slice_sums)
        .join(
            offsets_df,
            [F.col("_slice") == F.col("_split_slice"), *key_conditions],
            "left",
        )
        .withColumns(group_sums)
        .drop("_slice", *offsets_df.columns)
    )
