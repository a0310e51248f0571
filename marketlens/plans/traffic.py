"""Order distribution by day and time of day. Days and periods without sales are treated as missing, not as 0."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import (
    DAY_NAMES,
    DAY_PERIODS,
    day_name,
    day_period,
    weekend_label,
)
from marketlens.functions.lookup import map_values
from marketlens.functions.numbers import round_float_noise
from marketlens.operators.columns import melt
from marketlens.operators.distributions import histogram
from marketlens.operators.quantiles import box_stats
from marketlens.operators.ranking import sort_into_single_partition
from marketlens.plans.facts import PURCHASED_AT, Facts, purchase_date, aggregate_sales
from marketlens.runtime import create_local_df


def daily_order_size(facts: Facts) -> DataFrame:
    """Return the order count, revenue and revenue per order for each day."""
    return sort_into_single_partition(
        aggregate_sales(facts.sold_orders, purchase_date()), "purchase_date"
    ).select(
        "purchase_date",
        weekend_label("purchase_date").alias("weekday"),
        "n_orders",
        "revenue",
        "order_size",
    )


def daily_order_histograms(
    facts: Facts, orders_width: float = 50, size_width: float = 20
) -> DataFrame:
    """Return separate histograms of daily order count and daily order size."""
    bin_widths = {"orders": orders_width, "order_size": size_width}
    daily_df = daily_order_size(facts).withColumnRenamed("n_orders", "orders")
    melted_df = melt(daily_df, list(bin_widths), "double").withColumnRenamed(
        "feature", "metric"
    )
    bins_df = histogram(
        melted_df,
        ["metric"],
        "value",
        map_values(F.col("metric"), bin_widths),
        count="n_days",
    )
    return sort_into_single_partition(bins_df, "metric", "bin_no")


def workday_vs_weekend(facts: Facts) -> DataFrame:
    """Return the mean daily order count and order size for workdays and weekends, weighting each day equally."""
    return (
        daily_order_size(facts)
        .groupBy("weekday")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("n_orders").alias("mean_orders"),
            F.avg("order_size").alias("mean_order_size"),
        )
    )


def _sales_by_day_period(facts: Facts) -> DataFrame:
    return aggregate_sales(
        facts.sold_orders,
        purchase_date(),
        day_period(F.hour(PURCHASED_AT)).alias("purchase_time"),
    )


def traffic_heatmap(facts: Facts) -> DataFrame:
    """Return the mean order count and order size, truncated to integers, for all 28 (period, day of week) pairs."""
    means_df = (
        _sales_by_day_period(facts)
        .groupBy("purchase_time", day_name("purchase_date").alias("purchase_day"))
        .agg(
            F.avg("n_orders").cast("bigint").alias("mean_orders"),
            round_float_noise(F.avg("order_size"))
            .cast("bigint")
            .alias("mean_order_size"),
        )
    )
    grid_rows = [
        (*cell, position)
        for position, cell in enumerate(product(DAY_PERIODS, DAY_NAMES), start=1)
    ]
    grid_df = create_local_df(
        facts.tables.spark,
        grid_rows,
        "purchase_time string, purchase_day string, position int",
    )
    return sort_into_single_partition(
        grid_df.join(means_df, ["purchase_time", "purchase_day"], "left"), "position"
    )


def period_order_spread(facts: Facts) -> DataFrame:
    """Return box-plot statistics of the daily order count for each period of the day."""
    return box_stats(
        _sales_by_day_period(facts), ["purchase_time"], "n_orders", count="n_days"
    )
