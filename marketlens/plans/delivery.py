"""Delivery time, on-time performance and seller late handover reports.

Most reports use clean lines: the deduplicated order lines (see `Facts.single_lines`) of delivered orders that
have both a carrier handover date and a customer delivery date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import working_days
from marketlens.functions.delivery import (
    delivery_days,
    delivery_status,
    handover_slack_days,
    handover_status,
    lateness_band,
    delivery_slack_days,
)
from marketlens.functions.numbers import percent
from marketlens.operators.distributions import histogram
from marketlens.operators.joins import lookup_join
from marketlens.operators.quantiles import box_stats
from marketlens.operators.ranking import group_total, sort_into_single_partition, top_k
from marketlens.plans.categories import top_categories
from marketlens.plans.facts import PURCHASED_AT, Facts
from marketlens.runtime import materialize


def _filter_with_delivery_dates(orders: DataFrame) -> DataFrame:
    return orders.where(
        F.isnotnull("order_delivered_carrier_date")
        & F.isnotnull("order_delivered_customer_date")
    )


def _order_shares(orders: DataFrame, group_col: Column) -> DataFrame:
    counts = orders.groupBy(group_col).agg(F.count("*").alias("n_orders"))
    return counts.withColumn("pct", percent(F.col("n_orders"), group_total("n_orders")))


def lines_with_review_score(facts: Facts) -> DataFrame:
    """Return delivered lines with delivery time, delivery and handover slack, and the order's mean `review_score`."""
    orders = facts.delivered_orders.join(facts.order_scores, "order_id", "left")
    return lookup_join(
        facts.tables.order_items, orders, "order_id", "inner"
    ).withColumns(
        {
            "delivered_days": delivery_days(),
            "slack_days": delivery_slack_days(),
            "handover_slack_days": handover_slack_days(),
        }
    )


def delivery_lines(facts: Facts) -> DataFrame:
    """Return delivered order lines with their delivery time, slack, lateness labels and review score."""
    return lines_with_review_score(facts).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "delivered_days",
        "slack_days",
        "handover_slack_days",
        delivery_status(F.col("slack_days")).alias("delivery_status"),
        handover_status(F.col("handover_slack_days")).alias("handover_status"),
        lateness_band(F.col("slack_days")).alias("band"),
        "review_score",
    )


def delivery_clean(facts: Facts) -> DataFrame:
    """Return the clean lines with their carrier handover, delivery and estimated delivery dates."""
    order_dates = _filter_with_delivery_dates(facts.delivered_orders).select(
        "order_id",
        F.to_date("order_delivered_carrier_date").alias("carrier_day"),
        F.to_date("order_delivered_customer_date").alias("delivered_day"),
        F.to_date("order_estimated_delivery_date").alias("estimated_day"),
    )
    return lookup_join(facts.single_lines, order_dates, "order_id", "inner")


def delivery_working_days(facts: Facts) -> DataFrame:
    """Return each order's delivery time and slack in working days, regardless of order status."""
    return facts.tables.market_orders.select(
        "order_id",
        working_days(PURCHASED_AT, "order_delivered_customer_date").alias(
            "working_days_to_deliver"
        ),
        working_days(
            "order_delivered_customer_date", "order_estimated_delivery_date"
        ).alias("working_days_slack"),
    )


def delivery_days_histogram(facts: Facts, width: int = 5) -> DataFrame:
    """Return a histogram of delivery time in days for orders with exactly one clean line."""
    durations = (
        _filter_with_delivery_dates(facts.shipments)
        .where(F.col("n_lines") == 1)
        .select(delivery_days().alias("days"))
    )
    bins = sort_into_single_partition(
        histogram(durations, [], "days", width, count="n_orders"), "bin_no"
    )
    return bins.select(
        F.col("bin_no").cast("int"), F.col("bin_start").cast("int"), "n_orders"
    )


def delivery_days_by_category(
    facts: Facts, categories: Sequence[str] | int = 5
) -> DataFrame:
    """Return box plot statistics of delivery days per category, for orders with exactly one clean line in it.

    `categories` is either a sequence of category names or the number of top categories by revenue to include.
    """
    lines = facts.with_category(facts.single_lines)
    if isinstance(categories, int):
        lines = lines.join(
            F.broadcast(top_categories(facts, categories)), "category", "left_semi"
        )
    else:
        lines = lines.where(F.col("category").isin(*categories))
    orders = _filter_with_delivery_dates(facts.shipments_of(lines, "category")).where(
        F.col("n_lines") == 1
    )
    return box_stats(
        orders.withColumn("days", delivery_days()),
        ["category"],
        "days",
        count="n_orders",
    )


def punctuality_counts(facts: Facts) -> DataFrame:
    """Return one row of late and on-time order counts for `facts.shipments`.

    Orders with missing dates are included, and count as on time if their slack is null.
    """
    late_count = F.count_if(delivery_slack_days() < 0)
    return facts.shipments.agg(
        late_count.alias("late_orders"),
        (F.count("*") - late_count).alias("on_time_orders"),
    )


def on_time_share(facts: Facts) -> DataFrame:
    """Return the count and percentage of on-time and late orders."""
    return _order_shares(
        _filter_with_delivery_dates(facts.shipments),
        delivery_status(delivery_slack_days()).alias("delivery_status"),
    )


def late_band_share(facts: Facts) -> DataFrame:
    """Return the count and percentage of late orders per lateness band."""
    return _order_shares(
        _filter_with_delivery_dates(facts.shipments).where(delivery_slack_days() < 0),
        lateness_band(delivery_slack_days()).alias("band"),
    )


def late_handover_split(facts: Facts) -> DataFrame:
    """Break down late orders by whether any of their lines was handed to the carrier late."""
    status = handover_status(handover_slack_days("shipping_limit_day")).alias(
        "handover_status"
    )
    return _order_shares(
        _filter_with_delivery_dates(facts.shipments).where(delivery_slack_days() < 0),
        status,
    )


def score_by_punctuality(facts: Facts) -> DataFrame:
    """Return the mean review score of on-time and late orders, weighting each order equally."""
    return (
        _filter_with_delivery_dates(facts.shipments)
        .join(facts.order_scores.where(F.col("n_scores") > 0), "order_id")
        .groupBy(delivery_status(delivery_slack_days()).alias("delivery_status"))
        .agg(F.count("*").alias("n_orders"), F.avg("review_score").alias("mean_score"))
    )


def seller_late_rate(facts: Facts) -> DataFrame:
    """Return the order count, late order count and late rate per seller.

    An order counts as late if any of the seller's own lines was handed to the carrier late.
    """
    return (
        _filter_with_delivery_dates(facts.shipments_of(facts.single_lines, "seller_id"))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if(handover_slack_days("shipping_limit_day") < 0).alias("n_late"),
        )
        .withColumn("late_pct", percent(F.col("n_late"), F.col("n_orders")))
    )


def worst_sellers(facts: Facts, n: int = 10) -> DataFrame:
    """Return the top `n` sellers by late rate, among those with at least the mean order count."""
    sellers = materialize(seller_late_rate(facts))
    high_volume_sellers = sellers.where(
        F.col("n_orders") >= sellers.agg(F.avg("n_orders")).scalar()
    )
    ranked = top_k(high_volume_sellers, [F.desc("late_pct"), "seller_id"], n)
    return ranked.select("seller_id", "rank_no", "n_orders", "n_late", "late_pct")
