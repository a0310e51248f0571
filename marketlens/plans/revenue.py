"""Sales and revenue reports by day, month and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import (
    month_label,
    purchase_calendar_columns,
    weekend_label,
)
from marketlens.functions.numbers import money_sum, percent, rounded_percent
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import group_total, sort_into_single_partition
from marketlens.plans.facts import (
    PURCHASED_AT,
    Facts,
    purchase_date,
    revenue_k,
    aggregate_sales,
)

PEAK_MONTH = "2017-11"

SALES_LINE_COLUMNS = (
    "order_id",
    "product_id",
    "seller_id",
    "price",
    "order_status",
    "purchase_date",
    "purchase_year",
    "purchase_month",
    "purchase_mmyyyy",
    "purchase_day",
    "purchase_time",
    "weekday",
    "category",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_delivered_carrier_date",
    "shipping_limit_date",
)


def sales_lines(facts: Facts) -> DataFrame:
    """Return delivered order lines enriched with order, calendar, category and customer columns.

    Lines without a matching category or customer are kept, with nulls in those columns.
    """
    orders = facts.with_customer(
        facts.delivered_orders,
        "customer_unique_id",
        "customer_state",
        "customer_city",
        how="left",
    )
    lines = lookup_join(
        facts.with_category(facts.tables.order_items, "left"),
        orders,
        "order_id",
        "inner",
    )
    calendar_cols = {
        **purchase_calendar_columns(),
        "weekday": weekend_label(PURCHASED_AT),
    }
    return lines.withColumns(calendar_cols).select(*SALES_LINE_COLUMNS)


def status_share_by_year(facts: Facts) -> DataFrame:
    """Return the percentage of each year's orders in each status, with 0 for missing year and status pairs."""
    counts = (
        facts.tables.market_orders.dropna(subset="order_status")
        .groupBy(F.year(PURCHASED_AT).alias("year"), "order_status")
        .count()
    )
    n_orders = F.sum(
        F.when(F.col("year") == F.col("purchase_year"), F.col("count")).otherwise(0)
    )
    pct = rounded_percent(F.col("n_orders"), group_total("n_orders", "purchase_year"))
    shares = (
        counts.withColumn("years", F.collect_set("year").over(Window.partitionBy()))
        .withColumn("purchase_year", F.explode("years"))
        .groupBy("purchase_year", "order_status")
        .agg(n_orders.alias("n_orders"))
        .withColumn("pct", pct.cast("decimal(5,2)"))
    )
    return sort_into_single_partition(shares, "purchase_year", "order_status")


def monthly_revenue(facts: Facts) -> DataFrame:
    """Return the order count and revenue in thousands for each month with sales, in chronological order."""
    monthly_sales = aggregate_sales(
        facts.sold_orders, F.trunc(F.to_date(PURCHASED_AT), "month").alias("month")
    )
    return sort_into_single_partition(monthly_sales, "month").select(
        F.year("month").alias("purchase_year"),
        F.month("month").alias("purchase_month"),
        month_label("month").alias("month_label"),
        "n_orders",
        revenue_k(),
    )


def revenue_growth(
    facts: Facts, base_year: int = 2017, year: int = 2018, last_month: int = 8
) -> DataFrame:
    """Return one row with January to `last_month` revenue for `base_year` and `year`, and the percentage growth."""

    def sum_revenue(target_year: int) -> Column:
        return money_sum(F.when(F.year(PURCHASED_AT) == target_year, F.col("revenue")))

    base_revenue = F.col("base_revenue")
    total_revenue = F.col("total_revenue")
    return (
        facts.sold_orders.where(
            _purchased_in_months(f"{base_year}-01", last_month)
            | _purchased_in_months(f"{year}-01", last_month)
        )
        .agg(
            sum_revenue(base_year).alias("base_revenue"),
            sum_revenue(year).alias("total_revenue"),
        )
        .withColumn("growth_pct", percent(total_revenue - base_revenue, base_revenue))
    )


def _purchased_in_months(first_month: str, n_months: int = 1) -> Column:
    """Match purchases in the `n_months` starting at `first_month`, using a range to allow predicate pushdown."""
    first_day = F.to_date(F.lit(first_month), "yyyy-MM")
    start = first_day.cast("timestamp_ntz")
    end = F.add_months(first_day, n_months).cast("timestamp_ntz")
    return (F.col(PURCHASED_AT) >= start) & (F.col(PURCHASED_AT) < end)


def _daily_sales_for_month(facts: Facts, month: str) -> DataFrame:
    return aggregate_sales(
        facts.sold_orders.where(_purchased_in_months(month)), purchase_date()
    )


def daily_revenue_in_month(facts: Facts, month: str = PEAK_MONTH) -> DataFrame:
    """Return the order count and revenue in thousands for each day with sales in `month` (e.g. '2017-11')."""
    daily_sales = _daily_sales_for_month(facts, month).select(
        "purchase_date", "n_orders", revenue_k()
    )
    return sort_into_single_partition(daily_sales, "purchase_date")


def peak_revenue_day(facts: Facts, month: str = PEAK_MONTH) -> DataFrame:
    """Return one row with the highest-revenue day in `month` and its revenue, breaking ties by earliest date."""
    return _daily_sales_for_month(facts, month).agg(
        F.min_by("purchase_date", F.struct(-F.col("revenue"), "purchase_date")).alias(
            "record_date"
        ),
        F.max("revenue").alias("record_revenue"),
    )
