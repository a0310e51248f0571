"""Reports on customer location and retention. Customers are identified by `customer_unique_id`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import month_label
from marketlens.functions.numbers import count_text, rounded_percent
from marketlens.operators.ranking import (
    group_total,
    sort_into_single_partition,
    with_row_number,
)
from marketlens.plans.facts import (
    PURCHASED_AT,
    Facts,
    purchase_year,
    revenue_k,
    aggregate_sales,
)

LARGEST_CITIES = ("sao paulo", "rio de janeiro", "belo horizonte")


def city_revenue_by_year(
    facts: Facts, cities: Sequence[str] = LARGEST_CITIES, first_year: int = 2017
) -> DataFrame:
    """Return yearly order counts and revenue (in thousands) for `cities`, matched by exact name."""
    recent_orders = facts.sold_orders.where(
        F.col(PURCHASED_AT) >= F.lit(f"{first_year}-01-01").cast("timestamp_ntz")
    )
    city_orders = facts.with_customer(recent_orders, "customer_city").where(
        F.col("customer_city").isin(*cities)
    )
    yearly_sales = sort_into_single_partition(
        aggregate_sales(city_orders, purchase_year(), "customer_city"),
        "purchase_year",
        "customer_city",
    )
    return yearly_sales.select(
        "purchase_year", "customer_city", "n_orders", revenue_k()
    )


def state_sales(facts: Facts) -> DataFrame:
    """Return the order count, revenue and order size per state."""
    orders_with_state = facts.with_customer(facts.sold_orders, "customer_state").dropna(
        subset="customer_state"
    )
    return aggregate_sales(orders_with_state, "customer_state")


def purchase_sequence(facts: Facts) -> DataFrame:
    """Return each sold order with its value and its chronological sequence number for that customer."""
    orders = facts.with_customer(facts.sold_orders, "customer_unique_id").drop(
        "customer_id"
    )
    return with_row_number(
        orders, ["customer_unique_id"], [PURCHASED_AT, "order_id"], "purchase_no"
    ).select(
        "order_id",
        "customer_unique_id",
        purchase_year(),
        month_label(PURCHASED_AT).alias("purchase_mmyyyy"),
        F.col("revenue").alias("order_value"),
        "purchase_no",
    )


def churn_distribution(facts: Facts, n_rows: int = 5) -> DataFrame:
    """Count customers by order count, for the `n_rows` lowest order counts. Percentages are of all customers."""
    orders_per_customer = (
        facts.with_customer(facts.sold_orders, "customer_unique_id")
        .groupBy("customer_unique_id")
        .agg(F.count("*").alias("order_count"))
    )
    n_customers = F.col("n_customers")
    return (
        orders_per_customer.groupBy("order_count")
        .agg(F.count("*").alias("n_customers"))
        .withColumn(
            "pct",
            rounded_percent(n_customers, group_total(n_customers)).cast("decimal(5,2)"),
        )
        .withColumn("customers_text", count_text(n_customers))
        .orderBy("order_count")
        .limit(n_rows)
    )
