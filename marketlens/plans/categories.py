"""Product category reports. Order lines without an English category are excluded, and ties are broken by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from marketlens.operators.ranking import (
    SortOrder,
    group_total,
    sort_into_single_partition,
    top_k,
    top_k_per_group,
)
from marketlens.plans.facts import Facts, purchase_year, revenue_k, aggregate_sales

# 2**14 registers give the HyperLogLog sketches a standard error of about 0.8%.
SKETCH_PRECISION = 14


def _revenue_sort_order() -> SortOrder:
    return [F.desc("revenue"), "category"]


def top_categories(facts: Facts, n: int = 20) -> DataFrame:
    """Return the top `n` categories by revenue. An order that spans several categories is counted in each."""
    ranked = top_k(
        aggregate_sales(facts.sold_categories, "category"), _revenue_sort_order(), n
    )
    return ranked.select("category", "rank_no", revenue_k(), "n_orders", "order_size")


def top_categories_by_year(facts: Facts, n: int = 5, n_years: int = 2) -> DataFrame:
    """Return the top `n` categories by revenue for each of the latest `n_years` years with sales."""
    yearly_sales = aggregate_sales(facts.sold_categories, purchase_year(), "category")
    ranked = (
        top_k_per_group(yearly_sales, ["purchase_year"], _revenue_sort_order(), n)
        .withColumn(
            "recency", F.dense_rank().over(Window.orderBy(F.desc("purchase_year")))
        )
        .where(F.col("recency") <= n_years)
        .select("purchase_year", "category", "rank_no", "revenue")
    )
    return sort_into_single_partition(ranked, "purchase_year", "rank_no")


def top_states_categories(
    facts: Facts, n_states: int = 3, n_categories: int = 5
) -> DataFrame:
    """Return the top categories of the top states, ranking states by the revenue of their top categories only."""
    state_category_sales = (
        facts.with_customer(facts.sold_categories, "customer_state")
        .dropna(subset="customer_state")
        .groupBy("customer_state", "category")
        .agg(money_sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines"))
    )
    state_rank = F.dense_rank().over(
        Window.orderBy(F.desc("state_revenue"), "customer_state")
    )
    ranked = (
        top_k_per_group(
            state_category_sales,
            ["customer_state"],
            _revenue_sort_order(),
            n_categories,
        )
        .withColumn(
            "state_revenue",
            group_total("revenue", "customer_state").cast(MONEY_TOTAL_TYPE),
        )
        .withColumn("state_rank", state_rank)
        .where(F.col("state_rank") <= n_states)
    )
    return sort_into_single_partition(ranked, "state_rank", "rank_no").drop(
        "rank_no", "state_rank"
    )


def category_worst_score(facts: Facts, n: int = 20) -> DataFrame:
    """Return the top `n` categories by distinct customers, each with its lowest per-order mean review score."""
    scored_sales = facts.sold_categories.join(facts.order_scores, "order_id", "left")
    category_stats = (
        facts.with_customer(scored_sales, "customer_unique_id", how="left")
        .groupBy("category")
        .agg(
            F.min("review_score").alias("min_score"),
            F.count_distinct("customer_unique_id").alias("n_customers"),
        )
    )
    ranked = top_k(category_stats, [F.desc("n_customers"), "category"], n)
    return ranked.select("category", "rank_no", "min_score", "n_customers")


def category_review_coverage(facts: Facts, min_reviews: int = 1000) -> DataFrame:
    """Count reviews per category, once per item in the reviewed order. Flag counts above `min_reviews` as `selected`.

    Review-item pairs are counted by multiplying per-order counts, which avoids a many-to-many join.
    """
    item_counts = (
        facts.with_category(facts.tables.order_items)
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("n"))
    )
    review_counts = facts.tables.order_reviews.groupBy("order_id").agg(
        F.count("*").alias("n_reviews"), F.count("review_score").alias("n_scores")
    )
    product_counts = facts.product_categories.groupBy("category").agg(
        F.count("*").alias("n_products")
    )
    return (
        item_counts.join(review_counts, "order_id")
        .groupBy("category")
        .agg(
            *[
                F.sum(F.col("n") * F.col(name)).alias(name)
                for name in ("n_reviews", "n_scores")
            ]
        )
        .join(product_counts, "category")
        .withColumn("selected", F.col("n_reviews") > min_reviews)
    )


def approx_category_reach(facts: Facts) -> DataFrame:
    """Estimate distinct orders and customers per category, for each year and overall (period 'all').

    The overall estimate merges the yearly sketches, so the order lines are scanned only once.
    """
    yearly_sketches = (
        facts.with_customer(facts.sold_categories, "customer_unique_id", how="left")
        .groupBy("category", purchase_year())
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
            F.hll_sketch_agg("customer_unique_id", SKETCH_PRECISION).alias("customers"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period",
            F.explode(F.array(F.col("purchase_year").cast("string"), F.lit("all"))),
        )
        .groupBy("category", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )
