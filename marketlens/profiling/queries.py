"""Queries that apply the profiling operators to a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED
from marketlens.functions.lookup import binary_target
from marketlens.operators import (
    correlation,
    distributions,
    encoding,
    frequencies,
    quantiles,
    sampling,
)
from marketlens.operators.columns import fill_missing, melt, get_numeric_columns
from marketlens.operators.joins import lookup_join, union_all
from marketlens.plans.customers import state_sales
from marketlens.plans.delivery import lines_with_review_score
from marketlens.plans.facts import DELIVERED, Facts
from marketlens.runtime import materialize
from marketlens.sources.schemas import COMMERCE_TABLES
from marketlens.sources.tables import Tables

CATEGORICAL_FEATURES = {
    "market_orders": ["order_status"],
    "customers": ["customer_city", "customer_state"],
    "products": ["product_category_name"],
    "payments": ["payment_type"],
}
LINE_FEATURES = (
    "price",
    "freight_value",
    "delivered_days",
    "slack_days",
    "handover_slack_days",
)
PAYMENT_FEATURES = ("payment_value", "payment_installments")
LEAST_DENSITY = 1e-12


def _prices_with_category(tables: Tables) -> DataFrame:
    products_df = tables.products.where(F.isnotnull("product_category_name"))
    return lookup_join(tables.order_items, products_df, "product_id", "inner").select(
        "product_category_name", "price"
    )


def _line_features(tables: Tables) -> DataFrame:
    """Return the review score of each sold order line, followed by the numeric line and product features."""
    lines_df = lookup_join(
        lines_with_review_score(Facts(tables)), tables.products, "product_id"
    )
    return lines_df.select(
        "review_score", *LINE_FEATURES, *get_numeric_columns(tables.products)
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent statuses, cities, states, categories and payment types."""
    tables = Tables.from_parquet(spark, data_dir)
    melted_df = union_all(
        melt(tables[name], features, "string")
        for name, features in CATEGORICAL_FEATURES.items()
    )
    return frequencies.top_values(melted_df)


def top_values_by_hue(
    spark: SparkSession,
    data_dir: str,
    value: str = "customer_city",
    hue: str = "order_status",
    top: int = 10,
) -> DataFrame:
    """Count orders for the most frequent values of an order or customer column, broken down by the `hue` column."""
    tables = Tables.from_parquet(spark, data_dir)
    customer_cols = sorted({value, hue}.difference(tables.market_orders.columns))
    orders_df = Facts(tables).with_customer(
        tables.market_orders, *customer_cols, how="left"
    )
    return frequencies.top_values_by_hue(orders_df, value, hue, top)


def crosstab_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of review scores within each order status and each customer state."""
    tables = Tables.from_parquet(spark, data_dir)
    orders_df = Facts(tables).with_customer(
        tables.market_orders, "customer_state", how="left"
    )
    scores_df = tables.order_reviews.select(
        "order_id", F.col("review_score").cast("int")
    )
    reviews_df = lookup_join(scores_df, orders_df, "order_id", "inner")
    return frequencies.crosstab_shares(
        reviews_df,
        ["order_status", "customer_state"],
        "review_score",
        count="n_reviews",
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of payment value and installments per payment type. Negligible densities become 0."""
    melted_df = melt(
        Tables.from_parquet(spark, data_dir).payments,
        PAYMENT_FEATURES,
        "double",
        keep=["payment_type"],
    )
    kde_df = distributions.kernel_density(
        melted_df, ["feature", "payment_type"], "value"
    )
    return kde_df.withColumn(
        "density",
        F.when(F.col("density") >= LEAST_DENSITY, F.col("density")).otherwise(0.0),
    )


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the letter values (nested quantiles) of the prices in each category."""
    prices_df = _prices_with_category(Tables.from_parquet(spark, data_dir))
    return quantiles.letter_values(prices_df, ["product_category_name"], "price")


def category_price_strips(
    spark: SparkSession, data_dir: str, n: int = 200
) -> DataFrame:
    """Return a random sample of `n` prices from each category for a strip plot."""
    return sampling.sample_rows(
        _prices_with_category(Tables.from_parquet(spark, data_dir)),
        n,
        ["product_category_name"],
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and approximate price quartiles for each seller."""
    return quantiles.approx_quartiles(
        Tables.from_parquet(spark, data_dir).order_items, ["seller_id"], "price"
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation matrices of the review score with its ten highest- and ten lowest-correlated line features."""
    lines_df = _line_features(Tables.from_parquet(spark, data_dir))
    label_col, *feature_cols = lines_df.columns
    return correlation.top_correlations(lines_df, label_col, feature_cols)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse order feature matrix from payments and customer state, with a delivered flag as the target."""
    tables = Tables.from_parquet(spark, data_dir)
    order_payments_df = tables.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
    )
    orders_df = fill_missing(
        tables.market_orders.join(order_payments_df, "order_id", "left"),
        0,
        PAYMENT_FEATURES,
    )
    enriched_df = Facts(tables).with_customer(orders_df, "customer_state", how="left")
    target = binary_target(F.col("order_status"), DELIVERED).alias("target")
    wide_df = materialize(
        enriched_df.select("order_id", *PAYMENT_FEATURES, "customer_state", target)
    )
    levels = encoding.fit_category_levels(wide_df, ["customer_state"])
    sparse_df = encoding.build_sparse_features(
        wide_df, ["order_id", "target"], PAYMENT_FEATURES, ["customer_state"], levels
    )
    return sparse_df.select("order_id", "feature_index", "feature", "value", "target")


def sample_rows(
    spark: SparkSession, data_dir: str, n: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of `n` order items."""
    return sampling.sample_rows(
        Tables.from_parquet(spark, data_dir).order_items, n, seed=seed
    )
