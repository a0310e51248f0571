"""Warehouse jobs over a directory of Parquet tables. Jobs that write use `output`, defaulting to a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.runtime import materialize, new_scratch_path
from marketlens.sources.csv_files import materialize_csv
from marketlens.sources.database import Database, embedded_database
from marketlens.sources.tables import Tables
from marketlens.warehouse import constraints, orders, remodel


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each declared constraint."""
    return constraints.count_violations(Tables.from_parquet(spark, data_dir))


def enrich_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders with their calendar columns as CSV."""
    enriched_df = orders.with_calendar_columns(
        Tables.from_parquet(spark, data_dir).market_orders
    )
    return materialize_csv(
        enriched_df, output or new_scratch_path(spark, "enriched-orders")
    )


def surrogate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write customers and orders with surrogate keys, and return each order's natural and surrogate keys."""
    tables = Tables.from_parquet(spark, data_dir)
    customer_dim, keyed_orders = remodel.write_rekeyed_tables(
        tables.market_orders,
        tables.customers,
        output or new_scratch_path(spark, "rekeyed"),
    )
    return remodel.join_customer_dimension(keyed_orders, customer_dim).select(
        "order_id", "order_key", "customer_unique_id", "customer_key"
    )


def warehouse_remodel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write seven commerce tables linked by surrogate keys, and return the order lines joined on those keys."""
    tables = Tables.from_parquet(spark, data_dir)
    return remodel.remodel_warehouse(
        tables, output or new_scratch_path(spark, "remodelled")
    ).lines_with_ids()


def collapse_item_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-unit order items into order lines with a quantity."""
    return remodel.order_lines(Tables.from_parquet(spark, data_dir).order_items)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goods, freight and payment totals for each order."""
    tables = Tables.from_parquet(spark, data_dir)
    return remodel.compute_order_balances(
        tables.market_orders, tables.order_items, tables.payments
    )
