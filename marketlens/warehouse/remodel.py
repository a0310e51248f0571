"""Remodel the commerce tables with integer surrogate keys, order line quantities and per-order totals."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED
from marketlens.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import with_shuffled_running_total
from marketlens.runtime import run_in_parallel
from marketlens.sources.parquet_files import store_table
from marketlens.sources.tables import Tables

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def _materialize_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Store a table as Parquet with Zstandard, since high-cardinality IDs dominate and Snappy cannot compress them."""
    return store_table(rows, f"{output}/{name}.parquet", compression="zstd")


def _hint_shuffle_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `lookup_df`, regardless of its size.

    Spark estimates its size as a fraction of the compressed files, and would broadcast several times that estimate.
    """
    return lookup_df.hint("merge")


def with_surrogate_key(rows: DataFrame, natural_key: str, name: str) -> DataFrame:
    """Add a surrogate key, starting at 1, per unique `natural_key`. The assignment is independent of row order."""
    return with_shuffled_running_total(
        rows, [natural_key], F.lit(1), name, DEFAULT_SEED
    )


def with_foreign_keys(rows: DataFrame, **parents: DataFrame) -> DataFrame:
    """Look up `<entity>_key` from each parent in order. `<entity>_id` is set to null except in unmatched rows."""
    for entity, parent_df in parents.items():
        natural_key = f"{entity}_id"
        surrogate_key = f"{entity}_key"
        joined_df = lookup_join(
            rows, parent_df.select(natural_key, surrogate_key), natural_key
        )
        rows = joined_df.withColumn(
            natural_key, F.when(F.isnull(surrogate_key), F.col(natural_key))
        )
    return rows


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per `customer_unique_id`, with a `customer_key` and the address of its lowest `customer_id`."""
    first_record = F.min(F.struct("customer_id", *ADDRESS)).alias("first")
    unique_customers = customers.groupBy("customer_unique_id").agg(first_record)
    keyed_df = with_surrogate_key(
        unique_customers, "customer_unique_id", "customer_key"
    )
    return keyed_df.select(
        "customer_key", "customer_unique_id", *[f"first.{name}" for name in ADDRESS]
    )


def write_rekeyed_tables(
    orders: DataFrame,
    customers: DataFrame,
    output: str,
    totals: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the customer dimension `customers.parquet` and `orders.parquet`, which references it, and return both.

    `totals` has one row of sums per `order_id`. They are stored with the orders and default to 0 for unmatched orders.
    """
    customer_dim = _materialize_table(
        build_customer_dimension(customers), output, "customers"
    )
    keyed_customers = lookup_join(
        customers, _hint_shuffle_join(customer_dim), "customer_unique_id", "inner"
    )
    customer_keys = keyed_customers.select("customer_id", "customer_key").distinct()
    keyed_orders = lookup_join(
        with_surrogate_key(orders, "order_id", "order_key"),
        _hint_shuffle_join(customer_keys),
        "customer_id",
    )
    attribute_columns = [name for name in orders.columns if name != "customer_id"]
    if totals is not None:
        # Join the totals last, when the orders no longer need to carry `customer_id`.
        total_columns = totals.drop("order_id").columns
        keyed_orders = keyed_orders.join(
            _hint_shuffle_join(totals), "order_id", "left"
        ).fillna(0, total_columns)
        attribute_columns += total_columns
    return customer_dim, _materialize_table(
        keyed_orders.select("order_key", "customer_key", *attribute_columns),
        output,
        "orders",
    )


def join_customer_dimension(orders: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Join rekeyed orders to the customer dimension on `customer_key`."""
    return lookup_join(orders, _hint_shuffle_join(customer_dim), "customer_key")


def order_lines(items: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate identical units into one order line with a `quantity`, the unit price and the total freight.

    `keys` are additional grouping columns.
    """
    line_columns = [
        *keys,
        "order_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
    ]
    quantities_df = items.groupBy(*line_columns, "freight_value").agg(
        F.count("*").alias("quantity")
    )
    line_freight = (F.col("freight_value") * F.col("quantity")).cast(MONEY_TOTAL_TYPE)
    return quantities_df.select(
        *line_columns, "quantity", line_freight.alias("line_freight")
    )


def compute_order_balances(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each order's unit count, goods, freight, amount paid and `balance` (paid minus goods and freight)."""
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("n_units"),
        money_sum("price").alias("goods"),
        money_sum("freight_value").alias("freight"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("paid")
    )
    return (
        orders.select("order_id")
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .fillna(0)
        .withColumn(
            "balance",
            (F.col("paid") - F.col("goods") - F.col("freight")).cast(MONEY_TOTAL_TYPE),
        )
    )


class RemodelledTables(NamedTuple):
    """The commerce tables linked by integer surrogate keys."""

    customers: DataFrame
    orders: DataFrame
    sellers: DataFrame
    products: DataFrame
    order_lines: DataFrame
    payments: DataFrame
    reviews: DataFrame

    def lines_with_ids(self) -> DataFrame:
        """Return every order line with its surrogate keys, the corresponding natural keys and the order total."""
        # Each join widens the rows. Join sellers last, since that table is often small enough to broadcast.
        lines = lookup_join(
            self.order_lines, _hint_shuffle_join(self.products), "product_key"
        )
        lines = lookup_join(
            lines,
            _hint_shuffle_join(join_customer_dimension(self.orders, self.customers)),
            "order_key",
        )
        lines = lookup_join(lines, self.sellers, "seller_key")
        surrogate_keys = ["order_key", "customer_key", "product_key", "seller_key"]
        natural_keys = ["order_id", "customer_unique_id", "product_id", "seller_id"]
        return lines.select(
            *surrogate_keys,
            *natural_keys,
            "shipping_limit_date",
            "price",
            "quantity",
            "line_freight",
            "order_total",
        )


def remodel_warehouse(tables: Tables, output: str) -> RemodelledTables:
    """Overwrite the seven `RemodelledTables` under `output`. Orphan rows are kept, with a null foreign key."""

    def write_parent_table(name: str, entity: str) -> DataFrame:
        keyed_df = with_surrogate_key(tables[name], f"{entity}_id", f"{entity}_key")
        return _materialize_table(
            keyed_df.select(f"{entity}_key", *tables[name].columns), output, name
        )

    def write_child_table(name: str, rows: DataFrame, *entities: str) -> DataFrame:
        foreign_keys = [f"{entity}_key" for entity in entities]
        attribute_columns = rows.drop(
            *foreign_keys, *[f"{entity}_id" for entity in entities]
        ).columns
        return _materialize_table(
            rows.select(*foreign_keys, *attribute_columns), output, name
        )

    order_total = money_sum(F.col("price") + F.zeroifnull("freight_value")).alias(
        "order_total"
    )
    totals = tables.order_items.groupBy("order_id").agg(order_total)
    (customers, orders), sellers, products = run_in_parallel(
        tables.spark,
        lambda: write_rekeyed_tables(
            tables.market_orders, tables.customers, output, totals
        ),
        lambda: write_parent_table("sellers", "seller"),
        lambda: write_parent_table("products", "product"),
    )
    # Look up the foreign keys before aggregating, so that each shuffle carries one fewer ID than the previous one.
    keyed_items = with_foreign_keys(
        tables.order_items,
        seller=sellers,
        product=_hint_shuffle_join(products),
        order=_hint_shuffle_join(orders),
    )
    lines = order_lines(keyed_items, ["order_key", "product_key", "seller_key"])
    child_tables = run_in_parallel(
        tables.spark,
        lambda: write_child_table("order_lines", lines, "order", "product", "seller"),
        lambda: write_child_table(
            "payments",
            with_foreign_keys(tables.payments, order=_hint_shuffle_join(orders)),
            "order",
        ),
        lambda: write_child_table(
            "reviews",
            with_foreign_keys(tables.order_reviews, order=_hint_shuffle_join(orders)),
            "order",
        ),
    )
    return RemodelledTables(customers, orders, sellers, products, *child_tables)
