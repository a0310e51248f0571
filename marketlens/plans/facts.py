"""Intermediate fact tables shared by the commerce reports.

Revenue is the sum of the prices of delivered order lines (`order_items` rows whose order is delivered), excluding
freight. Items and reviews are pre-aggregated to one row per order before they are joined to orders. This reduces
shuffle size, avoids skew from very large orders, and replaces distinct order counts with plain counts.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import money_sum, ratio
from marketlens.operators.duplicates import drop_all_duplicates
from marketlens.operators.joins import lookup_join
from marketlens.runtime import parallel_map, materialize
from marketlens.sources.tables import Tables

DELIVERED = "delivered"
PURCHASED_AT = "order_purchase_timestamp"

# Skew threshold: an order is small if its line count is at most this fraction of the average shuffle partition's.
SMALL_ORDER_THRESHOLD = 0.1


class Facts:
    """Lazily evaluated fact tables derived from `tables`.

    By default, delivery reports drop every copy of a line that is duplicated within its order, so two units of the
    same product are both excluded. Set `keep_repeated_lines` to keep one copy instead.
    """

    def __init__(self, tables: Tables, keep_repeated_lines: bool = False):
        self.tables = tables
        self.keep_repeated_lines = keep_repeated_lines
        self._orders_are_small = False

    def store(self, *names: str) -> None:
        """Materialize the named tables in parallel so that downstream reports do not recompute them."""
        materialized = parallel_map(
            self.tables.spark, materialize, [getattr(self, name) for name in names]
        )
        vars(self).update(zip(names, materialized))

    def store_by_order(self) -> None:
        """Materialize the order and line tables, co-partitioned by `order_id` so that joins need no extra shuffle."""
        self._store_partitioned("order_details", "order_totals", "order_scores")
        n_partitions = int(self.tables.spark.conf.get("spark.sql.shuffle.partitions"))
        max_order_lines, total_lines = (
            self.order_totals.agg(F.max("n_lines"), F.sum("n_lines")).fillna(0).first()
        )
        self._orders_are_small = (
            max_order_lines <= SMALL_ORDER_THRESHOLD * total_lines / n_partitions
        )
        if self._orders_are_small:
            # Materialize the product join separately first, so that AQE can split partitions skewed by a hot product.
            self.store("category_lines")
            self._store_partitioned("single_lines", "category_totals", sort=False)
        else:
            self.store("single_lines", "category_totals")
        self._store_partitioned("sold_categories", "shipments")

    def _store_partitioned(self, *names: str, sort: bool = True) -> None:
        for name in names:
            table = getattr(self, name).repartition("order_id")
            setattr(
                self, name, table.sortWithinPartitions("order_id") if sort else table
            )
        # A materialized table only preserves its output partitioning if it was planned with AQE disabled.
        conf = self.tables.spark.conf
        previous_aqe = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "false")
        try:
            self.store(*names)
        finally:
            conf.set("spark.sql.adaptive.enabled", previous_aqe)

    def _gathered(self, lines: DataFrame) -> DataFrame:
        """Repartition `lines` by `order_id` if all orders are known to be small.

        Without skew, one shuffle by order serves every downstream aggregation and join. Otherwise each aggregation
        runs its own shuffle, which partially aggregates or spreads a very large order so no task receives all of it.
        """
        return lines.repartition("order_id") if self._orders_are_small else lines

    def with_customer(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join the given customer columns onto `df`, deduplicating the customer rows first."""
        customers = (
            self.buyers
            if columns == ("customer_unique_id",)
            else self._customers(*columns)
        )
        return lookup_join(df, customers, "customer_id", how)

    def _customers(self, *columns: str) -> DataFrame:
        return self.tables.customers.select("customer_id", *columns).distinct()

    def with_category(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Add the English `category` of each line's product."""
        return lookup_join(lines, self.product_categories, "product_id", how)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Orders with status 'delivered'."""
        return self.tables.market_orders.where(F.col("order_status") == DELIVERED)

    @cached_property
    def order_details(self) -> DataFrame:
        """The customer ID and dates of each delivered order."""
        return self.delivered_orders.select(
            "order_id",
            "customer_id",
            PURCHASED_AT,
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        """`n_lines` and `revenue` per order with at least one line, regardless of order status."""
        return self.tables.order_items.groupBy("order_id").agg(
            F.count("*").alias("n_lines"), money_sum("price").alias("revenue")
        )

    @cached_property
    def product_categories(self) -> DataFrame:
        """The English `category` of every product that has one."""
        translated = self.tables.products.join(
            self.tables.category_translation, "product_category_name"
        )
        return translated.select(
            "product_id", F.col("product_category_name_english").alias("category")
        )

    @cached_property
    def sold_orders(self) -> DataFrame:
        """`revenue`, customer ID and purchase timestamp per delivered order with at least one line."""
        totals = self.order_totals.select("order_id", "revenue")
        return totals.join(
            self.order_details.select("order_id", "customer_id", PURCHASED_AT),
            "order_id",
        )

    @cached_property
    def category_lines(self) -> DataFrame:
        """The order ID, `category` and price of every line whose product has a category."""
        return self.with_category(self.tables.order_items).select(
            "order_id", "category", "price"
        )

    @cached_property
    def category_totals(self) -> DataFrame:
        """Like `order_totals`, with one row per order and `category`."""
        return (
            self._gathered(self.category_lines)
            .groupBy("order_id", "category")
            .agg(F.count("*").alias("n_lines"), money_sum("price").alias("revenue"))
        )

    @cached_property
    def sold_categories(self) -> DataFrame:
        """Like `sold_orders`, with one row per order and `category`, plus `n_lines`."""
        return self.category_totals.join(
            self.order_details.select("order_id", "customer_id", PURCHASED_AT),
            "order_id",
        )

    @cached_property
    def buyers(self) -> DataFrame:
        """Mapping from `customer_id` to `customer_unique_id`."""
        return self._customers("customer_unique_id")

    @cached_property
    def order_scores(self) -> DataFrame:
        """`n_scores`, `score_sum` and mean `review_score` per reviewed order."""
        totals = self.tables.order_reviews.groupBy("order_id").agg(
            F.count("review_score").alias("n_scores"),
            F.sum("review_score").alias("score_sum"),
        )
        return totals.withColumn(
            "review_score", ratio(F.col("score_sum"), F.col("n_scores"))
        )

    @cached_property
    def place_scores(self) -> DataFrame:
        """`n_scores` and `score_sum` per customer state and zip prefix."""
        reviewed_orders = self.order_scores.join(self.tables.market_orders, "order_id")
        location_cols = ["customer_state", "customer_zip_code_prefix"]
        return (
            self.with_customer(reviewed_orders, *location_cols)
            .groupBy(*location_cols)
            .agg(
                F.sum("n_scores").alias("n_scores"),
                F.sum("score_sum").alias("score_sum"),
            )
        )

    @cached_property
    def single_lines(self) -> DataFrame:
        """Lines of orders in any status, deduplicated on order, product, seller, price and `shipping_limit_day`.

        All copies of a duplicated line are dropped unless `keep_repeated_lines` is set.
        """
        lines = self._gathered(self.tables.order_items).select(
            "order_id",
            "product_id",
            "seller_id",
            "price",
            F.to_date("shipping_limit_date").alias("shipping_limit_day"),
        )
        return (
            lines.distinct() if self.keep_repeated_lines else drop_all_duplicates(lines)
        )

    @cached_property
    def shipments(self) -> DataFrame:
        """`single_lines` aggregated to one row per delivered order; see `shipments_of`."""
        return self.shipments_of(self.single_lines)

    def shipments_of(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Return `n_lines`, the earliest `shipping_limit_day` and the order dates per delivered order and `keys`."""
        grouped = (
            self._gathered(lines)
            .groupBy("order_id", *keys)
            .agg(
                F.count("*").alias("n_lines"),
                F.min("shipping_limit_day").alias("shipping_limit_day"),
            )
        )
        order_dates = self.order_details.drop("customer_id")
        if keys and not self._orders_are_small:
            return lookup_join(grouped, order_dates, "order_id", "inner")
        return grouped.join(order_dates, "order_id")


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return `n_orders`, `revenue` and average order value (`order_size`) per group.

    `sales` must contain at most one row per order in each group.
    """
    totals = sales.groupBy(*keys).agg(
        F.count("*").alias("n_orders"), money_sum("revenue").alias("revenue")
    )
    return totals.withColumn("order_size", ratio(F.col("revenue"), F.col("n_orders")))


def revenue_k() -> Column:
    """Return the `revenue` column in thousands, aliased as `revenue_k`."""
    return (F.col("revenue").cast("double") / 1000).alias("revenue_k")


def purchase_year() -> Column:
    """Extract the year from the purchase timestamp."""
    return F.year(PURCHASED_AT).alias("purchase_year")


def purchase_date() -> Column:
    """Extract the date from the purchase timestamp."""
    return F.to_date(PURCHASED_AT).alias("purchase_date")
