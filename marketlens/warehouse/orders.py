"""Order enrichment and incremental upserts of order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.calendar import purchase_calendar_columns
from marketlens.runtime import materialize
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.schemas import ENRICHED_ORDERS, MARKET_ORDERS
from marketlens.warehouse.constraints import require_unique


def with_calendar_columns(orders: DataFrame) -> DataFrame:
    """Select the order columns used in reports, followed by calendar columns derived from the purchase timestamp."""
    return orders.withColumns(purchase_calendar_columns()).select(
        *ENRICHED_ORDERS.columns
    )


def open_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the raw orders table that exports are upserted into."""
    return KeyedTable(spark, path, MARKET_ORDERS.schema, [MARKET_ORDERS.primary_key])


def upsert_orders(table: KeyedTable, export: DataFrame) -> DataFrame:
    """Insert new orders from the export and update changed ones. Unchanged orders are not rewritten.

    Returns all stored orders after the upsert, with the `action` taken: 'inserted', 'updated' or 'unchanged'.
    """
    key = MARKET_ORDERS.primary_key
    require_unique(export, key, "the export")
    row_struct = F.struct(*MARKET_ORDERS.columns)
    # With a small export, the semi join only scans the stored orders; the outer join alone would shuffle them.
    existing_df = (
        table.read()
        .join(export, key, "left_semi")
        .select(key, row_struct.alias("stored"))
    )
    action = F.when(F.isnull("stored"), "inserted").otherwise("updated")
    new_or_changed_df = export.join(existing_df, key, "left").where(
        ~row_struct.eqNullSafe(F.col("stored"))
    )
    changes_df = materialize(
        new_or_changed_df.withColumn("action", action).drop("stored")
    )
    table.upsert(changes_df)
    return (
        table.read()
        .join(changes_df.select(key, "action"), key, "left")
        .fillna({"action": "unchanged"})
    )
